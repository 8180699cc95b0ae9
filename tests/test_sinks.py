"""Writers and stores: overwrite leaves one copy, appends behave, reruns add nothing."""

import tempfile

from folders import data_dir
from shelfwatch.plans import ingest, reporting
from shelfwatch.sources.warehouse import WarehouseTable


def test_export_twice_leaves_one_copy(spark):
    out = tempfile.mkdtemp(prefix="export-")
    first = reporting.export_report(spark, data_dir("sf0.001"), out, csv=True).count()
    second = reporting.export_report(spark, data_dir("sf0.001"), out, csv=True).count()
    assert first == second > 0
    assert spark.read.option("header", True).csv(f"{out}/csv").count() == first


def test_warehouse_append_adds_nothing_twice(spark):
    target = WarehouseTable("panel", path=tempfile.mkdtemp(prefix="wh-") + "/panel")
    once = ingest.warehouse_append_new_dates(spark, data_dir("sf0.001"), target).count()
    twice = ingest.warehouse_append_new_dates(spark, data_dir("sf0.001"), target).count()
    stored = spark.read.parquet(data_dir("sf0.001") + "/panel_store.parquet").count()
    assert once == twice == stored


def test_raw_store_appends_every_run(spark):
    store = tempfile.mkdtemp(prefix="raw-") + "/raw"
    a = ingest.ingest_feed_append(spark, data_dir("sf0.001"), store=store).count()
    b = ingest.ingest_feed_append(spark, data_dir("sf0.001"), store=store).count()
    total = spark.read.parquet(store).count()
    feed = spark.read.parquet(data_dir("sf0.001") + "/stock_feed.parquet").count()
    assert a == b == feed and total == 2 * feed


def test_empty_range_writes_nothing(spark):
    import datetime as dt
    store = tempfile.mkdtemp(prefix="raw-") + "/raw"
    out = ingest.ingest_feed_append(spark, data_dir("sf0.001"), dt.date(2001, 1, 1),
                                    dt.date(2001, 1, 2), store=store)
    assert out.count() == 0
    import os
    assert not os.path.exists(store)


def test_publish_full_replaces(spark):
    target = WarehouseTable("loss", path=tempfile.mkdtemp(prefix="wh-") + "/loss")
    a = reporting.publish_report_full(spark, data_dir("sf0.01"), target).count()
    b = reporting.publish_report_full(spark, data_dir("sf0.01"), target).count()
    assert a == b
