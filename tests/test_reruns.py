"""Runs over changing inputs, and reports stored more than once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import feed
from shelfwatch.functions.columns import key_analysis
from shelfwatch.operators.validation import MissingColumnsError
from shelfwatch.plans import reporting
from shelfwatch.plans.context import context

DAY = dt.datetime(2026, 1, 5)


def _write_feed(spark, folder, days, mode="overwrite"):
    rows = [{"obs_ts": DAY + dt.timedelta(days=d), "item_id": 1, "sku_code": "1", "own_stock": 20.0,
             "stock_c1": 30.0, "loaded_at": DAY} for d in days]
    feed(spark, rows).write.mode(mode).parquet(f"{folder}/stock_feed.parquet")
    spark.createDataFrame([], "holiday_date date, kind string").write.mode("overwrite") \
        .parquet(f"{folder}/holiday_dates.parquet")


def test_new_feed_rows_move_the_work_date(spark, tmp_path):
    _write_feed(spark, tmp_path, range(3))
    assert context(spark, str(tmp_path)).work_date == dt.date(2026, 1, 7)
    _write_feed(spark, tmp_path, [3, 4], mode="append")
    assert context(spark, str(tmp_path)).work_date == dt.date(2026, 1, 9)


def test_absent_columns_are_named(spark, tmp_path):
    _write_feed(spark, tmp_path / "full", range(3))
    (spark.read.parquet(f"{tmp_path}/full/stock_feed.parquet").drop("own_stock", "stock_c2")
     .write.parquet(f"{tmp_path}/stock_feed.parquet"))
    with pytest.raises(MissingColumnsError, match="own_stock, stock_c2"):
        context(spark, str(tmp_path)).feed


def test_a_rerun_replaces_every_section(spark, tmp_path):
    loss = spark.createDataFrame([("current", True, 1), ("finished", False, 2)],
                                 "section string, is_new boolean, item_id long")
    day, store = dt.date(2026, 1, 5), str(tmp_path / "sections")

    def sections():
        return {r.section for r in reporting.read_sections(spark, store, day, loss.schema).collect()}

    reporting.write_sections(loss, store, day)
    assert sections() == {"current", "finished", "new"}
    reporting.write_sections(loss.withColumn("is_new", F.lit(False)), store, day)
    assert sections() == {"current", "finished"}
    reporting.write_sections(loss.limit(0), store, day)
    assert sections() == set()


def test_a_run_is_compared_with_the_newest_earlier_one(spark, tmp_path):
    store, schema = str(tmp_path / "sections"), "section string, is_new boolean, item_id long, start_date date"
    assert reporting.last_stored_report(spark, store, dt.date(2026, 1, 9)) is None
    for day, item in ((5, 1), (6, 2), (9, 3)):
        loss = spark.createDataFrame([("current", True, item, dt.date(2026, 1, 2)),
                                      ("finished", False, 7, dt.date(2026, 1, 1))], schema)
        reporting.write_sections(loss, store, dt.date(2026, 1, day))
    rows = reporting.last_stored_report(spark, store, dt.date(2026, 1, 9)).collect()
    assert [(r.item_id, r.status) for r in rows] == [(2, "Текущая")]


def test_long_keys_stay_exact(spark):
    keys = spark.createDataFrame([("9007199254740993",), ("-7.9",), (".5",), ("x",)], "k string")
    assert [r[0] for r in keys.select(key_analysis("k")).collect()] == [9007199254740993, -7, 0, None]
