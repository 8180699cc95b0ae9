"""Times keep their wall-clock reading in a session whose zone skips an hour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.columns import parse_upload_time
from shelfwatch.operators.uploads import late_rows_report
from shelfwatch.sources.warehouse import warehouse_types


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_skipped_hour_stays_as_written(berlin):
    # 02:30 on this day does not exist in Berlin.
    row = (berlin.createDataFrame([("2026-03-29 02:30:00",)], "t string")
           .select(parse_upload_time("t").alias("parsed"),
                   F.lit("2026-03-29 02:30:00.75").cast("timestamp_ntz").alias("stored")))
    typed = warehouse_types(row, time_columns=("stored",)).first()
    assert typed["parsed"] == typed["stored"] == dt.datetime(2026, 3, 29, 2, 30)


def test_copies_of_late_rows_all_count(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    rows = [(1, "a", day(2), day(3), 5.0)] * 3 + [(1, "a", day(2), day(6), 7.0)] * 4
    feed = spark.createDataFrame(rows, "item_id long, sku_code string, obs_ts timestamp_ntz, "
                                       "loaded_at timestamp_ntz, own_stock double")
    found = {tuple(r) for r in late_rows_report(feed).collect()}
    assert found == {(dt.date(2026, 3, 3), 3, 0, 0, 1), (dt.date(2026, 3, 6), 4, 4, 4, 4)}
