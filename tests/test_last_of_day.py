"""Latest snapshot per item and day: the time is fixed, the rest comes from one input row."""

from functools import reduce

import pytest

from compare import duckdb_connection, frames_match
from folders import data_dir
from shelfwatch.plans import panel

COLUMNS = ["obs_ts", "item_id", "own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4", "sku_code"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_time_per_item_and_day(spark, folder):
    d = data_dir(folder)
    got = panel.last_of_day(spark, d).select("item_id", "obs_date", "obs_ts")
    expected = duckdb_connection(d).execute("""
        SELECT item_id, CAST(obs_ts AS DATE) AS obs_date, max(obs_ts) AS obs_ts
        FROM stock_feed WHERE item_id IS NOT NULL GROUP BY ALL""").df()
    ok, message = frames_match(got, expected)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_row_is_one_input_row(spark, folder):
    d = data_dir(folder)
    got = panel.last_of_day(spark, d).select(*COLUMNS)
    feed = spark.read.parquet(f"{d}/stock_feed.parquet").select(*COLUMNS)
    same = reduce(lambda a, b: a & b, [got[c].eqNullSafe(feed[c]) for c in COLUMNS])
    assert got.join(feed, same, "left_anti").count() == 0
