"""Properties that hold on any input: no overlaps, subset laws, partition independence."""

import tempfile

from pyspark.sql import functions as F

from folders import data_dir
from helpers import days, panel, series
from shelfwatch.config import INCLUSIVE, STRICT
from shelfwatch.operators import cleaning as C
from shelfwatch.operators import episodes as E
from shelfwatch.operators import reports as R
from shelfwatch.operators.ordering import with_position
from shelfwatch.plans.context import RunContext
from shelfwatch.sources import stores as S
from shelfwatch.sources.tables import read_table


def _ctx(spark, folder="sf0.01"):
    return RunContext(spark, data_dir(folder))


def test_episodes_never_overlap(spark):
    ctx = _ctx(spark)
    eps = E.episodes_from_rows(E.episode_rows(ctx.panel, STRICT, ctx.work_date)).collect()
    by_item = {}
    for e in eps:
        by_item.setdefault(e["item_id"], []).append((e["start_date"], e["end_date"]))
    for spans in by_item.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2


def test_strict_arrivals_are_inclusive_arrivals(spark):
    ctx = _ctx(spark)
    strict = E.episode_arrivals_from_rows(E.episode_rows(ctx.panel, STRICT, ctx.work_date))
    inclusive = E.episode_arrivals_from_rows(E.episode_rows(ctx.panel, INCLUSIVE, ctx.work_date))
    assert strict.count() > 0
    assert strict.join(inclusive, list(strict.columns), "left_anti").count() == 0


def test_panel_does_not_depend_on_partitioning(spark):
    feed = read_table(spark, data_dir("sf0.001"), "stock_feed")
    hol = read_table(spark, data_dir("sf0.001"), "holiday_dates")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, C.clean_panel(feed, hol).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, C.clean_panel(feed.repartition(7), hol).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many


def test_lookups_keep_row_count(spark):
    d = data_dir("sf0.01")
    ctx = _ctx(spark)
    rules = R.report_rules(R.union_reports(
        R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand),
        R.episode_report(ctx.panel, STRICT, ctx.work_date, ordered=False)), ctx.work_date)
    enriched = R.enrich(rules, read_table(spark, d, "item_demand"), read_table(spark, d, "item_rating"),
                        read_table(spark, d, "item_supplier"), read_table(spark, d, "supplier_owner"))
    assert enriched.count() == rules.count()


def test_positions_are_gap_free(spark):
    df = spark.range(0, 500, numPartitions=7).withColumn("k", (F.col("id") * 37) % 101)
    out = with_position(df, [F.desc("k"), F.asc("id")]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 501))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [(-r["k"], r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_append_new_dates_is_idempotent(spark):
    store = tempfile.mkdtemp(prefix="panel-store-") + "/store"
    d = days("2025-03-03", 2)
    first = panel(spark, series(1, d[:1], [5]))
    S.append_new_dates(spark, first, store)
    batch = panel(spark, series(2, d[:1], [7]) + series(1, d[1:], [6]))
    assert S.append_new_dates(spark, batch, store) == 1
    assert S.append_new_dates(spark, batch, store) == 0
    rows = sorted((r["item_id"], r["obs_date"]) for r in S.read_panel_store(spark, store).collect())
    assert rows == [(1, d[0]), (1, d[1])]
