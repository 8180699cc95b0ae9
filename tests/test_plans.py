"""Plan shape: no Python in batch plans, no cartesian products, filters at the scan."""

from folders import data_dir
from shelfwatch.config import STRICT, THRESHOLD
from shelfwatch.operators import cleaning as C
from shelfwatch.operators import reports as R
from shelfwatch.plans.context import RunContext
from shelfwatch.plans.reporting import build_loss_report
from shelfwatch.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean_plan(text: str):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_clean_panel_plan(spark):
    d = data_dir("sf0.001")
    df = C.clean_panel(read_table(spark, d, "stock_feed"), read_table(spark, d, "holiday_dates"))
    text = plan_text(df)
    assert_clean_plan(text)
    assert "EqualTo(active_flag" in text and "GreaterThan(obs_ts" in text


def test_report_plans(spark):
    ctx = RunContext(spark, data_dir("sf0.001"))
    for df in (R.episode_report(ctx.panel, STRICT, ctx.work_date),
               R.episode_report(ctx.panel, THRESHOLD, ctx.work_date, ctx.demand),
               R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand)):
        assert_clean_plan(plan_text(df))


def test_episode_detection_shuffles_the_panel_once(spark):
    ctx = RunContext(spark, data_dir("sf0.001"))
    from shelfwatch.operators import episodes as E
    rows = E.episode_rows(ctx.panel, STRICT, ctx.work_date)
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") <= 1


def test_repeats_collapse_before_the_raw_shuffle(spark):
    """Copies of a row are merged map-side: an aggregate sits between the scan and the first exchange."""
    d = data_dir("sf0.001")
    text = plan_text(C.counted_rows(read_table(spark, d, "stock_feed")))
    lines = text.splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan" in line)
    first_exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert any("HashAggregate" in line for line in lines[first_exchange + 1:scan])


def test_raw_rows_cross_two_exchanges(spark):
    """At most: one exchange removes repeats and brings an item's day together for measures and texts."""
    text = plan_text(C.daily_rows(read_table(spark, data_dir("sf0.001"), "stock_feed")))
    assert text.count("Exchange") == 1


def test_zeros_and_nans_of_repeated_rows_are_equal(spark):
    import datetime as dt

    from helpers import feed

    ts = dt.datetime(2025, 9, 1)
    row = {"obs_ts": ts, "item_id": 7, "sku_code": "1", "own_stock": 5.0, "stock_c1": 0.0,
           "price_c1": float("nan"), "price_c2": None, "loaded_at": ts}
    rows = C.counted_rows(feed(spark, [row, {**row, "stock_c1": -0.0}, {**row, "price_c2": float("nan")}]).repartition(3)).collect()
    assert [r["repeats"] for r in rows] == [1, 1]


def test_many_copies_count_once(spark):
    import datetime as dt

    from helpers import feed

    ts = dt.datetime(2025, 9, 1)
    row = {"obs_ts": ts, "item_id": 7, "sku_code": "1", "own_stock": 5.0, "stock_c1": 3.0,
           "price_c1": 10.0, "loaded_at": ts}
    other = {**row, "sku_code": "2", "own_stock": 1.0, "price_c1": 20.0}
    rows = C.daily_measures(C.counted_rows(feed(spark, [row] * 500 + [other]))).collect()
    assert len(rows) == 1
    assert rows[0]["own_stock"] == 6.0 and rows[0]["price_c1"] == 15.0


def test_competitor_lead_times_combine_before_their_exchange(spark):
    """Only four competitor keys: every aggregate, the median included, runs partially map-side."""
    from shelfwatch.operators import arrivals as A
    from shelfwatch.operators import episodes as E

    ctx = RunContext(spark, data_dir("sf0.001"))
    arrivals = E.episode_arrivals_from_rows(E.episode_rows(ctx.panel, STRICT, ctx.work_date))
    text = plan_text(A.restock_lead_times(arrivals))
    assert_clean_plan(text)
    assert "partial_percentile" in text and "partial_count" in text


def test_reports_read_and_exchange_the_panel_once_per_side(spark):
    """One scan and one exchange by item for each side; the others belong to the lookup tables."""
    ctx = RunContext(spark, data_dir("sf0.001"))
    current = plan_text(R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand))
    strict = plan_text(R.episode_report(ctx.panel, STRICT, ctx.work_date, ordered=False))
    assert (current.count("FileScan"), strict.count("FileScan")) == (2, 1)
    assert current.count("Exchange hashpartitioning") <= 2
    assert strict.count("Exchange hashpartitioning") == 1
    panel_scans = [line for line in plan_text(build_loss_report(ctx)).splitlines()
                   if "FileScan" in line and "own_stock" in line]
    assert len(panel_scans) == 2


def test_raw_rows_are_read_in_small_splits(spark, monkeypatch):
    """Only while the daily rows are made, and the session's own setting returns after a failure too."""
    import pytest

    from shelfwatch.session import small_splits

    key = "spark.sql.files.maxPartitionBytes"
    before, seen = spark.conf.get(key), []
    ctx = RunContext(spark, data_dir("sf0.001"))
    monkeypatch.setattr(ctx, "_materialise", lambda built, name: seen.append((name, spark.conf.get(key))) or built)
    ctx.days
    assert seen == [("days", "16m")] and spark.conf.get(key) == before
    with pytest.raises(ValueError), small_splits(spark):
        raise ValueError
    assert spark.conf.get(key) == before


def splits_while_stored(spark, monkeypatch, query) -> dict:
    """Largest split of input files at the time each intermediate table of a query is stored."""
    seen, store = {}, RunContext._materialise
    monkeypatch.setattr(RunContext, "_materialise", lambda ctx, built, name: seen.update(
        {name: spark.conf.get("spark.sql.files.maxPartitionBytes")}) or store(ctx, built, name))
    query(spark, data_dir("sf0.001"))
    return seen


def test_daily_measures_read_small_splits(spark, monkeypatch):
    from shelfwatch.plans.panel import median_price_daily

    assert splits_while_stored(spark, monkeypatch, median_price_daily) == {"daily_measures": "16m"}


def test_item_texts_read_small_splits(spark, monkeypatch):
    from shelfwatch.plans.panel import item_text_rollup

    assert splits_while_stored(spark, monkeypatch, item_text_rollup) == {"item_texts": "16m"}


def test_uploads_and_feed_are_collapsed_once_in_small_splits(spark, monkeypatch):
    from shelfwatch.plans.ingest import panel_with_uploads

    assert splits_while_stored(spark, monkeypatch, panel_with_uploads) == {"days_with_uploads": "16m"}


def test_new_rows_are_stored_twice_but_worked_out_once(spark):
    from shelfwatch.plans.reporting import with_new_section

    loss = build_loss_report(RunContext(spark, data_dir("sf0.001")))
    assert plan_text(with_new_section(loss)).count("FileScan") == plan_text(loss).count("FileScan")


def test_the_panel_by_date_is_stored_compactly(spark, tmp_path):
    from shelfwatch.plans.panel import clean_panel_run

    clean_panel_run(spark, data_dir("sf0.001"), str(tmp_path))
    files = list((tmp_path / "panel").glob("obs_date=*/*.parquet"))
    assert files and all(".zstd." in file.name for file in files)


def test_the_audit_exchanges_daily_rows_once(spark):
    from shelfwatch.operators.quality import cleaning_audit

    ctx = RunContext(spark, data_dir("sf0.001"))
    text = plan_text(cleaning_audit(ctx.feed, ctx.holidays, ctx.cutoff, ctx.days))
    assert text.count("Exchange hashpartitioning(item_id#") == 1


def test_latest_rows_are_aggregated_unsorted(spark):
    from shelfwatch.operators.episodes import current_stockouts

    ctx = RunContext(spark, data_dir("sf0.001"))
    text = plan_text(current_stockouts(ctx.panel, ctx.work_date, ctx.demand.limit(0)))
    lines = text.splitlines()
    assert [i for i, line in enumerate(lines) if "FileScan" in line and "own_stock" in line]
    for i, line in enumerate(lines):
        if "FileScan" in line and "own_stock" in line:
            above = next(x for x in reversed(lines[:i]) if "Aggregate" in x or "Exchange" in x or "Sort" in x)
            assert "HashAggregate" in above


def test_past_lists_join_only_the_feed_rows_of_changed_dates(spark):
    import datetime as dt

    from helpers import feed
    from shelfwatch.operators import hindsight

    day, late = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 9)
    row = {"item_id": 1, "obs_ts": day, "loaded_at": day, "own_stock": 1.0}
    rows = feed(spark, [row, {**row, "own_stock": 2.0, "loaded_at": late},
                        {**row, "obs_ts": day - dt.timedelta(days=1)}])
    changed = hindsight.changed_days(rows, [day.date()])
    assert [(r.item_id, r.obs_date, r._run) for r in changed.collect()] == [(1, day.date(), day.date())]
    known = hindsight.feed_as_known(rows, changed)
    assert [r.own_stock for r in known.collect()] == [1.0]
    assert "2026-01-05" in plan_text(known)
