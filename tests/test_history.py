"""Jobs that look back: restated days, past reports, follow-ups, uploads and resumable extracts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_connection, frames_match
from folders import data_dir
from helpers import days, feed, panel, series
from shelfwatch.operators import restating
from shelfwatch.operators.periods import restocks_in_periods
from shelfwatch.plans import history, history_sql, ingest, reporting
from shelfwatch.plans import panel as panel_jobs
from shelfwatch.sources import slices
from shelfwatch.sources.extract import extract_slices
from shelfwatch.sources.slices import SliceStore
from shelfwatch.sources.tables import read_table

DAY = dt.date(2026, 1, 5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, statement, left_out", [
    (history.last_own_receipt, history_sql.LAST_OWN_RECEIPT, ()),
    (history.report_followup, history_sql.REPORT_FOLLOWUP, ()),
    (history.resumable_extract, history_sql.RESUMABLE_EXTRACT, ()),
    (history.panel_restate, history_sql.PANEL_RESTATE, ("stored_at",)),
    (ingest.panel_with_uploads, history_sql.PANEL_WITH_UPLOADS, ()),
])
def test_job_matches_reference(spark, folder, job, statement, left_out):
    expected = duckdb_connection(data_dir(folder)).execute(statement).df()
    ok, message = frames_match(job(spark, data_dir(folder)).drop(*left_out), expected)
    assert ok, message


def small_store(spark, path):
    return SliceStore(spark, str(path), spark.createDataFrame([], "day date, n int").schema, "day")


def test_a_slice_is_replaced_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    store = small_store(spark, tmp_path)
    later = DAY + dt.timedelta(days=1)
    assert store.read().count() == 0
    store.replace(spark.createDataFrame([(DAY, 1), (DAY, 2), (later, 3)], store.schema), [DAY, later])
    with monkeypatch.context() as broken:
        broken.setattr(SliceStore, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.replace(spark.createDataFrame([(DAY, 9), (later, 9)], store.schema), [DAY, later])
    assert sorted(r.n for r in store.read().collect()) == [1, 2, 3]
    store.replace(spark.createDataFrame([(later, 4)], store.schema), [DAY, later])
    assert [tuple(r) for r in store.read().collect()] == [(later, 4)]
    assert {r.day: r.rows for r in store.current().collect()} == {DAY: 0, later: 1}


def test_restating_again_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "panel")
    target = SliceStore(spark, store, history.STORED_PANEL_SCHEMA, "obs_date")
    snapshot = read_table(spark, data_dir("sf0.001"), "panel_store")
    target.replace(snapshot, sorted(r[0] for r in snapshot.select("obs_date").distinct().collect()))
    first = history.panel_restate(spark, data_dir("sf0.001"), store)
    assert first.filter("change = 'replaced'").count() > 0
    versions = target.current().collect()
    second = history.panel_restate(spark, data_dir("sf0.001"), store)
    # Rows that the clean panel lacks stay outdated and are kept.
    assert second.filter("change <> 'kept'").count() == 0
    assert second.drop("change").exceptAll(first.drop("change")).count() == 0
    assert sorted(target.current().collect()) == sorted(versions)


def test_restated_panel_is_read_without_joining_it_again(spark):
    """What was done to each row is stored with it; the one join looks up each day's version."""
    restated = history.panel_restate(spark, data_dir("sf0.001"))
    assert restated._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    assert {r[0] for r in restated.select("change").distinct().collect()} >= {"replaced", "kept"}


def test_rows_loaded_after_they_were_stored(spark):
    fresh = panel(spark, series(1, days("2026-01-05", 3), [1, 2, 3]) + series(2, days("2026-01-05", 1), [4]))
    stored_at = dt.datetime(2026, 1, 8)
    stored = fresh.filter("item_id = 1").withColumn("stored_at", F.lit(stored_at).cast("timestamp_ntz"))
    rows = feed(spark, [
        {"item_id": 1, "obs_ts": dt.datetime(2026, 1, 5 + d), "loaded_at": stored_at + dt.timedelta(hours=h), **other}
        for d, h, other in ((0, 1, {}), (1, 0, {}), (2, 1, {"active_flag": "Нет"}))])
    found = restating.restated_rows(stored, fresh, rows).collect()
    assert sorted((r.item_id, r.obs_date.day, r.change) for r in found) == [(1, 5, "replaced"), (2, 5, "added")]


def test_past_reports_see_nothing_later(spark, tmp_path):
    source = data_dir("sf0.01")
    found = history.backfill_reports(spark, source, store=str(tmp_path / "reports"))
    run_dates = sorted(r[0] for r in found.select("run_date").distinct().collect())
    assert len(run_dates) > 2
    columns = ["section", "item_id", "start_date", "end_date", "duration_days", "lost_sales"]
    cut = tmp_path / "until"
    until = run_dates[1]
    (read_table(spark, source, "stock_feed").filter(F.to_date("obs_ts") <= F.lit(until))
     .write.parquet(str(cut / "stock_feed.parquet")))
    for name in ("holiday_dates", "item_demand"):
        os.symlink(f"{source}/{name}.parquet", cut / f"{name}.parquet")
    for run_date, folder in ((run_dates[-1], source), (until, str(cut))):
        expected = sorted(map(str, reporting.loss_report(spark, folder).select(columns).collect()))
        run = found.filter((F.col("run_date") == F.lit(run_date)) & (F.col("section") != "new"))
        assert sorted(map(str, run.select(columns).collect())) == expected
    keys = {d: {s: {(r.item_id, r.start_date) for r in found.collect() if (r.run_date, r.section) == (d, s)}
                for s in ("current", "new")} for d in run_dates}
    for before, after in zip([None, *run_dates], run_dates):
        assert keys[after]["new"] == keys[after]["current"] - (keys[before]["current"] if before else set())


def test_a_backfill_replaces_whole_run_dates(spark, tmp_path):
    store = SliceStore(spark, str(tmp_path), history.BACKFILL_SCHEMA, "run_date")
    last = read_table(spark, data_dir("sf0.001"), "stock_feed").agg(F.max(F.to_date("obs_ts"))).first()[0]
    stale = spark.createDataFrame([(last, "current", 1, DAY, None, 1, 1.0)], history.BACKFILL_SCHEMA)
    store.replace(stale, [last])
    found = history.backfill_reports(spark, data_dir("sf0.001"), last, last, str(tmp_path))
    assert found.filter("item_id = 1").count() == 0 and found.count() > 0


def test_restocks_in_overlapping_empty_and_long_periods(spark):
    dates = days("2025-11-24", 60)
    rows = panel(spark, series(1, dates, [0] * 60, c1=[200 * i for i in range(60)], c3=[150 * (i % 7) for i in range(60)]))
    spans = [(0, 59), (0, 0), (3, 4), (10, 40), (12, 41), (20, 10), (59, 59)]
    periods = spark.createDataFrame([(1, dates[a], dates[b], k) for k, (a, b) in enumerate(spans)]
                                    + [(2, dates[0], dates[9], 99), (1, dates[0], None, 98)],
                                    "item_id long, start_date date, end_date date, name int")
    found = sorted((r.name, r.obs_date, r.competitor) for r in restocks_in_periods(rows, periods).collect())
    # The previous row must lie in the period too, and a rise must be a tenth of what was there.
    rises = [(i, c) for i in range(1, 60) for c, rises in (("c1", 200 >= 0.1 * 200 * (i - 1)), ("c3", i % 7 > 0)) if rises]
    assert found == sorted((k, dates[i], c) for k, (a, b) in enumerate(spans) for i, c in rises if a < i <= b)


def test_a_broken_extract_resumes(spark, tmp_path, monkeypatch):
    source = read_table(spark, data_dir("sf0.001"), "stock_feed").filter(F.col("obs_ts") < "2025-07-20")
    store = SliceStore(spark, str(tmp_path), history.SLICE_SCHEMA, "obs_date")
    present = sorted(r[0] for r in source.select(F.to_date("obs_ts")).distinct().collect())
    record, steps = slices.SliceStore._record, []

    def failing(self, version, step):
        if len(steps) == 2:
            raise ConnectionError("source lost")
        steps.append(step)
        record(self, version, step)

    with monkeypatch.context() as broken:
        broken.setattr(slices.SliceStore, "_record", failing)
        with pytest.raises(ConnectionError):
            extract_slices(source, store, days_per_step=4)
    assert extract_slices(source, store, days_per_step=4) == present[8:]
    assert extract_slices(source, store) == []
    held = store.read().drop("obs_date")
    assert held.exceptAll(source).count() == source.exceptAll(held).count() == 0
    more = source.unionByName(source.filter(F.to_date("obs_ts") == F.lit(present[3])).limit(1))
    assert extract_slices(more, store) == [present[3]]
    assert store.read().count() == more.count()


def test_without_counting_uploads_the_panel_is_the_feeds(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("stock_feed", "holiday_dates"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    # The keys are corrupted on purpose for the test, so that no upload counts.
    (read_table(spark, source, "manual_feed").withColumn("item_id", F.lit("no key"))
     .write.parquet(str(tmp_path / "manual_feed.parquet")))
    found = ingest.panel_with_uploads(spark, str(tmp_path), str(tmp_path / "out"))
    assert found.filter("from_upload").count() == 0
    expected = panel_jobs.clean_panel(spark, source)
    assert found.drop("from_upload").exceptAll(expected).count() == expected.exceptAll(found.drop("from_upload")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() > 0
