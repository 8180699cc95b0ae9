"""Streams give the same result however their rows fall into batches."""

import datetime as dt
import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from helpers import feed
from shelfwatch.operators.cleaning import clean_panel
from shelfwatch.sources.stores import append_new_dates, read_panel_store
from shelfwatch.streaming.alerts import item_alerts, read_alerts, read_missed_restocks, start_live_alerts
from shelfwatch.streaming.feed import run_until_drained
from shelfwatch.streaming.panel import append_batch, start_panel_append

MONDAY = dt.datetime(2026, 1, 12)


def _stored_series(spark, folder, batches):
    holidays = spark.createDataFrame([], "holiday_date date, kind string")
    landing, raw, store, checkpoint = (f"{folder}/{p}" for p in ("landing", "raw", "panel", "checkpoint"))
    day = 0
    for i, stocks in enumerate(batches):
        rows = []
        for stock in stocks:
            ts = MONDAY + dt.timedelta(days=day + (day // 5) * 2)
            rows.append({"obs_ts": ts, "item_id": 1, "sku_code": "1", "own_stock": 5.0, "stock_c1": stock,
                         "stock_c2": 50.0, "loaded_at": ts})
            day += 1
        feed(spark, rows).write.parquet(f"{landing}/slice={i}")
        run_until_drained(lambda: start_panel_append(spark, landing, raw, store, checkpoint, holidays))
    return [r.stock_c1 for r in read_panel_store(spark, store).orderBy("obs_date").collect()]


def test_gap_repair_does_not_depend_on_batches(spark, tmp_path):
    expected = [1000.0, 1003.0, 1007.0, 1010.0]
    assert _stored_series(spark, tmp_path / "one", [[1000.0, 0.0, 0.0, 1010.0, 1010.0, 1010.0]]) == expected
    assert _stored_series(spark, tmp_path / "two", [[1000.0, 0.0, 0.0], [1010.0, 1010.0, 1010.0]]) == expected


def _random_feed(seed):
    """Feed rows made up for the test: absences, corrections and rows that come late."""
    rng, rows = random.Random(seed), []
    for item in range(1, 9):
        for day in range(75):
            if rng.random() < 0.2 or item == 3 and 10 < day < 70:
                continue
            ts = MONDAY + dt.timedelta(days=day)
            for sku in "ab"[:rng.randint(1, 2)]:
                for copy in range(rng.choice([1, 1, 1, 2])):
                    late = rng.choice([0, 0, 0, 0, 0, 3, 12]) + copy
                    stocks = {f"stock_c{c}": rng.choice([0.0, 0.0, 7.0, 99.0, 100.0, 101.0 + (day > 40) * item])
                              for c in (1, 2, 3, 4)}
                    rows.append({"obs_ts": ts, "item_id": item, "item_name": f"item {item}", "sku_code": sku,
                                 "own_stock": rng.choice([0.0, 4.0, 60.0]), "loaded_at": ts + dt.timedelta(days=late),
                                 "price_c1": rng.choice([None, 0.0, 2.5]), **stocks})
    return sorted(rows, key=lambda r: r["loaded_at"])


def test_panel_stream_equals_cleaning_everything_known_at_each_batch(spark, tmp_path):
    holidays = spark.createDataFrame([(dt.date(2026, 1, 20), "holiday")], "holiday_date date, kind string")
    streamed, whole = str(tmp_path / "streamed"), str(tmp_path / "whole")
    rows, raw = _random_feed(5), str(tmp_path / "raw")
    cuts = [0, len(rows) // 2, len(rows) * 3 // 4, len(rows) * 3 // 4 + 9, len(rows)]
    for batch, (start, end) in enumerate(itertools.pairwise(cuts)):
        for _ in range(1 + (batch == 2)):
            # The third batch is replayed, as after a crash.
            append_batch(feed(spark, rows[start:end]), batch, raw, streamed, str(tmp_path / "state"), holidays)
        panel = clean_panel(feed(spark, rows[:end]), holidays).persist()
        dates = sorted(r[0] for r in panel.select("obs_date").distinct().collect())
        append_new_dates(spark, panel.filter(F.col("obs_date") <= dates[-3]), whole)
    got, expected = (read_panel_store(spark, p).drop("stored_at").orderBy("item_id", "obs_date").collect()
                     for p in (streamed, whole))
    assert len(got) > 200 and got == expected


def test_a_batch_collapses_its_raw_rows_once(spark, tmp_path, monkeypatch):
    """The item's texts come from the stored days, not from a second pass over the raw rows."""
    from shelfwatch.streaming import panel as stream

    plans, real = [], stream.first_seen_texts
    monkeypatch.setattr(stream, "first_seen_texts", lambda rows: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or real(rows))
    row = {"obs_ts": MONDAY, "item_id": 1, "sku_code": "1", "own_stock": 5.0, "loaded_at": MONDAY}
    raw, store, state = (str(tmp_path / p) for p in ("raw", "panel", "state"))
    append_batch(feed(spark, [row]), 0, raw, store, state,
                 spark.createDataFrame([], "holiday_date date, kind string"))
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def _panel_rows(*rows):
    """Rows of one item from (day, stored on, own stock, stock of c1)."""
    return pd.DataFrame([{"item_id": 1, "obs_date": dt.date(2026, 1, day), "own_stock": own,
                          "stored_at": pd.Timestamp(2026, 1, stored), "stock_c1": stock,
                          **{f"stock_c{i}": 0.0 for i in (2, 3, 4)}} for day, stored, own, stock in rows])


def _last(found):
    """What a reader of the sink sees: (day, previous stock, volume, start) of the last revisions."""
    newest = {}
    for *_, stored_at, revision in found:
        newest[stored_at] = max(revision, newest.get(stored_at, 0))
    return sorted((day.day, had, rise, start and start.day) for c, day, had, rise, start, stored_at, revision in found
                  if c and revision == newest[stored_at])


def test_alerts_skip_rows_stored_after_a_later_day():
    rows = _panel_rows((5, 8, 9.0, float("nan")), (7, 8, 9.0, 200.0), (6, 9, 9.0, 900.0), (8, 9, 9.0, 500.0))
    whole, state = item_alerts(rows, None, 0.2, 100.0)
    first, held = item_alerts(rows[:2], None, 0.2, 100.0)
    second, resumed = item_alerts(rows[2:], held, 0.2, 100.0)
    assert _last(whole) == _last(first + second) == [(7, 0.0, 200.0, None), (8, 200.0, 300.0, None)]
    assert state == resumed


def test_alerts_do_not_depend_on_batches():
    # Out from the 6th on; the restock of the 7th comes too early to count as missed.
    rows = _panel_rows((5, 12, 5.0, 0.0), (6, 12, 0.0, 0.0), (7, 12, 0.0, 200.0), (8, 12, -1.0, 400.0),
                       (9, 13, 0.0, 800.0), (12, 13, 7.0, 1600.0))
    expected = [(7, 0.0, 200.0, None), (8, 200.0, 200.0, 6), (9, 400.0, 400.0, 6), (12, 800.0, 800.0, None)]
    for early in itertools.permutations(range(4)):
        for late in ([4, 5], [5, 4]):
            found, state = [], None
            for k in [*early, *late]:
                more, state = item_alerts(rows[k:k + 1], state, 0.2, 100.0)
                found += more
            assert _last(found) == expected
    assert _last(item_alerts(rows, None, 0.2, 100.0)[0]) == expected


def test_stock_outs_that_do_not_count():
    first_row = _panel_rows((5, 9, 0.0, 0.0), (6, 9, 0.0, 0.0), (7, 9, 0.0, 300.0))
    below_zero = _panel_rows((5, 9, 3.0, 0.0), (6, 9, -1.0, 0.0), (7, 9, 0.0, 0.0), (8, 9, 0.0, 300.0))
    for rows in (first_row, below_zero):
        (alert,) = _last(item_alerts(rows, None, 0.2, 100.0)[0])
        assert alert[3] is None


def test_one_file_a_batch_gives_the_same_alerts(spark, tmp_path):
    rows = _panel_rows((7, 12, 0.0, 200.0), (5, 12, 5.0, 0.0), (8, 12, 0.0, 400.0), (6, 12, 0.0, 0.0))
    for i in range(len(rows)):
        given = spark.createDataFrame(rows[i:i + 1]).withColumn("stored_at", F.col("stored_at").cast("timestamp_ntz"))
        given.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
    sink = str(tmp_path / "alerts")
    run_until_drained(lambda: start_live_alerts(spark, str(tmp_path / "landing"), sink, str(tmp_path / "checkpoint"),
                                                files_per_batch=1))
    assert sorted((r.obs_date.day, r.volume) for r in read_alerts(spark, sink).collect()) == [(7, 200.0), (8, 200.0)]
    (missed,) = read_missed_restocks(spark, sink).collect()
    assert (missed.competitor, missed.obs_date.day, missed.start_date.day, missed.days_out) == ("c1", 8, 6, 2)


def test_alerts_of_a_long_history_take_little_time():
    """A data frame for each of these storing times took about 15 seconds."""
    import time

    import pandas as pd

    from shelfwatch.streaming.alerts import item_alerts

    n = 20_000
    days = pd.date_range("2000-01-01", periods=n)
    rows = pd.DataFrame({"obs_date": days.date, "stored_at": days, "own_stock": 1.0,
                         **{f"stock_c{k}": [0.0, 500.0] * (n // 2) for k in range(1, 5)}})
    started = time.process_time()
    found, _ = item_alerts(rows, None, 0.2, 100.0)
    assert len(found) == 4 * n // 2
    assert time.process_time() - started < 5


def test_items_of_a_bucket_share_one_call():
    """There are more items than calls, and each item's alerts are its own, also from a resumed state."""
    import pandas as pd

    from shelfwatch.streaming.alerts import bucket_alerts

    one = _panel_rows((5, 8, 9.0, 0.0), (6, 8, 9.0, 200.0), (7, 9, 9.0, 500.0))
    both = pd.concat([one, one.assign(item_id=2 ** 62 + 1, stock_c1=[100.0, 100.0, 900.0])])
    first, state = bucket_alerts([both[both["stored_at"] < "2026-01-09"]], None, 0.2, 100.0)
    second, _ = bucket_alerts([both[both["stored_at"] >= "2026-01-09"]], state, 0.2, 100.0)
    assert [(a[0], a[2].day, a[4]) for a in first + second] == [(1, 6, 200.0), (1, 7, 300.0), (2 ** 62 + 1, 7, 800.0)]
