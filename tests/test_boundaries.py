"""Hand-worked boundary cases, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import days, feed, panel, series
from shelfwatch.config import INCLUSIVE, STRICT, THRESHOLD
from shelfwatch.functions import columns as fx
from shelfwatch.operators import arrivals as A
from shelfwatch.operators import cleaning as C
from shelfwatch.operators import episodes as E
from shelfwatch.operators import reports as R

D = dt.date
T = dt.datetime


def col_values(df, c, order="obs_date"):
    return [r[c] for r in df.orderBy(order).collect()]


def test_base_filter_cutoff_is_strict_and_flag_exact(spark):
    rows = feed(spark, [
        {"obs_ts": T(2025, 1, 1), "item_id": 1, "loaded_at": T(2025, 1, 2)},
        {"obs_ts": T(2025, 1, 2), "item_id": 1, "loaded_at": T(2025, 1, 3)},
        {"obs_ts": T(2025, 1, 2), "item_id": 1, "loaded_at": T(2025, 1, 3)},
        {"obs_ts": T(2025, 1, 2), "item_id": 2, "active_flag": " Да", "loaded_at": T(2025, 1, 3)},
        {"obs_ts": T(2025, 1, 2), "item_id": 3, "active_flag": "да", "loaded_at": T(2025, 1, 3)},
        {"obs_ts": T(2025, 1, 2), "item_id": 4, "own_stock": float("nan"), "loaded_at": T(2025, 1, 3)},
        {"obs_ts": T(2025, 1, 2), "item_id": 4, "own_stock": float("nan"), "loaded_at": T(2025, 1, 3)},
    ])
    out = C.base_filter(rows).collect()
    assert sorted(r["item_id"] for r in out) == [1, 4]


def test_key_modes(spark):
    df = spark.createDataFrame([("20532.0",), ("7.9",), ("abc",), (" 20532 ",), ("20532.7",), (None,)], "k string")
    out = df.select(fx.key_analysis("k").alias("a"), fx.key_storage("k").alias("s"),
                    fx.key_lookup("k").alias("l")).collect()
    assert [r["a"] for r in out] == [20532, 7, None, 20532, 20532, None]
    assert [r["s"] for r in out] == ["20532", None, None, "20532", None, None]
    assert [r["l"] for r in out] == ["20532", "7", "abc", "20532", "20532", None]


def test_upload_time_layouts(spark):
    df = spark.createDataFrame([("2025-07-08",), ("2025-07-08 10:11:12",), ("2025-07-08T10:11:12",),
                                ("08.07.2025",), ("н/д",), ("",), (None,)], "s string")
    out = [r[0] for r in df.select(fx.parse_upload_time("s")).collect()]
    assert out[:4] == [T(2025, 7, 8), T(2025, 7, 8, 10, 11, 12), T(2025, 7, 8, 10, 11, 12), T(2025, 7, 8)]
    assert out[4:] == [None, None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(" 851 ",), ("44,0",), ("1e5",), ("NaN",), ("-3.5",), (".5",)], "s string")
    assert [r[0] for r in df.select(fx.parse_decimal("s")).collect()] == [851.0, None, None, None, -3.5, 0.5]


def _collapse(spark, stocks, prices=None):
    rows = []
    for i, v in enumerate(stocks):
        p = prices[i] if prices else None
        rows.append({"obs_ts": T(2025, 3, 3), "item_id": 1, "sku_code": str(i), "stock_c4": v,
                     "price_c1": p, "own_stock": 1.0, "loaded_at": T(2025, 3, 4)})
    return C.collapse_daily(feed(spark, rows)).first()


@pytest.mark.parametrize("values,expected", [([50.0, 50.0, 0.0], 50.0), ([50.0, 50.0, 30.0], 130.0),
                                             ([0.0, 0.0], 0.0)])
def test_competitor_stock_dedup_or_sum(spark, values, expected):
    assert _collapse(spark, values)["stock_c4"] == expected


@pytest.mark.parametrize("prices,expected", [([0.0, 10.0, 20.0, None], 15.0), ([0.0, -1.0], 0.0)])
def test_median_positive_price(spark, prices, expected):
    assert _collapse(spark, [1.0] * len(prices), prices)["price_c1"] == expected


def test_latest_snapshot_per_sku_counts(spark):
    rows = feed(spark, [
        {"obs_ts": T(2025, 3, 3), "item_id": 1, "sku_code": "7", "own_stock": 5.0, "loaded_at": T(2025, 3, 4)},
        {"obs_ts": T(2025, 3, 3, 15), "item_id": 1, "sku_code": " 7", "own_stock": 9.0, "loaded_at": T(2025, 3, 4)},
        {"obs_ts": T(2025, 3, 3, 15), "item_id": 1, "sku_code": "7", "own_stock": 11.0, "loaded_at": T(2025, 3, 9)},
        {"obs_ts": T(2025, 3, 3), "item_id": 1, "sku_code": "8", "own_stock": 1.0, "loaded_at": T(2025, 3, 4)},
    ])
    assert C.collapse_daily(rows).first()["own_stock"] == 12.0


def test_zero_small_stocks(spark):
    d = days("2025-03-03", 3)
    p = panel(spark, series(1, d, [101, 10, 11]) + series(2, d[:2], [100, 10]))
    out = C.zero_small_stocks(p)
    assert col_values(out.filter("item_id = 1"), "own_stock") == [101, 0, 11]
    assert col_values(out.filter("item_id = 2"), "own_stock") == [100, 10]


@pytest.mark.parametrize("values,expected", [
    ([100, 0, 105], [100, 102, 105]),
    ([100, 0, 106], [100, 0, 106]),
    ([300, 0, 0, 309], [300, 303, 306, 309]),
    ([300, 0, 0, 0, 300], [300, 0, 0, 0, 300]),
])
def test_repair_stock_gaps(spark, values, expected):
    d = days("2025-03-03", len(values))
    others = [50] * len(values)
    p = panel(spark, series(1, d, [1] * len(values), c1=values, c3=others))
    assert col_values(C.repair_stock_gaps(p), "stock_c1") == expected


def test_market_zero_counts_as_zero(spark):
    d = days("2025-03-03", 3)
    p = panel(spark, series(1, d, [1, 1, 1], c1=[100, 0, 104], c2=[0, 0, 0]))
    assert col_values(C.repair_stock_gaps(p), "stock_c1") == [100, 102, 104]


@pytest.mark.parametrize("values,share,hit", [([0, 100], 0.2, True), ([0, 99], 0.2, False),
                                              ([1000, 1150], 0.1, True), ([1000, 1150], 0.2, False)])
def test_detect_arrivals(spark, values, share, hit):
    d = days("2025-03-03", 2)
    p = panel(spark, series(1, d, [1, 1], c1=values))
    assert (E.detect_arrivals(p, share).count() == 1) is hit


def _zero_episodes(spark, own):
    d = days("2025-03-03", len(own) + 5)
    own = [9, 9, 9, 9, 9] + own
    p = panel(spark, series(1, d, own))
    w = d[-1]
    return E.episodes_from_rows(E.episode_rows(p, STRICT, w)), d


@pytest.mark.parametrize("own,expected", [([0, 0, 5], 1), ([5, -1, 0], 0)])
def test_zero_episode_needs_exact_zero_start(spark, own, expected):
    eps, _ = _zero_episodes(spark, own)
    assert eps.count() == expected


def test_zero_episode_first_row_starts_nothing(spark):
    d = days("2025-03-03", 8)
    p = panel(spark, series(1, d, [0, 0, 5, 5, 5, 5, 5, 5]))
    assert E.episodes_from_rows(E.episode_rows(p, STRICT, d[-1])).count() == 0


def test_zero_episode_spans_negative_rows(spark):
    eps, d = _zero_episodes(spark, [5, 0, -1, 0, 7])
    (ep,) = eps.collect()
    assert (ep["start_date"], ep["end_date"], ep["rows"]) == (d[6], d[9], 3)


def test_threshold_episodes(spark):
    d = days("2025-03-03", 6)
    demand = spark.createDataFrame([(1, 200.0, 1.0), (2, 4.0, 1.0)],
                                   "item_id long, monthly_demand double, unit_cost double")
    p = panel(spark, series(1, d, [11, 11, 11, 11, 9, 10]) + series(2, d, [5, 5, 5, 5, 5, 0]))
    eps = E.episodes_from_rows(E.episode_rows(p, THRESHOLD, d[-1], demand)).collect()
    assert [(e["item_id"], e["start_date"], e["end_date"]) for e in eps] == [(1, d[4], d[5])]


def test_current_stockout_without_start(spark):
    d = days("2025-03-03", 5)
    demand = spark.createDataFrame([(1, 4.0, 1.0)], "item_id long, monthly_demand double, unit_cost double")
    p = panel(spark, series(1, d, [5, 5, 5, 5, 0], c1=[10] * 5))
    flagged = E.current_stockouts(p, d[-1], demand).collect()
    starts = E.current_stockout_start(p, demand).collect()
    assert [r["item_id"] for r in flagged] == [1]
    assert starts[0]["start_date"] is None


MARCH = [D(2025, 3, 11), D(2025, 3, 12), D(2025, 3, 13), D(2025, 3, 14), D(2025, 3, 17), D(2025, 3, 18)]
OWN = [50, 0, 0, 0, 0, 40]
C1 = [100, 300, 500, 700, 700, 1000]


def _march(spark):
    return panel(spark, series(1, MARCH, OWN, c1=C1))


def test_one_episode_strict(spark):
    p = _march(spark)
    rows = E.episode_rows(p, STRICT, MARCH[-1])
    eps, arr = E.episodes_from_rows(rows), E.episode_arrivals_from_rows(rows)
    (s,) = A.arrival_summary(eps, arr).collect()
    assert (s["arrival_count"], s["arrival_volume"]) == (1, 200.0)
    (f,) = A.first_arrival(arr).collect()
    assert f["lag_days"] == 2
    (log,) = A.arrival_log(eps, arr, "truncate").collect()
    assert log["log_c1"] == "14.03.25 - 200 шт" and log["log_c2"] == "0"
    (rep,) = R.episode_report(p, STRICT, MARCH[-1]).collect()
    assert (rep["duration_days"], rep["status"], rep["end_date"]) == (6, "finished", MARCH[-1])


def test_one_episode_inclusive(spark):
    p = _march(spark)
    rows = E.episode_rows(p, INCLUSIVE, MARCH[-1])
    arr = E.episode_arrivals_from_rows(rows)
    (s,) = A.arrival_summary(E.episodes_from_rows(rows), arr).collect()
    assert (s["arrival_count"], s["arrival_volume"], s["competitors"]) == (3, 700.0, "c1")
    (f,) = A.first_arrival(arr).collect()
    assert (f["first_arrival_date"], f["lag_days"]) == (D(2025, 3, 13), 1)


def test_snapshots_and_loss(spark):
    p = _march(spark)
    (snap,) = E.stock_snapshots(p, MARCH[-1]).collect()
    assert (snap["y_c1"], snap["last_c1"]) == (700.0, 1000.0)
    costed = spark.createDataFrame([(600.0, 12.5, 6), (1.0, 1.015, 30)],
                                   "monthly_demand double, unit_cost double, duration_days int")
    assert [r[0] for r in costed.select(R.lost_sales_expr()).collect()] == [1500.0, 1.01]


@pytest.mark.parametrize("days_ago,threshold,zero", [(0, "0", "1-40"), (40, "1-40", "1-40"),
                                                     (41, "41-90", "41-90"), (91, ">90", ">90"),
                                                     (None, ">90", "unknown")])
def test_age_buckets(spark, days_ago, threshold, zero):
    df = spark.createDataFrame([(days_ago,)], "d int")
    row = df.select(fx.age_bucket(F.col("d"), "threshold"), fx.age_bucket(F.col("d"), "zero")).first()
    assert tuple(row) == (threshold, zero)


def test_report_rules_drop_short_and_open(spark):
    union = spark.createDataFrame([
        ("finished", 1, D(2025, 3, 1), D(2025, 3, 3), 2, 1, 100.0),
        ("finished", 2, D(2025, 3, 1), D(2025, 3, 4), 3, 1, 100.0),
        ("finished", 3, D(2025, 3, 1), None, 9, 1, 100.0),
        ("finished", 4, D(2025, 3, 1), D(2025, 3, 9), 8, 0, 0.0),
        ("current", 5, D(2025, 3, 1), None, None, 2, 10.0),
        ("current", 6, None, None, None, 2, 10.0),
    ], "section string, item_id long, start_date date, end_date date, duration_days int, "
       "arrival_count long, arrival_volume double")
    out = R.report_rules(union, D(2025, 3, 18)).collect()
    assert sorted((r["section"], r["item_id"], r["duration_days"]) for r in out) == [
        ("current", 5, 17), ("finished", 2, 3)]


@pytest.mark.parametrize("start,total,passed", [
    (D(2025, 3, 12), 100.0, {"freshness": True, "sum:lost_sales": True}),
    (D(2025, 3, 11), 99.0, {"freshness": False, "sum:lost_sales": False}),
])
def test_publish_gate(spark, start, total, passed):
    loss = spark.createDataFrame([("current", 1, start, total)],
                                 "section string, item_id long, start_date date, lost_sales double")
    gate = R.publish_gate(loss, D(2025, 3, 18), columns=("lost_sales", "missing_col"))
    got = {r["check_name"]: r["passed"] for r in gate.collect()}
    assert got["freshness"] is passed["freshness"]
    assert got["sum:lost_sales"] is passed["sum:lost_sales"]
    assert got["non_empty"] is True and got["sum:missing_col"] is False
    assert R.gate_passes(gate) is False or all(passed.values())


def test_new_positions_null_safe(spark):
    loss = spark.createDataFrame([("current", 1, D(2025, 3, 1)), ("current", 2, None),
                                  ("current", 3, D(2025, 3, 2)), ("finished", 4, D(2025, 3, 2))],
                                 "section string, item_id long, start_date date")
    prev = spark.createDataFrame([(1, D(2025, 3, 1), " Текущая"), (2, None, "Текущая"),
                                  (3, D(2025, 3, 2), "Завершилась")],
                                 "item_id long, start_date date, status string")
    marked = {r["item_id"]: r["is_new"] for r in R.mark_new(loss, prev).collect()}
    assert marked == {1: False, 2: False, 3: True, 4: False}


def test_supplier_owner_exact_and_null(spark):
    rows = spark.createDataFrame([("current", 1, D(2025, 3, 1)), ("current", 2, D(2025, 3, 1)),
                                  ("current", 3, D(2025, 3, 1))],
                                 "section string, item_id long, start_date date")
    sup = spark.createDataFrame([(1, "ACME", 2), (1, "Other", 1), (2, None, 1), (3, "", 1)],
                                "item_id long, supplier string, row_order long")
    own = spark.createDataFrame([("Other", "m1", 1), ("", "m2", 2), ("ACME", "m3", 3)],
                                "supplier string, supplier_owner string, row_order long")
    got = {r["item_id"]: (r["supplier"], r["supplier_owner"]) for r in R.enrich_supplier(rows, sup, own).collect()}
    assert got == {1: ("Other", "m1"), 2: (None, None), 3: ("", "m2")}


def test_missing_columns_are_all_named(spark):
    from shelfwatch.operators.validation import MissingColumnsError, require_columns
    df = spark.createDataFrame([(1,)], "item_id long")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ("item_id", "obs_ts", "own_stock"), "feed")
    assert "obs_ts" in str(err.value) and "own_stock" in str(err.value)
