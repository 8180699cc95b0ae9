"""Service levels, diverted sales, forecasts, past lists and rescued uploads."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from compare import duckdb_connection, frames_match
from folders import data_dir
from helpers import days, panel, series
from shelfwatch.operators.forecast import forecast, with_outcomes
from shelfwatch.operators.quality import exact_median
from shelfwatch.operators.service import diverted_sales
from shelfwatch.plans import ingest, insight, insight_sql, reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, statement", [
    (insight.availability_report, insight_sql.AVAILABILITY_REPORT),
    (insight.diverted_sales, insight_sql.DIVERTED_SALES),
    (ingest.quarantine_rescue, insight_sql.QUARANTINE_RESCUE),
])
def test_job_matches_reference(spark, folder, job, statement):
    expected = duckdb_connection(data_dir(folder)).execute(statement).df()
    ok, message = frames_match(job(spark, data_dir(folder)), expected)
    assert len(expected) and ok, message


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_past_lists_equal_runs_on_what_was_loaded(spark, folder):
    source = data_dir(folder)
    found = {(r.run_date, r.item_id): r for r in insight.report_accuracy(spark, source).collect()}
    con = duckdb_connection(source)
    expected = {}
    for run_date in sorted({key[0] for key in found}):
        lists = []
        for known in (f"loaded_at < DATE '{run_date}' + 2", "true"):
            con.execute(f"""CREATE OR REPLACE VIEW stock_feed AS SELECT * FROM read_parquet('{source}/stock_feed.parquet')
                            WHERE CAST(obs_ts AS DATE) <= DATE '{run_date}' AND {known}""")
            # The run's own date counts even if nothing observed on it was loaded in time.
            statement = reference_sql.CURRENT_STOCKOUTS.replace("SELECT max(obs_date) AS w FROM clean_panel",
                                                                f"SELECT DATE '{run_date}' AS w")
            lists.append({r[0] for r in con.execute(statement).fetchall()})
        then, now = lists
        for item in then | now:
            expected[run_date, item] = "right" if item in then & now else "wrong" if item in then else "missed"
    assert expected and {key: r.verdict for key, r in found.items()} == expected
    if folder == "sf0.01":
        assert len(set(expected.values())) > 1


def test_rates_of_sale_during_and_outside_a_stock_out(spark):
    dates = days("2026-01-05", 10)
    own = [5, 5, 5, 5, 0, 0, 0, 0, 6, 6]
    c1 = [500, 490, 480, 480, 480, 400, 800, 740, 700, 700]
    found = {r.competitor: r for r in diverted_sales(panel(spark, series(1, dates, own, c1=c1)), dates[-1]).collect()}
    assert len(found) == 4 and found["c2"].extra_units is None
    # Falls of 80 over a weekend, 60 and 40; otherwise 10, 10, 0 and 0 on four days.
    assert (found["c1"].out_rate, found["c1"].usual_rate) == (180 / 5, 20 / 4)
    assert found["c1"].extra_units == 31.0 * 6


@pytest.mark.parametrize("sorted_values", [0, 3, 1000])
def test_median_without_sorting_everything(spark, sorted_values):
    rng = random.Random(3)
    for values in ([2.0], [1.0, 2.0], [7.0] * 90 + [1e9, 1.5], [rng.lognormvariate(3, 4) for _ in range(301)],
                   [float(rng.randint(1, 40)) for _ in range(200)], [1.0, 1.0 + 2 ** -52] * 5):
        rows = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "stock double")
        assert exact_median(rows, "stock", sorted_values) == statistics.median(values)
    assert exact_median(rows.limit(0), "stock", sorted_values) is None


def test_forecasts_rank_items_and_look_back_only(spark):
    rng, rows, dates = random.Random(1), [], days("2025-09-01", 120)
    for item in range(120):
        # Made-up stock: a third of the items run out every few weeks, the others are refilled in time.
        left, refill = 100.0, 0 if item % 3 == 0 else 40
        for day in dates:
            rows.append((item, day, left, 0, 0, 0, 0))
            left = 100.0 if left <= refill else max(left - rng.randint(5, 12), 0.0)
    stock = panel(spark, rows)
    demand = spark.createDataFrame([], "item_id long, monthly_demand double")
    as_of = dates[-11]
    found = forecast(with_outcomes(stock, demand, 14), as_of).toPandas()
    out, kept = found.risk[found.ran_out], found.risk[~found.ran_out]
    wins = sum((o > k) + (o == k) / 2 for o in out for k in kept) / (len(out) * len(kept))
    assert wins > 0.8 and abs(found.risk.mean() - found.ran_out.mean()) < 0.15
    past = forecast(with_outcomes(stock.filter(F.col("obs_date") <= as_of), demand, 14), as_of).toPandas()
    columns = ["item_id", "risk"]
    assert sorted(found[columns].itertuples(index=False)) == sorted(past[columns].itertuples(index=False))


def test_forecasts_are_stored_under_their_dates(spark, tmp_path):
    found = insight.stockout_forecast(spark, data_dir("sf0.01"), store=str(tmp_path / "forecasts")).toPandas()
    (checked, now) = sorted(set(found.as_of))
    assert now - checked >= dt.timedelta(days=14) and found.risk.between(0, 1).all() and (found.own_stock > 0).all()
    assert found.ran_out[found.as_of == now].isna().all() and found.ran_out[found.as_of == checked].notna().all()
    assert not found.duplicated(["as_of", "item_id"]).any()
