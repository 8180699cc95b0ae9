"""Jobs for buyers and managers: service levels, diverted sales, forecasts, and how far reports can be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import MEASURE_COLUMNS
from ..operators import cleaning, hindsight, service
from ..operators import forecast as forecasting
from ..session import run_folder
from ..sources.slices import SliceStore
from .context import context

FORECAST_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("item_id", T.LongType()),
    T.StructField("own_stock", T.DoubleType()), T.StructField("risk", T.DoubleType()),
    T.StructField("ran_out", T.BooleanType())])
# Days back from the last run date that report_accuracy covers by default.
ACCURACY_DAYS = 6


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of item-days in stock, and of those when only competitors had the item."""
    ctx = context(spark, data_dir)
    return service.availability(ctx.panel, ctx.optional("item_supplier"), ctx.optional("supplier_owner"))


def diverted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each competitor sold of an item while we were out of it."""
    ctx = context(spark, data_dir)
    return service.diverted_sales(ctx.panel, ctx.work_date)


def stockout_forecast(spark: SparkSession, data_dir: str, horizon: int = forecasting.HORIZON_DAYS,
                      store: str | None = None) -> DataFrame:
    """The chance that each item in stock runs out within ``horizon`` days, stored under its date.

    A second forecast, for the last date whose outcome is known by now, shows how good such forecasts are.
    """
    ctx = context(spark, data_dir)
    path = f"{run_folder(spark, 'forecast-outcomes')}/rows"
    forecasting.with_outcomes(ctx.panel, ctx.demand, horizon).write.parquet(path)
    outcomes = spark.read.parquet(path)
    forecasts = forecasting.forecast(outcomes, ctx.work_date, horizon).withColumn("ran_out", F.lit(None).cast("boolean"))
    dates = [ctx.work_date]
    checked = (ctx.panel.filter(F.col("obs_date") <= F.lit(ctx.work_date - dt.timedelta(days=horizon)))
               .agg(F.max("obs_date")).first()[0])
    if checked:
        forecasts = forecasts.unionByName(forecasting.forecast(outcomes, checked, horizon))
        dates.append(checked)
    slices = SliceStore(spark, store or f"{run_folder(spark, 'forecast')}/forecasts", FORECAST_SCHEMA, "as_of")
    slices.replace(forecasts, dates)
    return slices.read(dates)


def report_accuracy(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                    last: dt.date | None = None) -> DataFrame:
    """Items that the stock-out list of a day named wrongly or missed, since feed rows came late or were corrected."""
    ctx = context(spark, data_dir)
    last = last or ctx.work_date
    first = first or last - dt.timedelta(days=ACCURACY_DAYS)
    run_dates = sorted(r[0] for r in ctx.panel.filter(F.col("obs_date").between(first, last))
                       .select("obs_date").distinct().collect())
    if not run_dates:
        return spark.createDataFrame([], "run_date date, item_id long, verdict string, own_then double, own_now double")
    folder = run_folder(spark, "report-accuracy")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The lists are made of stocks alone, and each run's days are stored and exchanged.
    days = ctx.days.select(*cleaning.DAY_KEYS, *MEASURE_COLUMNS)
    changed = stored(hindsight.changed_days(ctx.feed, run_dates, ctx.cutoff), "changed")
    known = hindsight.feed_as_known(ctx.feed, changed, ctx.cutoff)
    then = hindsight.days_as_known(days, changed, known, run_dates, ctx.cutoff)
    demand = hindsight.seen_on(ctx.demand, run_dates)
    now, then = (hindsight.standings(stored(cleaning.panel_from_collapsed(rows, ctx.holidays), name), demand)
                 for rows, name in ((hindsight.seen_on(days, run_dates, F.col("obs_date")), "now"), (then, "then")))
    return hindsight.verdicts(now, then, changed)
