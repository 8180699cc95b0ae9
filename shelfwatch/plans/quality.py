"""Profile and data-quality jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality as Q
from .context import context

RANGE_SCHEMA = T.StructType([T.StructField("start_date", T.DateType()),
                             T.StructField("end_date", T.DateType()),
                             T.StructField("reason", T.StringType())])


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, items, dates and items seen on the work date in the clean panel."""
    ctx = context(spark, data_dir)
    return Q.panel_profile(ctx.panel, ctx.work_date)


def last_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most common last-observation dates."""
    return Q.last_seen_dates(context(spark, data_dir).panel)


def own_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of zero, positive and negative own stock with a warning band."""
    return Q.own_stock_profile(context(spark, data_dir).panel)


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unreadable values per column of the text uploads."""
    return Q.coercion_audit(context(spark, data_dir).table("manual_feed"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning changed, per step and column."""
    ctx = context(spark, data_dir)
    return Q.cleaning_audit(ctx.feed, ctx.holidays, ctx.cutoff, ctx.days)


def calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and holiday rows left in the stored panel."""
    ctx = context(spark, data_dir)
    return Q.calendar_check(ctx.table("panel_store"), ctx.holidays)


def removed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates lost in cleaning, with the reason."""
    ctx = context(spark, data_dir)
    return Q.removed_dates(ctx.days, ctx.panel, ctx.holidays)


def _store_bounds(store: DataFrame):
    return store.agg(F.min("obs_date").alias("lo"), F.max("obs_date").alias("hi")).first()


def missing_dates(spark: SparkSession, data_dir: str, anchor: dt.date | None = None) -> DataFrame:
    """Calendar days absent from the stored panel in the 16 days up to the anchor."""
    store = context(spark, data_dir).table("panel_store")
    if anchor is None:
        anchor = _store_bounds(store)["hi"]
    if anchor is None:
        raise ValueError("the store is empty: give an anchor date")
    return Q.missing_dates(store, anchor)


def load_range(spark: SparkSession, data_dir: str, mode: str = "auto",
               start: dt.date | None = None, end: dt.date | None = None,
               last_n: int | None = None, run_date: dt.date | None = None) -> DataFrame:
    """The date range the next extract must fetch, with the reason; no row if none."""
    store = context(spark, data_dir).table("panel_store")
    bounds = _store_bounds(store)
    rows: list[tuple] = []
    if mode == "manual":
        if start is None or end is None:
            raise ValueError("manual mode needs start and end")
        covered = bounds["lo"] is not None and bounds["lo"] <= start and bounds["hi"] >= end
        if not covered:
            rows.append((start, end, "manual"))
    elif mode == "auto":
        if run_date is None:
            if bounds["hi"] is None:
                raise ValueError("the store is empty: give a run date")
            run_date = bounds["hi"] + dt.timedelta(days=1)
        gap = Q.missing_dates(store, run_date - dt.timedelta(days=1)).first()
        if gap["missing_count"]:
            rows.append((gap["first_missing"], gap["last_missing"], "gap"))
        elif last_n:
            rows.append((run_date - dt.timedelta(days=last_n), run_date - dt.timedelta(days=1), "last_n"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return spark.createDataFrame(rows, RANGE_SCHEMA)
