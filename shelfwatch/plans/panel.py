"""Cleaning jobs: the steps from the raw feed to the clean panel, and the full run.

The full run writes the panel partitioned by date, the cleaning audit and
one ledger row, and records a failed run in the ledger too.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CUTOFF, PRICE_COLUMNS, STOCK_COLUMNS
from ..functions.columns import is_weekend
from ..operators import cleaning as C
from ..operators import quality as Q
from ..session import run_folder
from ..sources.tables import PANEL_SCHEMA
from .context import context

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("min_date", T.DateType()),
    T.StructField("max_date", T.DateType()),
    T.StructField("distinct_dates", T.LongType()),
    T.StructField("weekend_rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def base_filter(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Active feed rows after the cutoff, exact repeats kept once."""
    return C.base_filter(context(spark, data_dir).feed, cutoff)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with total stock measures and NaN-free prices."""
    return C.coerce_measures(context(spark, data_dir).feed)


def last_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed row per item and day: the latest observation."""
    return C.last_of_day(context(spark, data_dir).feed)


def collapse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and day from the SKU rows."""
    return context(spark, data_dir).collapsed


def _daily_measures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    ctx = context(spark, data_dir)
    days = C.daily_measures(C.counted_rows(ctx.feed, ctx.cutoff)).select(*C.DAY_KEYS, *columns)
    return ctx.from_raw(days, "daily_measures")


def own_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own stock summed over an item's SKU rows per day."""
    return _daily_measures(spark, data_dir, "own_stock")


def competitor_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor stock combined over an item's SKU rows per day."""
    return _daily_measures(spark, data_dir, *STOCK_COLUMNS)


def median_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median positive competitor price per item and day."""
    return _daily_measures(spark, data_dir, *PRICE_COLUMNS)


def item_text_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: first non-empty name and distinct SKU codes and names in first-seen order."""
    ctx = context(spark, data_dir)
    return ctx.from_raw(C.item_text_rollup(C.counted_rows(ctx.feed)), "item_texts")


_STOCKS = ("item_id", "obs_date", "own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4")


def zero_small_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily collapse with small values of large series set to 0."""
    return C.zero_small_stocks(context(spark, data_dir).days).select(*_STOCKS)


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zeroed daily rows on business days only."""
    ctx = context(spark, data_dir)
    zeroed = C.zero_small_stocks(ctx.days)
    return C.business_days(zeroed, ctx.holidays).select(*_STOCKS)


def repair_stock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-day rows with short competitor drops to zero repaired."""
    return context(spark, data_dir).panel.select(*_STOCKS)


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total competitor stock and weekday of each clean panel row."""
    return C.derived_columns(context(spark, data_dir).panel).select(
        "item_id", "obs_date", "competitor_total", "weekday")


def active_items(spark: SparkSession, data_dir: str, months: int = 3, eps: float = 0.0) -> DataFrame:
    """Whole history of items held in stock by anyone during the last months."""
    return C.active_items(context(spark, data_dir).panel, months, eps).select(*_STOCKS)


def _ledger_row(spark: SparkSession, values: dict) -> DataFrame:
    return spark.createDataFrame([tuple(values.get(f.name) for f in LEDGER_SCHEMA.fields)],
                                 LEDGER_SCHEMA)


def clean_panel_run(spark: SparkSession, data_dir: str, output: str,
                    ledger: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the clean panel and write it, its audit and a ledger row under ``output``.

    Returns the panel and the ledger row as read back.  A failure appends a
    'failed' row with the error, then re-raises.
    """
    ledger = ledger or f"{output}/ledger"
    run_id = uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t0 = time.monotonic()
    ctx = context(spark, data_dir)
    try:
        panel = ctx.panel
        # Few files per date, yet a large date spreads over several tasks.
        panel.hint("rebalance", "obs_date").write.mode("overwrite").option("compression", "zstd") \
            .partitionBy("obs_date").parquet(f"{output}/panel")
        Q.cleaning_audit(ctx.feed, ctx.holidays, ctx.cutoff, ctx.days).write.mode("overwrite") \
            .parquet(f"{output}/cleaning_audit")
        rows_in = ctx.feed.count()
        stats = panel.agg(F.count(F.lit(1)).alias("n"), F.min("obs_date").alias("lo"),
                          F.max("obs_date").alias("hi"), F.count_distinct("obs_date").alias("d"),
                          F.count_if(is_weekend("obs_date")).alias("we")).first()
        row = {"run_id": run_id, "started_at": started, "seconds": time.monotonic() - t0,
               "rows_in": rows_in, "rows_out": stats["n"], "rows_removed": rows_in - stats["n"],
               "min_date": stats["lo"], "max_date": stats["hi"], "distinct_dates": stats["d"],
               "weekend_rows": stats["we"], "status": "ok", "error": None}
    except Exception as exc:
        row = {"run_id": run_id, "started_at": started, "seconds": time.monotonic() - t0,
               "status": "failed", "error": f"{type(exc).__name__}: {exc}"}
        _ledger_row(spark, row).write.mode("append").parquet(ledger)
        raise
    _ledger_row(spark, row).write.mode("append").parquet(ledger)
    written = spark.read.schema(PANEL_SCHEMA).parquet(f"{output}/panel")
    this_run = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).filter(F.col("run_id") == run_id)
    return written.select(*C.PANEL_COLUMNS), this_run


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean item x business-day panel, written partitioned by date."""
    panel, _ = clean_panel_run(spark, data_dir, run_folder(spark, "clean-panel"))
    return panel


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger row appended by a run of the clean panel."""
    _, row = clean_panel_run(spark, data_dir, run_folder(spark, "clean-panel"))
    return row
