"""Append-only stores on a shared file system.

* The raw store keeps every extracted feed row under its extract date
  (the day the row was loaded); nothing is deduplicated there.
* The panel store keeps the clean panel partitioned by date and only ever
  gains dates it lacks, so reruns add nothing and stored dates are never
  rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..config import MEASURE_COLUMNS, PRICE_COLUMNS
from ..functions.columns import nan_to_null
from ..sources.tables import STORED_PANEL_SCHEMA, is_absent

RAW_COLUMNS = ("obs_ts", "obs_date", "item_id", "active_flag", "item_name", "sku_code", "sku_name",
               *MEASURE_COLUMNS, *PRICE_COLUMNS, "loaded_at")


def extract_range(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Feed rows with ``start <= obs_ts < end + 1 day``; pushed down to the scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    return feed.filter((F.col("obs_ts") >= lo) & (F.col("obs_ts") < hi))


def raw_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as stored: the day added, NaN measures as NULL, text and keys untouched."""
    out = feed.withColumn("obs_date", F.to_date("obs_ts"))
    for c in (*MEASURE_COLUMNS, *PRICE_COLUMNS):
        out = out.withColumn(c, nan_to_null(c))
    return out.select(*RAW_COLUMNS)


def append_raw(rows: DataFrame, store: str, load_id: str) -> bool:
    """Append rows under their extract date (day of ``loaded_at``); False if there were none."""
    if rows.isEmpty():
        return False
    (rows.withColumn("load_id", F.lit(load_id))
     .withColumn("extract_date", F.to_date("loaded_at"))
     .write.mode("append").partitionBy("extract_date").parquet(store))
    return True


def land_extracts(feed: DataFrame, store: str) -> None:
    """Land feed rows unchanged, each under its extract date (day of ``loaded_at``)."""
    (feed.withColumn("extract_date", F.to_date("loaded_at"))
     .write.mode("append").partitionBy("extract_date").parquet(store))


def read_latest_extract(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the newest extract only; the date filter prunes every other partition."""
    stored = spark.read.parquet(store)
    newest = stored.agg(F.max("extract_date")).first()[0]
    if newest is None:
        return stored.limit(0).drop("extract_date")
    return stored.filter(F.col("extract_date") == F.lit(newest)).drop("extract_date")


def latest_by_load_day(feed: DataFrame) -> DataFrame:
    """Rows of the newest load day of a feed that is not partitioned by it.

    The newest day comes from one aggregate over ``loaded_at`` alone; the
    row filter is a range on ``loaded_at``, pushed to the scan, where row
    group statistics skip everything loaded earlier.
    """
    newest = feed.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return feed.limit(0)
    start = dt.datetime.combine(newest.date(), dt.time())
    return feed.filter((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))
                       & (F.col("loaded_at") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))


def stored_dates(spark: SparkSession, store: str, among: Collection[dt.date] | None = None) -> list[dt.date]:
    """Dates a date-partitioned store holds (at most one per calendar day), of all or of the given ones."""
    try:
        dates = spark.read.schema(STORED_PANEL_SCHEMA).parquet(store).select("obs_date")
        if among is not None:
            dates = dates.filter(F.col("obs_date").isin(*among))
        return [r["obs_date"] for r in dates.distinct().collect()]
    except AnalysisException as exc:
        if not is_absent(exc):
            raise
        return []


def append_new_dates(spark: SparkSession, batch: DataFrame, store: str) -> int:
    """Append the batch rows whose date the store lacks; returns the dates added.

    A date already stored is skipped whole, even for items it lacks, so a
    late correction never rewrites history and a rerun adds nothing.
    """
    held = stored_dates(spark, store)
    new = batch.filter(~F.col("obs_date").isin(*[F.lit(d) for d in held])) if held else batch
    added = [r["obs_date"] for r in new.select("obs_date").distinct().collect()]
    if added:
        append_dates(new, store)
    return len(added)


def append_dates(rows: DataFrame, store: str) -> None:
    """Append panel rows under their dates, with the time of storing."""
    (rows.withColumn("stored_at", F.localtimestamp()).select(*STORED_PANEL_SCHEMA.fieldNames())
     .hint("rebalance", "obs_date").write.mode("append").partitionBy("obs_date").parquet(store))


def read_panel_store(spark: SparkSession, store: str) -> DataFrame:
    return (spark.read.schema(STORED_PANEL_SCHEMA).parquet(store)
            .select(*STORED_PANEL_SCHEMA.fieldNames()))
