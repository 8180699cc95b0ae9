"""Ingestion and publishing jobs: raw store, uploads, panel store and warehouse."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning as C
from ..operators import quality as Q
from ..operators import uploads as U
from ..session import run_folder
from ..sources import stores as S
from ..sources.tables import FEED_SCHEMA, PANEL_SCHEMA
from ..sources.warehouse import WarehouseTable, warehouse_types
from .context import context

INGEST_LEDGER_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def ingest_feed_append(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                       end: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Append a date range of the feed to the raw store and return the appended rows."""
    feed = context(spark, data_dir).feed
    if start is None or end is None:
        bounds = feed.agg(F.min("obs_ts").alias("lo"), F.max("obs_ts").alias("hi")).first()
        start = start or (bounds["lo"].date() if bounds["lo"] else dt.date.today())
        end = end or (bounds["hi"].date() if bounds["hi"] else start)
    store = store or f"{run_folder(spark, 'raw-store')}/raw"
    load_id = uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = S.raw_rows(S.extract_range(feed, start, end))
    wrote = S.append_raw(rows, store, load_id)
    appended = (spark.read.parquet(store).filter(F.col("load_id") == load_id)
                .select(*S.RAW_COLUMNS)) if wrote else rows.limit(0)
    count = appended.count() if wrote else 0
    ledger = spark.createDataFrame(
        [(load_id, started, start, end, count, "ok" if wrote else "empty")], INGEST_LEDGER_SCHEMA)
    ledger.write.mode("append").parquet(f"{store}_ledger")
    return appended


def latest_extract(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rows of the newest extract of a store where each load lands under its load date."""
    columns = ("obs_ts", "item_id", "sku_code", "own_stock", "loaded_at")
    if store is not None:
        return S.read_latest_extract(spark, store).select(*columns)
    return S.latest_by_load_day(context(spark, data_dir).feed).select(*columns)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload date and key text read in the analysis, storage and lookup modes."""
    return U.normalize_keys(context(spark, data_dir).table("manual_feed"))


def manual_feed_parse(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows from the text uploads; unreadable rows go to quarantine with a reason.

    Writes the accepted rows, the quarantine and the per-column bad-value
    counts under ``output``, and returns the accepted rows.
    """
    uploads = context(spark, data_dir).table("manual_feed")
    folder = output or run_folder(spark, "uploads")
    parsed = U.parse_uploads(uploads)
    U.accepted(parsed).write.mode("overwrite").parquet(f"{folder}/accepted")
    U.quarantined(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    Q.coercion_audit(uploads).write.mode("overwrite").parquet(f"{folder}/bad_values")
    return spark.read.parquet(f"{folder}/accepted")


def quarantine_rescue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Complete quarantined upload rows from the item's name and the rest of the file.

    Below ``output``, rescued rows lie in ``rescued=true`` and those that stay in quarantine in
    ``rescued=false``.
    """
    ctx = context(spark, data_dir)
    path = f"{output or run_folder(spark, 'quarantine-rescue')}/rows"
    judged = U.rescued(U.parse_uploads(ctx.table("manual_feed")), ctx.feed)
    judged.write.mode("overwrite").partitionBy("rescued").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select(
        "source_file", "sku_code", "item_name", "item_id", F.to_date("obs_ts").alias("obs_date"), "rescued")


def panel_with_uploads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The clean panel from the feed and the manual uploads, which fill the item-days the feed lacks.

    ``from_upload`` tells the item-days that come from uploads.  Uploads whose date or key cannot
    be read go to quarantine below ``output``.
    """
    ctx = context(spark, data_dir)
    folder = output or run_folder(spark, "panel-with-uploads")
    parsed = U.parse_uploads(ctx.table("manual_feed"))
    U.quarantined(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    U.filling_gaps(U.accepted(parsed), ctx.feed).write.mode("overwrite").parquet(f"{folder}/counted")
    counted = spark.read.schema(FEED_SCHEMA).parquet(f"{folder}/counted")
    filled = counted.select("item_id", F.to_date("obs_ts").alias("obs_date"), F.lit(True).alias("from_upload"))
    days = ctx.from_raw(C.daily_rows(ctx.feed.unionByName(counted), ctx.cutoff), "days_with_uploads")
    ctx.cleaned(days).join(filled.distinct(), ["item_id", "obs_date"], "left").select(
        *C.PANEL_COLUMNS, F.coalesce("from_upload", F.lit(False)).alias("from_upload"),
    ).write.mode("overwrite").parquet(f"{folder}/panel")
    return spark.read.parquet(f"{folder}/panel")


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, late rows, corrections of loaded observations and the largest lag."""
    return U.late_rows_report(context(spark, data_dir).feed)


def warehouse_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows converted to warehouse types."""
    return warehouse_types(context(spark, data_dir).feed,
                           text_columns=("active_flag", "item_name", "sku_code", "sku_name"),
                           time_columns=("obs_ts", "loaded_at"))


def bootstrap_panel_store(spark: SparkSession, snapshot: DataFrame, store: str) -> None:
    """Start a panel store from an existing snapshot of stored panel rows."""
    snapshot.hint("rebalance", "obs_date").write.mode("overwrite").partitionBy("obs_date").parquet(store)


def panel_append_new_dates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the freshly cleaned panel into the stored panel, adding only dates it lacks.

    Without a ``store``, the run starts one from the data folder's stored
    panel, so that the folder's own table is never written.
    """
    ctx = context(spark, data_dir)
    if store is None:
        store = f"{run_folder(spark, 'panel-store')}/panel_store"
        bootstrap_panel_store(spark, ctx.table("panel_store"), store)
    S.append_new_dates(spark, ctx.panel, store)
    return S.read_panel_store(spark, store)


WAREHOUSE_PANEL_COLUMNS = ("item_id", "obs_date", "own_stock", "stock_c1", "stock_c2", "stock_c3",
                           "stock_c4", "price_c1", "price_c2", "price_c3", "price_c4", "weekday",
                           "item_name", "sku_code", "sku_name")


def warehouse_panel_rows(panel: DataFrame) -> DataFrame:
    typed = warehouse_types(panel, text_columns=("item_name", "sku_code", "sku_name"))
    return typed.withColumn("weekday", F.col("weekday").cast("long")).select(*WAREHOUSE_PANEL_COLUMNS)


def warehouse_append_new_dates(spark: SparkSession, data_dir: str,
                               target: WarehouseTable | None = None) -> DataFrame:
    """Load stored panel rows into a warehouse table for dates it lacks, creating it if absent.

    The target's dates are read first; if that fails the job fails before
    writing anything.
    """
    source = warehouse_panel_rows(context(spark, data_dir).table("panel_store"))
    target = target or WarehouseTable("panel", path=f"{run_folder(spark, 'warehouse')}/panel")
    target.create_if_absent(spark, source.schema)
    held = target.stored_dates(spark, "obs_date")
    new = source.filter(~F.col("obs_date").isin(*[F.lit(d) for d in held])) if held else source
    target.append(new)
    return target.read(spark).select(*WAREHOUSE_PANEL_COLUMNS)


__all__ = ["PANEL_SCHEMA"]
