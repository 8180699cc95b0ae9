"""Jobs that look back: restated panel days, reports for past days, follow-ups and resumable extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import COMPETITORS, STRICT
from ..functions.columns import ordered_names
from ..operators import cleaning as C
from ..operators import episodes as E
from ..operators import reports as R
from ..operators import restating
from ..operators.hindsight import seen_on
from ..operators.periods import restocks_in_periods
from ..session import run_folder
from ..sources.extract import extract_slices
from ..sources.slices import SliceStore
from ..sources.tables import FEED_SCHEMA, STORED_PANEL_SCHEMA
from .context import RunContext, context

BACKFILL_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("section", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("duration_days", T.IntegerType()),
    T.StructField("lost_sales", T.DoubleType()),
])
# Restated slices also tell what was done to each row when it was stored.
RESTATED_SCHEMA = T.StructType([*STORED_PANEL_SCHEMA.fields, T.StructField("change", T.StringType())])
SLICE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("obs_date", T.DateType())])
# Days back from the last run date that a backfill covers by default.
BACKFILL_DAYS = 6


def _dates(rows: DataFrame, column: str) -> list[dt.date]:
    """Distinct dates of a column, in order (at most one per calendar day)."""
    return sorted(r[0] for r in rows.select(column).distinct().collect())


def panel_restate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring stored panel days up to date with feed rows loaded after they were stored.

    Only days that the store holds are touched, and of these only such with changes are written
    again.  Returns the whole store, with what this run did to each row in ``change``: 'replaced',
    'added' or 'kept'.  Without a ``store``, the run starts one from the data folder's stored panel.
    """
    ctx = context(spark, data_dir)
    slices = SliceStore(spark, store or f"{run_folder(spark, 'panel-restate')}/panel", RESTATED_SCHEMA, "obs_date")
    if store is None:
        snapshot = ctx.table("panel_store")
        slices.replace(snapshot.withColumn("change", F.lit("kept")), _dates(snapshot, "obs_date"))
    before = slices.read().drop("change")
    fresh = restating.on_dates(ctx.panel, _dates(slices.current().filter("rows > 0"), "obs_date"))
    path = f"{run_folder(spark, 'restated')}/rows"
    restating.restated_rows(before, fresh, ctx.feed).write.option("compression", "zstd").parquet(path)
    changed = spark.read.parquet(path)
    touched = _dates(changed, "obs_date")
    kept = restating.on_dates(before, touched).join(changed.select(restating.KEYS), restating.KEYS, "left_anti")
    slices.replace(kept.withColumn("change", F.lit("kept"))
                   .unionByName(changed.withColumn("stored_at", F.localtimestamp())), touched)
    # Slices that this run did not touch still hold what an earlier one did.
    return slices.read().withColumn("change", F.when(F.col("obs_date").isin(*touched), F.col("change")).otherwise("kept"))


def past_reports(ctx: RunContext, run_dates: list[dt.date]) -> DataFrame:
    """Current and finished stock-outs as the loss report of each run date had them, in one plan.

    The daily collapse doesn't depend on later days, so all runs share it; each run then cleans and
    judges the days up to its own date.
    """
    days = ctx.days.drop("texts", "repeats").withColumns({c: F.lit(None).cast("string") for c in ("item_name", "sku_code", "sku_name")})
    panel = C.panel_from_collapsed(seen_on(days, run_dates, F.col("obs_date")), ctx.holidays)
    path = f"{run_folder(ctx.spark, 'past-panels')}/panel"
    panel.write.parquet(path)
    panel = ctx.spark.read.parquet(path)
    work_date = F.col("item_id.run_date")
    current = R.current_stockout_rows(panel, work_date, seen_on(ctx.demand, run_dates))
    finished = R.episode_stockouts(panel, STRICT, work_date)
    rows = R.report_rules(R.union_reports(current, finished), work_date)
    return (rows.withColumn("run_date", work_date).withColumn("item_id", F.col("item_id.id"))
            .join(ctx.demand, "item_id", "left").withColumn("lost_sales", R.lost_sales_expr())
            .select(*BACKFILL_SCHEMA.fieldNames()))


def with_new_rows(reports: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Adds the section 'new': current rows that the run before didn't have."""
    following = F.create_map(*[F.lit(d) for pair in zip(run_dates, run_dates[1:]) for d in pair]) \
        if len(run_dates) > 1 else None
    current = reports.filter(F.col("section") == "current")
    new = current
    if following is not None:
        known = current.select(following[F.col("run_date")].alias("run_date"), "item_id", "start_date")
        new = current.join(known, ["run_date", "item_id", "start_date"], "left_anti")
    return reports.unionByName(new.withColumn("section", F.lit("new")))


def backfill_reports(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                     last: dt.date | None = None, store: str | None = None) -> DataFrame:
    """The loss report of every business day of a past range, as that day's run would have given it.

    By default the range is the week up to the work date.  Each run's sections are stored under its
    run date; another backfill replaces whole run dates.
    """
    ctx = context(spark, data_dir)
    last = last or ctx.work_date
    first = first or last - dt.timedelta(days=BACKFILL_DAYS)
    run_dates = _dates(ctx.panel.filter(F.col("obs_date").between(first, last)), "obs_date")
    slices = SliceStore(spark, store or f"{run_folder(spark, 'backfill')}/reports", BACKFILL_SCHEMA, "run_date")
    if run_dates:
        slices.replace(with_new_rows(past_reports(ctx, run_dates), run_dates), run_dates)
    return slices.read().filter(F.col("run_date").between(first, last))


def last_own_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item now out of stock: when we last received it, how much, and how long ago."""
    ctx = context(spark, data_dir)
    out = R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand).select("item_id")
    return out.join(E.last_receipts(ctx.panel), "item_id", "left").select(
        "item_id", "last_receipt_date", "receipt_volume",
        F.datediff(F.lit(ctx.work_date), "last_receipt_date").alias("days_since"))


def report_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the previous report's stock-outs: restocks in each period, and when we were back."""
    ctx = context(spark, data_dir)
    open_end = F.col("end_date").isNull()
    periods = (ctx.table("previous_report").filter(F.col("start_date").isNotNull())
               .select("item_id", "start_date", open_end.alias("open"), F.trim("status").alias("status"),
                       F.coalesce("end_date", F.lit(ctx.work_date)).alias("end_date")).distinct())
    restocked = restocks_in_periods(ctx.panel, periods).groupBy(*periods.columns).agg(
        F.count(F.lit(1)).alias("restock_count"), F.sum("volume").alias("restock_volume"),
        F.collect_set("competitor").alias("_by"))
    in_stock = ctx.panel.filter(F.col("own_stock") > 0).groupBy("item_id").agg(
        F.array_sort(F.collect_list("obs_date")).alias("_in_stock"))
    names = ordered_names([(c, F.array_contains("_by", c)) for c in COMPETITORS])
    return (periods.join(restocked, periods.columns, "left").join(in_stock, "item_id", "left")
            .select("item_id", "start_date", F.when(~F.col("open"), F.col("end_date")).alias("end_date"), "status",
                    F.coalesce("restock_count", F.lit(0)).alias("restock_count"),
                    F.coalesce("restock_volume", F.lit(0.0)).alias("restock_volume"),
                    F.coalesce(names, F.lit("")).alias("competitors"),
                    F.get(F.filter("_in_stock", lambda d: d > F.col("start_date")), 0).alias("back_on")))


def resumable_extract(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                      last: dt.date | None = None, store: str | None = None) -> DataFrame:
    """Copy the feed to a store day by day; days already held in full are not fetched again."""
    slices = SliceStore(spark, store or f"{run_folder(spark, 'extract')}/feed", SLICE_SCHEMA, "obs_date")
    extract_slices(context(spark, data_dir).feed, slices, first, last)
    held = slices.read()
    for bound, keeps in ((first, held["obs_date"] >= F.lit(first)), (last, held["obs_date"] <= F.lit(last))):
        held = held.filter(keeps) if bound else held
    return held.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items"),
        F.max("loaded_at").alias("last_loaded"))
