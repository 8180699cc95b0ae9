"""Incremental cleaning: newly loaded feed days become new dates of the panel store.

A batch costs its own size, however long the history.  It is merged into the
raw store, and only the days it touches are collapsed again, from their own
partitions.  What cleaning needs to know of the rest is kept per item (see
``ItemStates``): on how many days each stock series was large, for the
small-stock rule, and the item's texts.  The gap repair looks two rows back and
ahead, so it reads the collapsed days around the dates that it stores.

The two newest business days wait for later ones, since those decide their
repair.  Stored dates are never rewritten, exactly as in the batch append, and
have the values known when they were stored.  Text of a snapshot that a later
batch replaces stays known.

A batch that is cut off and replayed finds its item state recorded, or not at
all, so no day counts twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..config import BIG_STOCK, DEFAULT_CUTOFF, MAX_GAP_ROWS, MEASURE_COLUMNS, PRICE_COLUMNS, SMALL_STOCK
from ..functions.columns import weekday
from ..operators.cleaning import (PANEL_COLUMNS, active_after_cutoff, business_days, counted_rows, daily_measures,
                                  day_texts, first_seen_texts, repair_stock_gaps, spread_texts, texts_by_item)
from ..session import small_splits
from ..sources.slices import SliceStore
from ..sources.stores import append_dates, stored_dates
from ..sources.tables import FEED_SCHEMA, is_absent
from .feed import merge_into_store, read_days

# Business days after a day that its gap repair waits for.
REPAIR_DAYS = MAX_GAP_ROWS
# Known business days read around the dates to store; items with longer absences are read whole.
NEARBY_DAYS = 20

DAY_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("obs_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in (*MEASURE_COLUMNS, *PRICE_COLUMNS)]])
# ``large_<series>`` counts the days on which the series was above the large stock.
ITEM_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("first_date", T.DateType()), T.StructField("last_date", T.DateType()),
    *[T.StructField(f"large_{c}", T.LongType()) for c in MEASURE_COLUMNS]])
TEXT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("first_ts", T.TimestampNTZType())])
RECORD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("version", T.StringType()),
    T.StructField("settled", T.DateType())])


class ItemStates:
    """What is known per item after each batch; a batch's state counts once it is recorded."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def newest(self, up_to: int) -> T.Row | None:
        """The record of the last batch up to the given one."""
        try:
            records = self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.path}/records")
        except AnalysisException as exc:
            if not is_absent(exc):
                raise
            return None
        return (records.filter(F.col("batch_id") <= up_to)
                .agg(F.max(F.struct("batch_id", "version", "settled")).alias("r")).first()["r"])

    def _table(self, record: T.Row | None, name: str, schema: T.StructType) -> DataFrame:
        if record is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/version={record['version']}")

    def items(self, record: T.Row | None) -> DataFrame:
        return self._table(record, "items", ITEM_SCHEMA)

    def texts(self, record: T.Row | None) -> DataFrame:
        return self._table(record, "texts", TEXT_SCHEMA)

    def record(self, batch_id: int, items: DataFrame, texts: DataFrame, settled: dt.date | None) -> None:
        version = uuid.uuid4().hex
        items.write.parquet(f"{self.path}/items/version={version}")
        texts.write.parquet(f"{self.path}/texts/version={version}")
        (self.spark.createDataFrame([(batch_id, version, settled)], RECORD_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/records"))


def settled_until(business_dates: list[dt.date]) -> dt.date | None:
    """The newest of the sorted days that has as many later ones as the gap repair looks at."""
    return business_dates[-REPAIR_DAYS - 1] if len(business_dates) > REPAIR_DAYS else None


def items_after(before: DataFrame, replaced: DataFrame, days: DataFrame, holidays: DataFrame) -> DataFrame:
    """The item state once ``days`` stand in the place of ``replaced``."""
    def large(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("item_id", *[F.when(F.col(c) > BIG_STOCK, sign).otherwise(0).cast("long").alias(f"large_{c}")
                                        for c in MEASURE_COLUMNS])

    seen = business_days(days, holidays).select("item_id", F.col("obs_date").alias("first_date"),
                                                F.col("obs_date").alias("last_date"))
    changes = [large(replaced, -1), large(days, 1), seen]
    for change in changes:
        before = before.unionByName(change, allowMissingColumns=True)
    return before.groupBy("item_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        *[F.coalesce(F.sum(f"large_{c}"), F.lit(0)).alias(f"large_{c}") for c in MEASURE_COLUMNS])


def rows_around(days: SliceStore, known: list[dt.date], due: Collection[dt.date], items: DataFrame) -> DataFrame:
    """Collapsed business rows of the items on the due dates, with all rows that their gap repair looks at."""
    lo = max(known.index(min(due)) - NEARBY_DAYS, 0)
    nearby = known[lo:known.index(max(due)) + NEARBY_DAYS + 1]
    rows = days.read(nearby)
    if len(nearby) == len(known):
        return rows
    is_due = F.col("obs_date").isin(*due)
    reach = rows.groupBy("item_id").agg(
        F.min(F.when(is_due, F.col("obs_date"))).alias("from"), F.max(F.when(is_due, F.col("obs_date"))).alias("to"),
        F.array_sort(F.collect_list("obs_date")).alias("dates")).filter(F.col("from").isNotNull())
    before, after = F.array_position("dates", F.col("from")) - 1, F.size("dates") - F.array_position("dates", F.col("to"))
    absent = (reach.join(items, "item_id")
              .filter(((before < REPAIR_DAYS) & (F.col("first_date") < F.lit(nearby[0])))
                      | ((after < REPAIR_DAYS) & (F.col("last_date") > F.lit(nearby[-1]))))
              .select("item_id"))
    if absent.isEmpty():
        return rows
    return (rows.join(absent, "item_id", "left_anti")
            .unionByName(days.read(known).join(absent, "item_id", "left_semi")))


def cleaned_dates(rows: DataFrame, due: Collection[dt.date], items: DataFrame, texts: DataFrame) -> DataFrame:
    """Clean panel rows of the due dates."""
    counts = items.select("item_id", *[f"large_{c}" for c in MEASURE_COLUMNS])
    zeroed = rows.join(counts, "item_id").withColumns(
        {c: F.when((F.col(f"large_{c}") > 0) & (F.col(c) <= SMALL_STOCK), F.lit(0.0)).otherwise(F.col(c))
         for c in MEASURE_COLUMNS})
    return (repair_stock_gaps(zeroed).filter(F.col("obs_date").isin(*due))
            .join(texts_by_item(texts), "item_id", "left")
            .withColumn("weekday", weekday("obs_date")).select(*PANEL_COLUMNS))


def append_batch(batch: DataFrame, batch_id: int, raw_store: str, panel_store: str, state: str,
                 holidays: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> None:
    """Merge one batch of feed rows, and store the panel dates that it settles."""
    spark = batch.sparkSession
    touched = merge_into_store(batch, raw_store, "obs_day", "obs_ts")
    if not touched:
        return
    days = SliceStore(spark, f"{state}/days", DAY_SCHEMA, "obs_date")
    states = ItemStates(spark, f"{state}/items")
    before, now = states.newest(batch_id - 1), states.newest(batch_id)
    if before is None:
        # The raw store may hold days from before this stream.
        touched = [r[0] for r in read_days(spark, raw_store, None, "obs_day")
                   .select(F.to_date("obs_ts")).distinct().collect()]

    rows = counted_rows(read_days(spark, raw_store, touched, "obs_day"), cutoff)
    path = f"{state}/collapsed/{uuid.uuid4().hex}"
    # Measures and texts come from one pass over the raw rows.
    built = daily_measures(rows, day_texts())
    with small_splits(spark):
        built.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(built.schema).parquet(path)
    collapsed = stored.select(*DAY_SCHEMA.fieldNames())
    held = {r["obs_date"] for r in days.current().filter("rows > 0").collect()}
    held |= {r["obs_date"] for r in collapsed.select("obs_date").distinct().collect()}
    dates = spark.createDataFrame([(d,) for d in held], "obs_date date")
    known = sorted(r["obs_date"] for r in business_days(dates, holidays).collect())
    if now is None or now["batch_id"] != batch_id:
        texts = (states.texts(before).unionByName(first_seen_texts(spread_texts(stored)))
                 .groupBy("item_id", "kind", "value").agg(F.min("first_ts").alias("first_ts")))
        states.record(batch_id, items_after(states.items(before), days.read(touched), collapsed, holidays),
                      texts, settled_until(known))
        now = states.newest(batch_id)
    days.replace(collapsed, touched)

    # Dates that can be new: those touched, and those that waited for later ones.
    waited = before["settled"] if before else None
    due = [d for d in known if now["settled"] and d <= now["settled"]
           and (d in touched or waited is None or d > waited)]
    stored = set(stored_dates(spark, panel_store, due)) if due else set()
    due = [d for d in due if d not in stored]
    if due:
        items = states.items(now)
        append_dates(cleaned_dates(rows_around(days, known, due, items), due, items, states.texts(now)), panel_store)


def start_panel_append(spark: SparkSession, landing: str, raw_store: str, panel_store: str,
                       checkpoint: str, holidays: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Start the incremental cleaning over every file now in ``landing``.

    The state per item lies with the stream's checkpoint, since it belongs to its batches.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = active_after_cutoff(reader.parquet(landing), cutoff)

    def process(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, raw_store, panel_store, f"{checkpoint.rstrip('/')}/panel", holidays, cutoff)

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
