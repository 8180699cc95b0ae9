"""Streaming ingest of the feed into a deduplicated raw store.

Each micro-batch is merged into the store: rows already stored are left
out with a null-safe anti-join on every column, so a repeat is kept once
however batches fall, and a batch replayed after a restart adds nothing.
The store is partitioned by the day of one of its times, by default by load
day; an exact repeat shares that day, which limits each merge to the
partitions of the batch's own days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..config import DEFAULT_CUTOFF, STOCK_COLUMNS
from ..operators.cleaning import active_after_cutoff
from ..sources.tables import FEED_SCHEMA, is_absent

STORED_COLUMNS = ("obs_ts", "obs_date", "item_id", "sku_code", "own_stock", *STOCK_COLUMNS,
                  "loaded_at")


def read_days(spark: SparkSession, store: str, days: Collection[dt.date] | None = None,
              part: str = "load_day") -> DataFrame | None:
    """Stored rows of the given days (of all without them); None if there is no store yet."""
    try:
        stored_schema = T.StructType(FEED_SCHEMA.fields + [T.StructField(part, T.DateType())])
        held = spark.read.schema(stored_schema).parquet(store)
    except AnalysisException as exc:
        if not is_absent(exc):
            raise
        return None
    return (held if days is None else held.filter(F.col(part).isin(*days))).drop(part)


def merge_into_store(batch: DataFrame, store: str, part: str = "load_day",
                     time: str = "loaded_at") -> list[dt.date]:
    """Append the batch's rows that the store does not hold yet, each once.

    The store's partitions ``part`` are the days of the column ``time``; returns those of the batch.
    """
    spark = batch.sparkSession
    rows = batch.select(*FEED_SCHEMA.fieldNames()).distinct()
    days = [r["d"] for r in batch.select(F.to_date(time).alias("d")).distinct().collect()]
    if not days:
        return days
    held = read_days(spark, store, days, part)
    if held is not None:
        cond = None
        for c in FEED_SCHEMA.fieldNames():
            eq = rows[c].eqNullSafe(held[c])
            cond = eq if cond is None else cond & eq
        rows = rows.join(held, cond, "left_anti")
    rows.withColumn(part, F.to_date(time)).write.mode("append").partitionBy(part).parquet(store)
    return days


def start_feed_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      cutoff: str = DEFAULT_CUTOFF, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the ingest over every file now in ``landing``; it stops once they are done."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = active_after_cutoff(reader.parquet(landing), cutoff)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into_store(batch, store)

    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_raw_store(spark: SparkSession, store: str) -> DataFrame:
    """Stored raw rows with their day; the columns the ingest promises."""
    held = spark.read.parquet(store)
    return held.withColumn("obs_date", F.to_date("obs_ts")).select(*STORED_COLUMNS)


def run_until_drained(start: Callable[[], StreamingQuery]) -> None:
    """Run an available-now query to its end and surface its failure, if any."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
