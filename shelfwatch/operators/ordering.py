"""Gap-free positions in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  scratch: str | None = None) -> DataFrame:
    """Adds a 1-based, gap-free position following ``order``.

    The rows are range-partitioned and sorted; within each partition the
    low bits of ``monotonically_increasing_id`` count rows in order, and
    the high bits name the partition.  Per-partition counts (one row per
    partition) give each partition's offset.  The numbered rows are written
    to ``scratch`` (a fresh folder of the run by default) and read back, so
    the sampled range bounds cannot change between the count and the
    numbering.
    """
    spark = df.sparkSession
    scratch = scratch or f"{run_folder(spark, 'positions')}/rows"
    (df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(scratch))
    sorted_rows = spark.read.parquet(scratch)
    local = (sorted_rows.withColumn("_part", F.shiftright("_mono", 33))
             .withColumn("_idx", F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: a bounded side to broadcast.
    numbered = local.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long"))
            .select(name, *df.columns))
