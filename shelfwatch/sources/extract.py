"""Date-range extracts from a source database over JDBC.

The range filter ``start <= obs_ts < end + 1 day`` is pushed to the
database, and the read is split into parallel range queries on the
timestamp column, one per partition, so no single connection carries the
whole extract.  An empty range writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .slices import SliceStore
from .stores import append_raw, extract_range, raw_rows

# Days that a resumable extract fetches before it records them as finished.
DAYS_PER_STEP = 31


def read_date_range(spark: SparkSession, url: str, table: str, start: dt.date, end: dt.date,
                    properties: dict[str, str] | None = None, ts_col: str = "obs_ts",
                    partitions: int = 16, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``table`` with ``start <= ts_col < end + 1 day``, read in parallel ranges."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    props = {**(properties or {}), "fetchsize": str(fetch_size)}
    df = spark.read.jdbc(url, table, column=ts_col, lowerBound=lo.isoformat(sep=" "),
                         upperBound=hi.isoformat(sep=" "), numPartitions=partitions,
                         properties=props)
    return df.filter((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def extract_to_raw_store(spark: SparkSession, url: str, table: str, start: dt.date, end: dt.date,
                         store: str, load_id: str, properties: dict[str, str] | None = None) -> bool:
    """Append a database date range to the raw store; False when the range is empty."""
    return append_raw(raw_rows(read_date_range(spark, url, table, start, end, properties)),
                      store, load_id)


def extract_slices(source: DataFrame, slices: SliceStore, first: dt.date | None = None,
                   last: dt.date | None = None, days_per_step: int = DAYS_PER_STEP) -> list[dt.date]:
    """Copy a feed day by day; returns the days fetched.

    A day is fetched if the store lacks it or holds another number of rows than the source has
    now, which costs one count by day of the source.  Each step's days are recorded as soon as they
    are stored, so a run that breaks resumes at the first unfinished step.
    """
    if first or last:
        source = extract_range(source, first or dt.date(1, 1, 1), last or dt.date(9999, 12, 30))
    present = source.groupBy(F.to_date("obs_ts").alias("obs_date")).agg(F.count(F.lit(1)).alias("now"))
    held = slices.current().select("obs_date", "rows")
    due = sorted(r["obs_date"] for r in present.join(held, "obs_date", "left")
                 .filter(~F.col("now").eqNullSafe(F.col("rows"))).select("obs_date").collect())
    for at in range(0, len(due), days_per_step):
        step = due[at:at + days_per_step]
        rows = extract_range(source, step[0], step[-1]).withColumn("obs_date", F.to_date("obs_ts"))
        slices.replace(rows, step)
    return due
