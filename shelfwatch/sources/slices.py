"""Tables kept in slices by date, of which each is replaced whole or not at all.

A replacement writes new files beside the old ones and then records, in one
small file, which version of each slice counts.  Readers look only at recorded
versions: a run that is killed before the record leaves every slice as it was,
and one killed after it leaves every slice new.  Old versions stay on disk.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .tables import is_absent


class SliceStore:
    """Rows of ``schema`` below ``path``, in slices by the date column ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str):
        self.spark, self.path, self.schema, self.by = spark, path.rstrip("/"), schema, by
        self._records = T.StructType([T.StructField(by, T.DateType()), T.StructField("version", T.StringType()),
                                      T.StructField("rows", T.LongType())])

    def replace(self, rows: DataFrame, slices: Collection[dt.date]) -> None:
        """Put ``rows`` in the place of the given slices; one without rows becomes empty.

        The dates are few (at most one per calendar day).  Rows of other dates are left out.
        """
        if not slices:
            return
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (rows.select(*self.schema.fieldNames()).filter(F.col(self.by).isin(*slices))
         .hint("rebalance", self.by).write.partitionBy(self.by).parquet(f"{self.path}/rows/version={version}"))
        self._record(version, slices)

    def _record(self, version: str, slices: Collection[dt.date]) -> None:
        counts = self._read([version]).groupBy(self.by).agg(F.count(F.lit(1)).alias("rows"))
        named = self.spark.createDataFrame([(d,) for d in slices], T.StructType([self._records[self.by]]))
        (named.join(counts, self.by, "left")
         .select(self.by, F.lit(version).alias("version"), F.coalesce("rows", F.lit(0)).alias("rows"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/slices"))

    def current(self) -> DataFrame:
        """Date, version and number of rows of each slice; empty if nothing is stored yet."""
        try:
            records = self.spark.read.schema(self._records).parquet(f"{self.path}/slices")
        except AnalysisException as exc:
            if not is_absent(exc):
                raise
            records = self.spark.createDataFrame([], self._records)
        newest = F.max(F.struct("version", "rows"))
        return records.groupBy(self.by).agg(newest.alias("r")).select(self.by, "r.version", "r.rows")

    def _read(self, versions: Collection[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, self._records["version"]])
        if not versions:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
                .parquet(*[f"{self.path}/rows/version={v}" for v in sorted(versions)])
                .select(*schema.fieldNames()))

    def read(self, slices: Collection[dt.date] | None = None) -> DataFrame:
        """The rows of all slices, or of the given ones, whose files alone are then looked at."""
        current = [(r[self.by], r["version"]) for r in self.current().filter("rows > 0").collect()
                   if slices is None or r[self.by] in slices]
        named = self.spark.createDataFrame(current, T.StructType(self._records.fields[:2]))
        # One row per stored date: a bounded side to broadcast.
        return (self._read({version for _, version in current})
                .join(F.broadcast(named), [self.by, "version"]).select(*self.schema.fieldNames()))
