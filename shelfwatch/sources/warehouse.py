"""Warehouse tables: a JDBC table, or a Parquet table folder when no URL is given.

Writes go through Spark's JDBC writer in batches (``batchsize``), with
``truncate`` on a full replace so the table's definition survives.  The
folder form serves sites without a database and local runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..config import PRICE_COLUMNS, STOCK_COLUMNS

FLOAT_COLUMNS = ("own_stock", *STOCK_COLUMNS, *PRICE_COLUMNS)


def warehouse_types(df: DataFrame, text_columns: tuple[str, ...] = (),
                    float_columns: tuple[str, ...] = FLOAT_COLUMNS,
                    time_columns: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse types: bigint ids, single floats without NaN or infinity,
    'nan' text as NULL and times cut to whole seconds."""
    out = df
    if "item_id" in out.columns:
        out = out.withColumn("item_id", F.col("item_id").cast("long"))
    for c in float_columns:
        if c in out.columns:
            v = F.col(c).cast("float")
            bad = F.isnan(v) | (F.abs(v) == F.lit(float("inf")).cast("float"))
            out = out.withColumn(c, F.when(bad, F.lit(None).cast("float")).otherwise(v))
    for c in text_columns:
        if c in out.columns:
            out = out.withColumn(c, F.when(F.lower(F.trim(F.col(c))) == "nan", F.lit(None))
                                 .otherwise(F.col(c)))
    for c in time_columns:
        if c in out.columns:
            t = F.col(c).cast("timestamp_ntz")
            fraction = (F.extract(F.lit("SECOND"), t) % 1).cast("decimal(18,6)")
            out = out.withColumn(c, t - F.make_dt_interval(secs=fraction))
    return out


@dataclass
class WarehouseTable:
    """Where a warehouse table lives: a JDBC ``url`` and ``name``, or a folder ``path``."""

    name: str
    url: str | None = None
    path: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 100_000

    def __post_init__(self):
        if not self.url and not self.path:
            raise ValueError("a warehouse table needs a JDBC url or a folder path")

    def _jdbc_props(self, **extra: str) -> dict[str, str]:
        return {**self.properties, "batchsize": str(self.batch_size), **extra}

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            return spark.read.jdbc(self.url, self.name, properties=self._jdbc_props())
        return spark.read.parquet(self.path)

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.read(spark).schema
            return True
        except AnalysisException:
            return False
        except Exception:
            if self.url:
                return False
            raise

    def create_if_absent(self, spark: SparkSession, schema: T.StructType) -> None:
        if not self.exists(spark):
            self.append(spark.createDataFrame([], schema))

    def stored_dates(self, spark: SparkSession, date_col: str) -> list[dt.date]:
        """Distinct dates held by the table (one per calendar day at most).

        A JDBC table answers with a pushed-down ``SELECT DISTINCT``.  Any
        failure propagates, so a caller never loads without knowing them.
        """
        if self.url:
            query = f"SELECT DISTINCT {date_col} AS d FROM {self.name}"
            dates = spark.read.jdbc(self.url, f"({query}) stored_dates",
                                    properties=self._jdbc_props())
        else:
            dates = spark.read.parquet(self.path).select(F.col(date_col).alias("d")).distinct()
        return [r["d"] for r in dates.collect() if r["d"] is not None]

    def append(self, df: DataFrame) -> None:
        if self.url:
            df.write.mode("append").jdbc(self.url, self.name, properties=self._jdbc_props())
        else:
            (df.write.mode("append").option("maxRecordsPerFile", self.batch_size)
             .parquet(self.path))

    def replace(self, df: DataFrame) -> None:
        """Empty (or create) the table, then load ``df``."""
        if self.url:
            df.write.mode("overwrite").jdbc(self.url, self.name,
                                            properties=self._jdbc_props(truncate="true"))
        else:
            (df.write.mode("overwrite").option("maxRecordsPerFile", self.batch_size)
             .parquet(self.path))
