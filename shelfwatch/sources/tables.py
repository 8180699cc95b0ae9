"""Readers for the input tables, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

FEED_SCHEMA = T.StructType([
    T.StructField("obs_ts", T.TimestampNTZType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("active_flag", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("sku_code", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4",
        "price_c1", "price_c2", "price_c3", "price_c4")],
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MANUAL_FEED_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in (
        "obs_date", "item_id", "active_flag", "item_name", "sku_code", "sku_name",
        "own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4",
        "price_c1", "price_c2", "price_c3", "price_c4", "source_file")
])

PANEL_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4",
        "price_c1", "price_c2", "price_c3", "price_c4")],
    T.StructField("weekday", T.IntegerType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("sku_code", T.StringType()),
    T.StructField("sku_name", T.StringType()),
])

STORED_PANEL_SCHEMA = T.StructType(
    PANEL_SCHEMA.fields + [T.StructField("stored_at", T.TimestampNTZType())])

SCHEMAS = {
    "stock_feed": FEED_SCHEMA,
    "manual_feed": MANUAL_FEED_SCHEMA,
    "panel_store": STORED_PANEL_SCHEMA,
    "item_demand": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("monthly_demand", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("row_order", T.LongType()),
    ]),
    "item_rating": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("row_order", T.LongType()),
    ]),
    "item_supplier": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("row_order", T.LongType()),
    ]),
    "supplier_owner": T.StructType([
        T.StructField("supplier", T.StringType()),
        T.StructField("supplier_owner", T.StringType()),
        T.StructField("row_order", T.LongType()),
    ]),
    "holiday_dates": T.StructType([
        T.StructField("holiday_date", T.DateType()),
        T.StructField("kind", T.StringType()),
    ]),
    "previous_report": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("duration_days", T.IntegerType()),
        T.StructField("lost_sales", T.DoubleType()),
        T.StructField("report_date", T.DateType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def is_absent(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at the path, not for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that may be absent; an absent table reads as empty."""
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolves the path now
        return df
    except AnalysisException as exc:
        if not is_absent(exc):
            raise
        return spark.createDataFrame([], SCHEMAS[name])


def read_any(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Pick a reader by file extension: Parquet or CSV; others are rejected."""
    lowered = path.lower().rstrip("/")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if lowered.endswith(".parquet") or lowered.endswith(".pq"):
        return reader.parquet(path)
    if lowered.endswith(".csv"):
        return reader.option("header", header).csv(path)
    raise ValueError(f"unsupported input format: {path}")
