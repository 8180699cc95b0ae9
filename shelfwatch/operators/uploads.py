"""Manual text uploads of the feed: key modes, parsing, quarantine and late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MEASURE_COLUMNS, PRICE_COLUMNS
from ..functions.columns import (key_analysis, key_lookup, key_storage, parse_decimal,
                                 parse_upload_time)
from ..sources.tables import FEED_SCHEMA

PARSED_COLUMNS = ("obs_ts", "item_id", "active_flag", "item_name", "sku_code", "sku_name",
                  *MEASURE_COLUMNS, *PRICE_COLUMNS, "source_file")


def normalize_keys(uploads: DataFrame) -> DataFrame:
    """Date and item key of each upload row read in the analysis, storage and lookup modes."""
    return uploads.select(
        F.col("obs_date").alias("raw_obs_date"), F.col("item_id").alias("raw_item_id"),
        parse_upload_time("obs_date").alias("obs_ts"),
        key_analysis("item_id").alias("key_analysis"),
        key_storage("item_id").alias("key_storage"),
        key_lookup("item_id").alias("key_lookup"))


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Typed rows plus a ``reject_reason`` (NULL when the date and key are readable)."""
    ts, key = parse_upload_time("obs_date"), key_analysis("item_id")
    reason = (F.when(ts.isNull() & key.isNull(), "unreadable date and key")
              .when(ts.isNull(), "unreadable date")
              .when(key.isNull(), "unreadable key"))
    return uploads.select(
        ts.alias("obs_ts"), key.alias("item_id"),
        "active_flag", "item_name", "sku_code", "sku_name",
        *[F.coalesce(parse_decimal(c), F.lit(0.0)).alias(c) for c in MEASURE_COLUMNS],
        *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS],
        "source_file", reason.alias("reject_reason"),
        F.col("obs_date").alias("raw_obs_date"), F.col("item_id").alias("raw_item_id"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "raw_obs_date", "raw_item_id", "source_file", "reject_reason")


def known_name(c: str) -> Column:
    """An item name for comparison: trimmed, in lower case, NULL if it says nothing."""
    name = F.lower(F.trim(c))
    return F.when(~name.isin("", "nan", "none"), name)


def _only(value: Column) -> Column:
    """The one value of a group other than NULL; NULL if there are several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def rescued(parsed: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows with an unreadable date or key, completed where the rest leaves no doubt.

    A missing key is that of the one item with the row's name in the feed; a missing day is the one
    day that its file's readable dates fall on.  Readable keys and dates stay.  ``rescued`` tells
    whether both are known now.
    """
    items = feed.groupBy(known_name("item_name").alias("_name")).agg(_only(F.col("item_id")).alias("_item"))
    files = parsed.groupBy("source_file").agg(_only(F.to_date("obs_ts")).alias("_day"))
    rows = (parsed.filter(F.col("reject_reason").isNotNull()).withColumn("_name", known_name("item_name"))
            .join(items.filter("_name IS NOT NULL AND _item IS NOT NULL"), "_name", "left")
            .join(files.filter("_day IS NOT NULL"), "source_file", "left")
            .withColumn("item_id", F.coalesce("item_id", "_item"))
            .withColumn("obs_ts", F.coalesce("obs_ts", F.col("_day").cast("timestamp_ntz"))))
    return rows.select(*parsed.columns, (F.col("item_id").isNotNull() & F.col("obs_ts").isNotNull()).alias("rescued"))


def filling_gaps(uploads: DataFrame, feed: DataFrame) -> DataFrame:
    """Uploads, as feed rows, for the item-days of which the feed has no row, active or not.

    They have no load time, and copies from several files are the same row.
    """
    days = feed.select("item_id", F.to_date("obs_ts").alias("_day")).distinct()
    return (uploads.withColumn("_day", F.to_date("obs_ts")).join(days, ["item_id", "_day"], "left_anti")
            .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")).select(*FEED_SCHEMA.fieldNames()).distinct())


def late_rows_report(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load day: rows, rows loaded ``late_days`` or more after observation,
    corrections of an already loaded observation, and the largest lag.

    Repeated rows are counted before the exchange, so a row with many copies is one row in it.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("obs_ts"))
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    earlier = (Window.partitionBy("item_id", "sku_code", "obs_ts").orderBy("_t")
               .rangeBetween(Window.unboundedPreceding, -1))
    own = F.col("own_stock")
    counted = (feed.groupBy("item_id", "sku_code", "obs_ts", "loaded_at", "own_stock")
               .agg(F.count(F.lit(1)).alias("_copies")))
    rows = (counted.withColumn("_t", micros)
            .withColumn("_lo", F.min(own).over(earlier))
            .withColumn("_hi", F.max(own).over(earlier))
            .withColumn("_nulls", F.count_if(own.isNull()).over(earlier))
            .withColumn("_vals", F.count(own).over(earlier)))
    differs = (F.when(own.isNull(), F.col("_vals") > 0)
               .otherwise((F.col("_nulls") > 0) | (F.col("_lo") != own) | (F.col("_hi") != own)))
    flagged = rows.withColumn("_corr", F.coalesce(differs, F.lit(False)))
    return (flagged.groupBy(F.to_date("loaded_at").alias("load_date"))
            .agg(F.sum("_copies").alias("rows"),
                 F.sum(F.when(lag >= late_days, F.col("_copies")).otherwise(0)).alias("late_rows"),
                 F.sum(F.when(F.col("_corr"), F.col("_copies")).otherwise(0)).alias("corrections"),
                 F.max(lag).alias("max_lag_days")))
