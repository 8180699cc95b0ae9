"""Data-quality and profile queries; each returns a small DataFrame.

Every profile is one aggregate pass (partial aggregation first), turned
into rows with an ``explode`` over a literal array where a long shape
reads better.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF, MEASURE_COLUMNS, PRICE_COLUMNS, STOCK_COLUMNS
from ..functions.columns import is_weekend, key_analysis, parse_decimal, parse_upload_time, weekday
from . import cleaning as C


def panel_profile(panel: DataFrame, w: dt.date) -> DataFrame:
    """Rows, items, dates, date range and items seen on the work date."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("obs_date").alias("dates"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
        F.count_distinct(F.when(F.col("obs_date") == F.lit(w), F.col("item_id"))).alias("items_on_work_date"))


def last_seen_dates(panel: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` dates on which most items were last seen, ties by date descending."""
    last = panel.groupBy("item_id").agg(F.max("obs_date").alias("last_date"))
    return (last.groupBy("last_date").agg(F.count(F.lit(1)).alias("items"))
            .orderBy(F.desc("items"), F.desc("last_date")).limit(n))


# Values that one task may sort, and parts that a wider range is cut into.
SORTED_VALUES = 100_000
RANGE_PARTS = 1000


def _value_at(values: DataFrame, rank: int, low: float, high: float, count: int, sorted_values: int) -> float:
    """The value with ``rank`` others before it, all ``count`` values lying between ``low`` and ``high``.

    Values are counted by part of their range, and the search goes on in the part that holds the rank,
    so no task ever holds more than ``sorted_values`` of them.
    """
    v = F.col("v")
    while low < high and count > sorted_values:
        width = (high - low) / RANGE_PARTS
        part = F.least(F.floor((v - low) / width), F.lit(RANGE_PARTS - 1)) if width else F.lit(0)
        parts = (values.filter(v.between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
                 .orderBy("part").collect())
        if len(parts) == 1:
            # Neighbouring floating point numbers: count them one by one.
            parts = (values.filter(v.between(low, high)).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                     .select("n", v.alias("low"), v.alias("high")).orderBy("low").collect())
        for found in parts:
            if rank < found["n"]:
                break
            rank -= found["n"]
        low, high, count = found["low"], found["high"], found["n"]
    if low == high:
        return low
    held = values.filter(v.between(low, high)).agg(F.sort_array(F.collect_list("v")).alias("all"))
    return held.select(F.get("all", F.lit(rank))).first()[0]


def exact_median(values: DataFrame, column: str, sorted_values: int = SORTED_VALUES) -> float | None:
    """The exact median of a column, interpolated between the two middle values; NULL and NaN don't count."""
    values = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    n, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not n:
        return None
    middle = [_value_at(values, rank, low, high, n, sorted_values) for rank in sorted({(n - 1) // 2, n // 2})]
    return sum(middle) / len(middle)


def own_stock_profile(panel: DataFrame) -> DataFrame:
    """Zero, positive and negative own stock, with shares and a warning band."""
    own = F.col("own_stock")
    stats = panel.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(own == 0).alias("zero_rows"),
        F.count_if(own > 0).alias("positive_rows"),
        F.count_if(own < 0).alias("negative_rows"),
        F.max(F.when(own > 0, own)).alias("max_positive"))
    zero_share = F.col("zero_rows") / F.col("_n")
    return stats.select(
        "zero_rows", "positive_rows", "negative_rows",
        zero_share.alias("zero_share"),
        (F.col("positive_rows") / F.col("_n")).alias("positive_share"),
        F.lit(exact_median(panel.filter(own > 0), "own_stock")).cast("double").alias("median_positive"),
        "max_positive",
        F.when(zero_share > 0.5, "high_zero").when(zero_share < 0.1, "low_zero")
        .otherwise("normal").alias("band"))


def _holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "obs_date") -> DataFrame:
    days = holidays.select(F.col("holiday_date").alias(date_col)).distinct().withColumn("_hol", F.lit(True))
    return (df.join(F.broadcast(days), date_col, "left")
            .withColumn("_hol", F.coalesce(F.col("_hol"), F.lit(False))))


def calendar_check(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekend rows and weekday holiday rows left in a stored panel."""
    flagged = _holiday_flag(panel.select("obs_date"), holidays)
    stats = flagged.agg(F.count_if(is_weekend("obs_date")).alias("weekend_rows"),
                        F.count_if(~is_weekend("obs_date") & F.col("_hol")).alias("holiday_rows"))
    return stats.withColumn("ok", (F.col("weekend_rows") == 0) & (F.col("holiday_rows") == 0))


def removed_dates(collapsed: DataFrame, panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dates of the daily collapse missing from the clean panel, with the reason."""
    per_date = collapsed.groupBy("obs_date").agg(F.count(F.lit(1)).alias("rows"))
    kept = panel.select("obs_date").distinct()
    lost = _holiday_flag(per_date.join(kept, "obs_date", "left_anti"), holidays)
    reason = (F.when(is_weekend("obs_date"), "weekend")
              .when(F.col("_hol"), F.concat(F.lit("holiday_"), F.year("obs_date").cast("string")))
              .otherwise("unexplained"))
    return lost.select("obs_date", reason.alias("reason"), "rows")


def missing_dates(stored_dates: DataFrame, anchor: dt.date, days_back: int = 15) -> DataFrame:
    """Calendar days of ``[anchor - days_back, anchor]`` absent from ``stored_dates``."""
    spark = stored_dates.sparkSession
    window = spark.range(days_back + 1).select(
        F.date_sub(F.lit(anchor), F.col("id").cast("int")).alias("obs_date"))
    start = F.date_sub(F.lit(anchor), days_back)
    held = (stored_dates.filter(F.col("obs_date").between(start, F.lit(anchor)))
            .select("obs_date").distinct())
    missing = window.join(held, "obs_date", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("missing_count"),
                       F.min("obs_date").alias("first_missing"),
                       F.max("obs_date").alias("last_missing"))


TIME_COLUMN = "obs_date"
KEY_COLUMN = "item_id"
NUMBER_COLUMNS = MEASURE_COLUMNS + PRICE_COLUMNS
UPLOAD_COLUMNS = ("obs_date", "item_id", "active_flag", "item_name", "sku_code", "sku_name",
                  *MEASURE_COLUMNS, *PRICE_COLUMNS)


def _readable(c: str) -> Column | None:
    if c == TIME_COLUMN:
        return parse_upload_time(c).isNotNull()
    if c == KEY_COLUMN:
        return key_analysis(c).isNotNull()
    if c in NUMBER_COLUMNS:
        return parse_decimal(c).isNotNull()
    return None


def coercion_audit(uploads: DataFrame) -> DataFrame:
    """Per upload column: rows, missing (NULL or blank), unreadable and the filled share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(UPLOAD_COLUMNS):
        missing = F.col(c).isNull() | (F.trim(F.col(c)) == "")
        readable = _readable(c)
        bad = F.lit(False) if readable is None else (~missing & ~readable)
        aggs += [F.count_if(missing).alias(f"_m{i}"), F.count_if(bad).alias(f"_b{i}")]
    stats = uploads.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_m{i}").alias("missing"), F.col(f"_b{i}").alias("bad"))
        for i, c in enumerate(UPLOAD_COLUMNS)])
    rows = stats.select(F.explode(entries).alias("e")).select("e.*")
    return rows.withColumn("filled_share",
                           F.when(F.col("rows") > 0,
                                  (F.col("rows") - F.col("missing")) / F.col("rows")))


def cleaning_audit(feed: DataFrame, holidays: DataFrame,
                   cutoff: str | dt.date = DEFAULT_CUTOFF,
                   days: DataFrame | None = None) -> DataFrame:
    """What cleaning changed, one row per step and column.

    'repeats': rows dropped as exact repeats; 'zeroed': cells set to 0 by
    the small-stock rule; 'repaired': competitor cells filled by the gap
    repair; 'weekend' and 'holiday': rows dropped by the calendar (a
    holiday on a weekend counts as weekend).  ``days`` are the feed's daily rows.
    """
    if days is None:
        days = C.daily_rows(feed, cutoff)
    # The daily rows know their repeats; rows without an item are in none of them.
    keyless = C.active_after_cutoff(feed, cutoff).filter(F.col("item_id").isNull())
    repeats = (keyless.groupBy(*keyless.columns).agg((F.count(F.lit(1)) - 1).alias("repeats"))
               .select("repeats").unionByName(days.select("repeats"))
               .agg(F.sum("repeats").alias("cells"))
               .select(F.lit("repeats").alias("step"), F.lit("*").alias("column_name"),
                       F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells")))

    # One pass: closed days form series of their own, so the gap repair doesn't see them among business days.
    originals = days.select("item_id", "obs_date", *MEASURE_COLUMNS, *[F.col(c).alias(f"_o_{c}") for c in MEASURE_COLUMNS])
    zeroed = _holiday_flag(C.zero_small_stocks(originals), holidays).withColumns(
        {"_open": (weekday("obs_date") < 5) & ~F.col("_hol"), **{f"_z_{c}": F.col(c) for c in MEASURE_COLUMNS}})
    repaired = C.repair_stock_gaps(zeroed, series=("item_id", "_open"))
    entries = [
        *[("zeroed", c, ~F.col(f"_z_{c}").eqNullSafe(F.col(f"_o_{c}"))) for c in MEASURE_COLUMNS],
        ("weekend", "*", weekday("obs_date") >= 5),
        ("holiday", "*", (weekday("obs_date") < 5) & F.col("_hol")),
        *[("repaired", c, F.col("_open") & ~F.col(c).eqNullSafe(F.col(f"_z_{c}"))) for c in STOCK_COLUMNS]]
    counts = repaired.agg(*[F.count_if(changed).alias(f"_{i}") for i, (_, _, changed) in enumerate(entries)])
    changes = counts.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(column).alias("column_name"), F.col(f"_{i}").alias("cells"))
        for i, (step, column, _) in enumerate(entries)])))
    return repeats.unionByName(changes)
