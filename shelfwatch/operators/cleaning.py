"""From raw SKU snapshots to the clean item x business-day panel.

Only the first steps touch raw rows.  They cross one exchange, by item and
day, as sets that are built map-side, so copies collapse before it; there
each SKU's latest snapshot is chosen and the days are collapsed.  After that
there is one row per item and day, and every per-item window is bounded by
the number of days, whatever the raw volume.  Item texts join at the end,
since the list of a large item's SKUs would else cross every exchange once
per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (ACTIVE_FLAG, BIG_STOCK, DEFAULT_CUTOFF, GAP_RETURN_TOLERANCE, MAX_GAP_ROWS,
                      MEASURE_COLUMNS, PRICE_COLUMNS, SMALL_STOCK, STOCK_COLUMNS, TEXT_COLUMNS)
from ..functions.columns import clean_text, nan_to_null, round_half_even, stock_value, weekday

PANEL_COLUMNS = ("item_id", "obs_date", *MEASURE_COLUMNS, *PRICE_COLUMNS,
                 "weekday", "item_name", "sku_code", "sku_name")

DAY_KEYS = ("item_id", "obs_date")


def _cutoff_literal(cutoff: str | dt.date) -> Column:
    return F.lit(str(cutoff)).cast("date").cast("timestamp_ntz")


def active_after_cutoff(feed: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Active rows (flag exactly 'Да') observed strictly after the cutoff day's midnight."""
    return feed.filter((F.col("active_flag") == F.lit(ACTIVE_FLAG))
                       & (F.col("obs_ts") > _cutoff_literal(cutoff)))


def base_filter(feed: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Active rows after the cutoff, exact repeats kept once.

    Spark's ``distinct`` compares every column, treating NULL as equal to
    NULL and NaN as equal to NaN, which is the repeat rule wanted here.
    """
    return active_after_cutoff(feed, cutoff).distinct()


def coerce_measures(feed: DataFrame) -> DataFrame:
    """Missing or NaN stock becomes 0; a NaN price becomes NULL."""
    out = feed
    for c in MEASURE_COLUMNS:
        out = out.withColumn(c, stock_value(c))
    for c in PRICE_COLUMNS:
        out = out.withColumn(c, nan_to_null(c))
    return out


def last_of_day(feed: DataFrame) -> DataFrame:
    """One row per item and day: the snapshot with the latest observation time.

    A ``max`` over a struct led by ``obs_ts`` picks one whole row per group
    with a partial aggregate, so a hot item is combined before the shuffle.
    Ties on ``obs_ts`` are broken by the remaining fields, deterministically.
    """
    fields = ["obs_ts", "loaded_at", "own_stock", *STOCK_COLUMNS, "sku_code"]
    picked = (feed.filter(F.col("item_id").isNotNull())
              .withColumn("obs_date", F.to_date("obs_ts"))
              .groupBy("item_id", "obs_date")
              .agg(F.max(F.struct(*fields)).alias("r")))
    return picked.select("item_id", "obs_date", "r.obs_ts", "r.own_stock",
                         *[f"r.{c}" for c in STOCK_COLUMNS], "r.sku_code")


def counted_rows(feed: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The feed rows the daily collapse counts.

    Active rows after the cutoff with a key, repeats kept once, and per
    item, trimmed SKU code and day only the rows with the latest
    ``obs_ts`` and, among those, the latest ``loaded_at`` (all tied rows).
    Adds ``obs_date``, ``sku_key`` and ``repeats``, the number
    of exact repeats dropped from all rows of the item's day.
    """
    rows = active_after_cutoff(feed, cutoff).filter(F.col("item_id").isNotNull()).drop("active_flag")
    # Adding 0.0 makes a negative zero positive, so that both count as equal.
    values = [(F.col(name) + F.lit(0.0)).alias(name) if kind == "double" else F.col(name)
              for name, kind in rows.dtypes if name != "item_id"]
    # Sets of a day's rows are built map-side too, so a group of copies, however large, reaches
    # the one exchange as one row per task.  All that follows up to the daily measures stays there.
    days = (rows.withColumn("obs_date", F.to_date("obs_ts"))
            .groupBy(*DAY_KEYS).agg(F.collect_set(F.struct(*values)).alias("_rows"), F.count(F.lit(1)).alias("_n")))
    spread = (days.select(*DAY_KEYS, (F.col("_n") - F.size("_rows")).alias("repeats"), F.inline("_rows"))
              .withColumn("sku_key", F.trim("sku_code")))
    latest = Window.partitionBy(*DAY_KEYS, "sku_key").orderBy(F.desc("obs_ts"), F.desc("loaded_at"))
    return spread.withColumn("_rank", F.rank().over(latest)).filter(F.col("_rank") == 1).drop("_rank")


def _competitor_combine(c: str) -> Column:
    """At most one distinct positive value: the maximum; else the sum of all rows."""
    v = stock_value(c)
    positive = F.when(v > 0, v)
    return F.when(F.min(positive) < F.max(positive), F.sum(v)).otherwise(F.max(v))


def _median_positive(c: str) -> Column:
    v = nan_to_null(c)
    return F.coalesce(F.median(F.when(v > 0, v)), F.lit(0.0))


def daily_measures(rows: DataFrame, *more: Column) -> DataFrame:
    """Own stock summed, competitor stock combined and prices' positive median, per item and day.

    ``rows`` are counted rows; ``more`` are further aggregates of an item's day.
    """
    return (rows.groupBy(*DAY_KEYS)
            .agg(F.sum(stock_value("own_stock")).alias("own_stock"),
                 *[_competitor_combine(c).alias(c) for c in STOCK_COLUMNS],
                 *[_median_positive(c).alias(c) for c in PRICE_COLUMNS], *more))


def first_seen_texts(rows: DataFrame) -> DataFrame:
    """One row per item, kind of text and distinct value, with the time it was first seen."""
    texts = rows.select("item_id", "obs_ts", F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), clean_text(c).alias("value")) for c in TEXT_COLUMNS])).alias("t"))
    return (texts.filter(F.col("t.value").isNotNull())
            .groupBy("item_id", F.col("t.kind").alias("kind"), F.col("t.value").alias("value"))
            .agg(F.min("obs_ts").alias("first_ts")))


def texts_by_item(firsts: DataFrame) -> DataFrame:
    """Per item, its first name and its SKU codes and names in first-seen order."""
    def joined(kind: str) -> Column:
        seen = F.array_sort(F.collect_list(
            F.when(F.col("kind") == kind, F.struct("first_ts", "value"))))
        return F.when(F.size(seen) > 0,
                      F.array_join(F.transform(seen, lambda x: x["value"]), "; "))

    first_name = F.min(F.when(F.col("kind") == "item_name", F.struct("first_ts", "value")))
    return (firsts.groupBy("item_id")
            .agg(first_name["value"].alias("item_name"),
                 joined("sku_code").alias("sku_code"),
                 joined("sku_name").alias("sku_name")))


def item_text_rollup(rows: DataFrame) -> DataFrame:
    """Per item: the first non-empty name, and distinct SKU codes and names in first-seen order.

    Values are first reduced to one row per item and distinct value (with
    its first time), so the per-item list holds distinct values only and
    never the item's raw rows.
    """
    return texts_by_item(first_seen_texts(rows))


def day_texts() -> Column:
    """Aggregate of an item's day: ``texts``, the distinct texts of its rows with their times."""
    return F.collect_set(F.struct("obs_ts", *TEXT_COLUMNS)).alias("texts")


def spread_texts(days: DataFrame) -> DataFrame:
    """The texts that daily rows hold, one row each."""
    return days.select("item_id", F.explode("texts").alias("r")).select("item_id", "r.*")


def daily_rows(feed: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per item and day with all that later steps need of the raw SKU rows.

    Measures and weekday; ``texts``, the day's distinct texts with their times;
    and ``repeats``, the exact repeats dropped.
    """
    return (daily_measures(counted_rows(feed, cutoff), day_texts(), F.max("repeats").alias("repeats"))
            .withColumn("weekday", weekday("obs_date")))


def with_item_texts(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Panel rows with the texts that the daily rows hold of their item."""
    return rows.join(item_text_rollup(spread_texts(days)), "item_id", "left").select(*PANEL_COLUMNS)


def collapse_daily(feed: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per item and day from the raw SKU rows (measures, weekday, item text)."""
    days = daily_rows(feed, cutoff)
    return with_item_texts(days, days)


def zero_small_stocks(panel: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS,
                      small: float = SMALL_STOCK, big: float = BIG_STOCK) -> DataFrame:
    """In series whose all-time maximum exceeds ``big``, values <= ``small`` become 0."""
    item = Window.partitionBy("item_id")
    out = panel
    for c in columns:
        out = out.withColumn(
            c, F.when((F.max(c).over(item) > big) & (F.col(c) <= small), F.lit(0.0))
            .otherwise(F.col(c)))
    return out


def business_days(panel: DataFrame, holidays: DataFrame | None = None,
                  holiday_list: Sequence[dt.date] | None = None,
                  date_col: str = "obs_date") -> DataFrame:
    """Keep Monday to Friday rows that are not holidays of either kind.

    A caller-supplied list replaces the holiday table.  The holiday table
    is a calendar with at most one row per date, so it is broadcast.
    """
    out = panel.filter(weekday(date_col) < 5)
    if holiday_list is not None:
        dates = [F.lit(d).cast("date") for d in holiday_list]
        return out.filter(~F.col(date_col).isin(*dates)) if dates else out
    if holidays is None:
        return out
    days = holidays.select(F.col("holiday_date").alias(date_col)).distinct()
    return out.join(F.broadcast(days), date_col, "left_anti")


def repair_stock_gaps(panel: DataFrame, columns: Sequence[str] = STOCK_COLUMNS,
                      tolerance: float = GAP_RETURN_TOLERANCE, longest: int = MAX_GAP_ROWS,
                      series: Sequence[str] = ("item_id",)) -> DataFrame:
    """Interpolate short drops to zero in series that return to their level.

    A gap is up to ``longest`` consecutive zero rows of an item between two
    positive values that differ by at most ``tolerance``.  A row is zero if
    its value or the four competitors' total is 0.  Where a row fits several
    gaps, the longest one, and of those the earliest, sets its value.
    Rows that agree in the columns ``series`` form one series.
    """
    order = Window.partitionBy(*series).orderBy("obs_date")
    total = sum((F.col(c) for c in STOCK_COLUMNS), F.lit(0.0))
    flagged = panel.withColumns({f"_zero_{c}": (F.col(c) == 0) | (total == 0) for c in columns})
    # Each row sees the rows up to ``longest`` before and after it, numbered from the earliest.
    steps = range(2 * longest + 1)
    near = {f"{name}_{k}": F.lead(name, k - longest).over(order)
            for c in columns for name in (c, f"_zero_{c}") for k in steps}

    def filled(c: str, length: int, place: int) -> Column:
        """Value of the ``place``-th row of a gap, if the row is one."""
        first = longest - place
        before, after = F.col(f"_near_{c}_{first}"), F.col(f"_near_{c}_{first + length + 1}")
        gap = (before > 0) & (after > 0)
        for k in range(first + 1, first + length + 1):
            gap = gap & F.col(f"_near__zero_{c}_{k}")
        level = F.abs(after - before) / F.greatest(before, F.lit(1.0)) <= tolerance
        return F.when(gap & level, round_half_even(before + (after - before) * place / (length + 1)))

    seen = flagged.withColumns({f"_near_{name}": value for name, value in near.items()})
    repaired = {c: F.coalesce(*[filled(c, length, place) for length in range(longest, 0, -1)
                                for place in range(length, 0, -1)], F.col(c)) for c in columns}
    return seen.withColumns(repaired).select(*panel.columns)


def derived_columns(panel: DataFrame) -> DataFrame:
    """Adds the competitors' total stock and the weekday (Monday 0)."""
    return (panel.withColumn("competitor_total", sum((F.col(c) for c in STOCK_COLUMNS), F.lit(0.0)))
            .withColumn("weekday", weekday("obs_date")))


def clean_panel(feed: DataFrame, holidays: DataFrame | None = None,
                cutoff: str | dt.date = DEFAULT_CUTOFF,
                holiday_list: Sequence[dt.date] | None = None) -> DataFrame:
    """The clean item x business-day panel.

    Base filter, daily collapse, small-stock zeroing, business days, gap
    repair, in that order: the zeroing maximum sees weekends and holidays,
    the repair does not.
    """
    return panel_from_collapsed(collapse_daily(feed, cutoff), holidays, holiday_list).select(*PANEL_COLUMNS)


def panel_from_collapsed(collapsed: DataFrame, holidays: DataFrame | None = None,
                         holiday_list: Sequence[dt.date] | None = None) -> DataFrame:
    """The clean panel from the daily collapse: zeroing, business days, gap repair.

    Further columns, such as item texts, are carried along.
    """
    zeroed = zero_small_stocks(collapsed)
    kept = business_days(zeroed, holidays, holiday_list)
    return repair_stock_gaps(kept)


def active_items(panel: DataFrame, months: int = 3, eps: float = 0.0) -> DataFrame:
    """Whole history of items anyone held above ``eps`` on or after (last date - months)."""
    if eps < 0:
        raise ValueError("eps must not be negative")
    last = panel.agg(F.max("obs_date")).first()[0]
    if last is None:
        return panel
    since = F.add_months(F.lit(last), -months)
    held = F.greatest(*[F.col(c) for c in MEASURE_COLUMNS]) > eps
    recent = (panel.filter((F.col("obs_date") >= since) & held)
              .select("item_id").distinct())
    return panel.join(recent, "item_id", "left_semi")
