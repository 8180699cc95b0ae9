"""Competitor price moves and the recent history used for charts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COMPETITORS, PRICE_COLUMNS, STOCK_COLUMNS
from .episodes import by_date, running

# Order in which tied price changes name their competitor.
TIE_ORDER = ("c1", "c3", "c2", "c4")


def price_forward_fill(panel: DataFrame) -> DataFrame:
    """Zero prices count as missing; each missing price takes the item's last known one."""
    return panel.select(
        "item_id", "obs_date",
        *[F.last(F.when(F.col(p) != 0, F.col(p)), ignorenulls=True).over(running()).alias(p)
          for p in PRICE_COLUMNS])


def _pick(value: Column) -> Column:
    return F.coalesce(*[F.when(F.col(f"change_{c}") == value, F.lit(c)) for c in TIE_ORDER])


def price_changes(filled: DataFrame, w: dt.date) -> DataFrame:
    """Per item on date ``w``: each competitor's change and the extreme changes with their owner."""
    changes = filled.select(
        "item_id", "obs_date",
        *[(F.col(f"price_{c}") - F.lag(f"price_{c}").over(by_date())).alias(f"change_{c}")
          for c in COMPETITORS])
    cols = [F.col(f"change_{c}") for c in COMPETITORS]
    latest = (changes.filter(F.col("obs_date") == F.lit(w))
              .withColumn("max_change", F.greatest(*cols))
              .withColumn("min_change", F.least(*cols))
              .filter(F.col("max_change").isNotNull()))
    return latest.select("item_id", *[f"change_{c}" for c in COMPETITORS],
                         "max_change", _pick(F.col("max_change")).alias("max_competitor"),
                         "min_change", _pick(F.col("min_change")).alias("min_competitor"))


def top_price_moves(changes: DataFrame, filled: DataFrame, last: dt.date,
                    second_last: dt.date | None, rises: bool = True, n: int = 20) -> DataFrame:
    """The ``n`` largest rises (or drops) with that competitor's last two prices.

    The limit is the point of this report; Spark plans it as a distributed
    top-k, and the resulting ``n`` rows are what gets broadcast and ranked.
    """
    value, owner = ("max_change", "max_competitor") if rises else ("min_change", "min_competitor")
    order = [F.desc(value) if rises else F.asc(value), F.asc("item_id")]
    top = changes.orderBy(*order).limit(n).select(
        "item_id", F.col(owner).alias("competitor"), F.col(value).alias("change"))
    wanted = [last] + ([second_last] if second_last else [])
    prices = (filled.filter(F.col("obs_date").isin(*[F.lit(d) for d in wanted]))
              .join(F.broadcast(top.select("item_id")), "item_id", "left_semi")
              .groupBy("item_id")
              .agg(F.max(F.when(F.col("obs_date") == F.lit(last), F.struct(*PRICE_COLUMNS))).alias("l"),
                   F.max(F.when(F.col("obs_date") == F.lit(second_last),
                                F.struct(*PRICE_COLUMNS))).alias("p")))

    def chosen(prefix: str) -> Column:
        return F.coalesce(*[F.when(F.col("competitor") == c, F.col(f"{prefix}.price_{c}"))
                            for c in COMPETITORS])

    joined = top.join(F.broadcast(prices), "item_id", "left")
    ranked = joined.withColumn("rank", F.row_number().over(Window.orderBy(*order_for(rises))))
    return ranked.select(F.col("rank").cast("int"), "item_id", "competitor", "change",
                         chosen("p").alias("price_prev"), chosen("l").alias("price_last"))


def order_for(rises: bool) -> list[Column]:
    return [F.desc("change") if rises else F.asc("change"), F.asc("item_id")]


def recent_history(panel: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest rows of each selected item, with own stock and competitor total."""
    newest = Window.partitionBy("item_id").orderBy(F.desc("obs_date"))
    total = sum((F.col(c) for c in STOCK_COLUMNS), F.lit(0.0))
    return (panel.join(items.select("item_id").distinct(), "item_id", "left_semi")
            .withColumn("_r", F.row_number().over(newest))
            .filter(F.col("_r") <= n)
            .select("item_id", "obs_date", "own_stock", total.alias("competitor_total")))


def competitor_daily_totals(panel: DataFrame, n: int = 20) -> DataFrame:
    """Total stock of each competitor and own stock on each of the ``n`` latest dates."""
    return (panel.groupBy("obs_date")
            .agg(F.sum("own_stock").alias("own_total"),
                 *[F.sum(f"stock_{c}").alias(f"total_{c}") for c in COMPETITORS])
            .orderBy(F.desc("obs_date")).limit(n))


def wide_history(history: DataFrame, names: DataFrame, value: str = "own_stock",
                 dates: Sequence[dt.date] = ()) -> DataFrame:
    """Item by date pivot of ``value``: one column per date, named yyyy-MM-dd.

    ``dates`` lists the columns (the caller collects them from the history,
    which holds at most a bounded number of distinct dates).
    """
    labels = [d.isoformat() for d in sorted(dates)]
    pivoted = (history.withColumn("_d", F.date_format("obs_date", "yyyy-MM-dd"))
               .groupBy("item_id").pivot("_d", labels).agg(F.first(value)))
    return names.join(pivoted, "item_id", "right").select("item_id", "item_name", *labels)
