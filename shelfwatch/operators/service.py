"""How well we served demand: availability per supplier, and sales that went to competitors while we were out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPETITORS, STOCK_COLUMNS
from .episodes import by_date, by_item, episode_rows
from .reports import first_per_key


def availability(panel: DataFrame, item_supplier: DataFrame, supplier_owner: DataFrame) -> DataFrame:
    """Days on which items were in stock, or only at competitors, by month and supplier, manager and in all.

    The panel is first summed up per item and month; an item has one supplier, so every level
    counts its items exactly from there.
    """
    own = F.col("own_stock") > 0
    months = panel.groupBy("item_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("item_days"), F.count_if(own).alias("own_days"),
        F.count_if(~own & (F.greatest(*STOCK_COLUMNS) > 0)).alias("missed_days"))
    owners = first_per_key(supplier_owner.filter(F.col("supplier").isNotNull()), "supplier", ["supplier_owner"])
    named = (months.join(first_per_key(item_supplier, "item_id", ["supplier"]), "item_id", "left")
             .join(owners, "supplier", "left"))
    month, owner, supplier = (F.col(c) for c in ("month", "supplier_owner", "supplier"))
    level = (F.when(F.grouping("supplier") == 0, "supplier").when(F.grouping("supplier_owner") == 0, "owner")
             .otherwise("all"))
    totals = named.groupingSets([[month, owner, supplier], [month, owner], [month]], month, owner, supplier).agg(
        level.alias("level"), F.count(F.lit(1)).alias("items"),
        *[F.sum(c).alias(c) for c in ("item_days", "own_days", "missed_days")])
    return totals.select("month", "level", "supplier_owner", "supplier", "items", "item_days", "own_days", "missed_days",
                         (F.col("own_days") / F.col("item_days")).alias("own_share"),
                         (F.col("missed_days") / F.col("item_days")).alias("missed_share"))


def _rate(units: Column, days: Column, counts: Column) -> tuple[Column, Column]:
    """Sums of the units sold and of the days that they took, over the rows that count."""
    return F.sum(F.when(counts, units)), F.sum(F.when(counts & units.isNotNull(), days))


def diverted_sales(panel: DataFrame, w: dt.date) -> DataFrame:
    """Per zero-stock episode and competitor, how much more it sold a day than while we were in stock.

    A fall of a competitor's stock that leaves some shows its sales since the item's previous row.
    """
    rows = (episode_rows(panel, "strict", w)
            .withColumn("_days", F.datediff("obs_date", F.lag("obs_date").over(by_date())))
            .withColumn("_usual", (F.col("own_stock") > 0) & (F.lag("own_stock").over(by_date()) > 0)))
    for c in COMPETITORS:
        stock, had = F.col(f"stock_{c}"), F.col(f"prev_{c}")
        rows = rows.withColumn(f"_sold_{c}", F.when((stock > 0) & (stock <= had), had - stock))
        units, days = _rate(F.col(f"_sold_{c}"), F.col("_days"), F.col("_usual"))
        rows = rows.withColumn(f"_usual_{c}", units.over(by_item()) / days.over(by_item()))
    after_start = F.col("obs_date") > F.col("span")
    rates = []
    for c in COMPETITORS:
        units, days = _rate(F.col(f"_sold_{c}"), F.col("_days"), after_start)
        rates.append(F.struct(F.lit(c).alias("competitor"), (units / days).alias("out_rate"),
                              F.first(f"_usual_{c}").alias("usual_rate")))
    episodes = rows.filter(F.col("span").isNotNull()).groupBy("item_id", F.col("span").alias("start_date")).agg(
        F.max(F.when(F.col("ep").isNotNull(), F.struct("obs_date", "next_date")))["next_date"].alias("end_date"),
        F.array(*rates).alias("rates"))
    length = F.datediff(F.coalesce("end_date", F.lit(w)), "start_date")
    return (episodes.select("item_id", "start_date", "end_date", F.explode("rates").alias("r"))
            .select("item_id", "start_date", "r.competitor", "end_date", "r.out_rate", "r.usual_rate",
                    ((F.col("r.out_rate") - F.col("r.usual_rate")) * length).alias("extra_units")))
