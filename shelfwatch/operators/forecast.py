"""The chance that an item in stock runs out soon, learned from what happened on earlier days.

The risk is the share of the item's own earlier days in stock that were followed by a stock-out.  Where
it has few such days, the share among items whose stock lasts about as long at their rate of sale weighs
more.  These kinds of items are few, so their table is small at any size of the panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 14
# Days back over which sales are counted.
SALES_DAYS = 30
# Kinds by how long stock lasts: doubling spans of days up to 2^8, and one for items that do not sell.
COVER_KINDS = 8
# Days in stock that the share of an item's kind counts for, beside the item's own.
KIND_DAYS = 60.0


def with_outcomes(panel: DataFrame, demand: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Rows in stock with their kind, which looks back only, and ``ran_out``: no stock on a row of the next days."""
    own, by_date = F.col("own_stock"), Window.partitionBy("item_id").orderBy("_day")
    rows = (panel.select("item_id", "obs_date", "own_stock", F.unix_date("obs_date").alias("_day"))
            .join(demand.select("item_id", "monthly_demand"), "item_id", "left")
            .withColumn("_sold", F.greatest(F.lag("own_stock").over(by_date) - own, F.lit(0.0))))
    rows = rows.withColumns({
        "_recent": F.coalesce(F.sum("_sold").over(by_date.rangeBetween(1 - SALES_DAYS, 0)), F.lit(0.0)) / SALES_DAYS,
        "ran_out": F.count_if(own <= 0).over(by_date.rangeBetween(1, horizon)) > 0})
    sale = F.greatest("_recent", F.coalesce("monthly_demand", F.lit(0.0)) / 30)
    kind = F.when(sale > 0, F.least(F.floor(F.log2(1 + own / sale)), F.lit(COVER_KINDS))).otherwise(COVER_KINDS + 1)
    return rows.filter(own > 0).select("item_id", "obs_date", "own_stock", "ran_out", kind.cast("int").alias("kind"))


def forecast(rows: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The risk of each item in stock on ``as_of``, learned from days whose outcome was known by then."""
    past = rows.filter(F.col("obs_date") <= F.lit(as_of - dt.timedelta(days=horizon)))
    out, days = F.count_if("ran_out"), F.count(F.lit(1))
    items = past.groupBy("item_id").agg(out.alias("_out"), days.alias("_days"))
    kinds = past.groupBy("kind").agg((out / days).alias("_kind_share"))
    overall = past.agg((out + 0.5) / (days + 1)).first()[0]
    share = F.coalesce("_kind_share", F.lit(overall))
    risk = (F.coalesce("_out", F.lit(0)) + KIND_DAYS * share) / (F.coalesce("_days", F.lit(0)) + KIND_DAYS)
    # One row per kind: ten rows to broadcast.
    return (rows.filter(F.col("obs_date") == F.lit(as_of)).join(items, "item_id", "left")
            .join(F.broadcast(kinds), "kind", "left")
            .select(F.col("obs_date").alias("as_of"), "item_id", "own_stock", risk.alias("risk"), "ran_out"))
