"""Restocks within periods that a caller names, such as the stock-outs of an earlier report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .episodes import detect_arrivals


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def restocks_in_periods(panel: DataFrame, periods: DataFrame, share: float = 0.1) -> DataFrame:
    """Each period with each competitor restock in it, one row per pair.

    ``periods`` has item_id, start_date and end_date, both days included; further columns stay.
    A restock counts if the item's previous panel row lies in the period too.  Periods may
    overlap, and each is judged alone; one without dates, or that ends before it starts, has none.

    Both sides meet by item and month and are then compared exactly.  A restock lies in one month
    only, so no pair appears twice, and a long history of one item is spread over its months.
    """
    by_item = Window.partitionBy("item_id").orderBy("obs_date")
    previous = panel.select("item_id", "obs_date", F.lag("obs_date").over(by_item).alias("_previous"))
    restocks = (detect_arrivals(panel, share).join(previous, ["item_id", "obs_date"])
                .withColumn("_month", _month("obs_date")))
    months = F.sequence(_month("start_date"), _month("end_date"), F.expr("INTERVAL 1 MONTH"))
    spread = (periods.filter(F.col("start_date") <= F.col("end_date"))
              .withColumn("_month", F.explode(months)))
    return (spread.join(restocks, ["item_id", "_month"])
            .filter((F.col("_previous") >= F.col("start_date")) & (F.col("obs_date") <= F.col("end_date")))
            .drop("_month", "_previous"))
