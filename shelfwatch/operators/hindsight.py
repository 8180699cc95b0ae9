"""Stock-out lists as a past day had them, against those that all rows loaded since would have given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF
from . import cleaning as C
from . import episodes as E

KEYS = ["item_id", "obs_date"]
# A run knows what was loaded by the end of the day after its date.
LOADED_DAYS = 2


def as_run_items(rows: DataFrame) -> DataFrame:
    """Makes ``item_id`` name an item as seen on the run date ``_run``."""
    return rows.withColumn("item_id", F.struct(F.col("_run").alias("run_date"), F.col("item_id").alias("id"))).drop("_run")


def seen_on(rows: DataFrame, run_dates: list[dt.date], since: Column | None = None) -> DataFrame:
    """Each row once per run date from ``since`` on (every run date without it).

    ``item_id`` then names an item as seen on a run date, so that whatever is worked out per item
    sees nothing later.
    """
    dates = F.array(*[F.lit(d) for d in run_dates])
    seen = dates if since is None else F.filter(dates, lambda d: d >= since)
    return as_run_items(rows.withColumn("_run", F.explode(seen)))


def _counted(feed: DataFrame, cutoff: str) -> DataFrame:
    return C.active_after_cutoff(feed, cutoff).filter(F.col("item_id").isNotNull()).withColumn("obs_date", F.to_date("obs_ts"))


def changed_days(feed: DataFrame, run_dates: list[dt.date], cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Item-days that a run (``_run``) knew otherwise than today.

    Only rows loaded after the first run can make a difference, so few item-days are compared.
    """
    late = (_counted(feed, cutoff)
            .filter(F.col("loaded_at") >= F.lit(run_dates[0] + dt.timedelta(days=LOADED_DAYS)).cast("timestamp_ntz"))
            .groupBy(*KEYS).agg(F.to_date(F.max("loaded_at")).alias("_loaded")))
    dates = F.array(*[F.lit(d) for d in run_dates])
    return late.withColumn("_run", F.explode(F.filter(dates, lambda d: (d >= F.col("obs_date")) & (
        F.date_add(d, LOADED_DAYS) <= F.col("_loaded"))))).drop("_loaded")


def feed_as_known(feed: DataFrame, changed: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The feed rows of changed item-days that each run had loaded in time."""
    # At most one date per calendar day.  Rows of all others stay out of the join, and so of its exchange.
    dates = [r[0] for r in changed.select("obs_date").distinct().collect()]
    known = (_counted(feed, cutoff).filter(F.col("obs_date").isin(*dates)).join(changed, KEYS)
             .filter(F.to_date("loaded_at") < F.date_add("_run", LOADED_DAYS)))
    return as_run_items(known.drop("obs_date"))


def days_as_known(collapsed: DataFrame, changed: DataFrame, known: DataFrame, run_dates: list[dt.date],
                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The daily collapse as each run had it, of the items that have changed since."""
    again = C.daily_measures(C.counted_rows(known, cutoff)).select(*collapsed.columns)
    # An item's changes come as one array, so its days meet them before they are repeated per run.
    changes = changed.groupBy("item_id").agg(F.collect_set(F.struct("_run", "obs_date")).alias("_changes"))
    runs = F.filter(F.array(*[F.lit(d) for d in run_dates]), lambda d: (
        d >= F.col("obs_date")) & F.exists("_changes", lambda c: c["_run"] == d)
        & ~F.exists("_changes", lambda c: (c["_run"] == d) & (c["obs_date"] == F.col("obs_date"))))
    unchanged = collapsed.join(changes, "item_id").withColumn("_run", F.explode(runs)).drop("_changes")
    return as_run_items(unchanged).unionByName(again)


def standings(panel: DataFrame, demand: DataFrame) -> DataFrame:
    """Own stock of each run's items on their latest row, and whether the run lists them as out of stock."""
    listed = E.current_stockouts(panel, F.col("item_id.run_date"), demand).select("item_id", F.lit(True).alias("listed"))
    return (E.latest_rows(panel).select("item_id", F.col("own_stock").alias("own"))
            .join(listed, "item_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False))))


def verdicts(now: DataFrame, then: DataFrame, changed: DataFrame) -> DataFrame:
    """Items on either list with the verdict; an item that has not changed stood then as it does now."""
    changed = as_run_items(changed.select("item_id", "_run").distinct())
    both = (now.select("item_id", F.col("own").alias("own_now"), F.col("listed").alias("_now"))
            .join(then.select("item_id", "own", "listed"), "item_id", "left")
            .join(changed.select("item_id", F.lit(True).alias("_changed")), "item_id", "left"))
    same = F.col("_changed").isNull()
    on_then = F.when(same, F.col("_now")).otherwise(F.coalesce("listed", F.lit(False)))
    return (both.withColumn("_then", on_then).filter(F.col("_then") | F.col("_now"))
            .select("item_id.run_date", F.col("item_id.id").alias("item_id"),
                    F.when(~F.col("_now"), "wrong").when(~F.col("_then"), "missed").otherwise("right").alias("verdict"),
                    F.when(same, F.col("own_now")).otherwise(F.col("own")).alias("own_then"), "own_now"))
