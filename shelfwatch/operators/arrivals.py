"""Per-episode restock aggregates.

Inputs are the episodes (``item_id, start_date, ...``) and the restocks
attributed to them (``item_id, start_date, competitor, obs_date,
volume``).  Each aggregate is one grouped pass with a partial aggregate;
the small per-episode lists used for the first restock and the log hold
at most four entries per episode row, so they stay bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPETITORS, UNIT_LABEL
from ..functions.columns import ordered_names, round_half_even

EPISODE_KEY = ["item_id", "start_date"]


def _competitor_flags(has: dict[str, Column]) -> Column:
    return ordered_names([(c, has[c]) for c in COMPETITORS])


def arrival_totals(arrivals: DataFrame) -> DataFrame:
    """Count, volume, largest restock, first date and restocked competitors per episode."""
    has = {c: F.bool_or(F.col("competitor") == c) for c in COMPETITORS}
    agg = arrivals.groupBy(*EPISODE_KEY).agg(
        F.count(F.lit(1)).alias("arrival_count"),
        F.sum("volume").alias("arrival_volume"),
        F.max("volume").alias("max_delta"),
        F.min("obs_date").alias("first_arrival_date"),
        *[has[c].alias(f"_has_{c}") for c in COMPETITORS])
    flags = {c: F.col(f"_has_{c}") for c in COMPETITORS}
    return (agg.withColumn("competitors", _competitor_flags(flags))
            .withColumn("competitor_count",
                        sum((F.col(f"_has_{c}").cast("int") for c in COMPETITORS), F.lit(0)))
            .drop(*[f"_has_{c}" for c in COMPETITORS]))


def arrival_summary(episodes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per episode, with or without restocks."""
    totals = arrival_totals(arrivals)
    joined = episodes.select(*EPISODE_KEY).join(totals, EPISODE_KEY, "left")
    count = F.coalesce(F.col("arrival_count"), F.lit(0)).cast("long")
    return joined.select(
        *EPISODE_KEY,
        (count > 0).alias("has_arrival"),
        count.alias("arrival_count"),
        F.coalesce(F.col("arrival_volume"), F.lit(0.0)).alias("arrival_volume"),
        F.col("max_delta"),
        F.coalesce(F.col("competitor_count"), F.lit(0)).cast("int").alias("competitor_count"),
        F.coalesce(F.col("competitors"), F.lit("")).alias("competitors"))


def first_arrival(arrivals: DataFrame) -> DataFrame:
    """Earliest restock date of each episode and every competitor restocking that day."""
    listed = arrivals.groupBy(*EPISODE_KEY).agg(
        F.min("obs_date").alias("first_arrival_date"),
        F.collect_list(F.struct("obs_date", "competitor", "volume")).alias("_all"))
    first = F.filter(F.col("_all"), lambda x: x["obs_date"] == F.col("first_arrival_date"))
    names = F.transform(first, lambda x: x["competitor"])
    return listed.select(
        *EPISODE_KEY, "first_arrival_date",
        ordered_names([(c, F.array_contains(names, c)) for c in COMPETITORS]).alias("first_competitors"),
        F.aggregate(first, F.lit(0.0), lambda acc, x: acc + x["volume"]).alias("first_volume"),
        F.datediff("first_arrival_date", "start_date").alias("lag_days"))


def arrivals_by_competitor(episodes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Restock volume of each competitor per episode, 0 if none."""
    per = arrivals.groupBy(*EPISODE_KEY).agg(
        *[F.sum(F.when(F.col("competitor") == c, F.col("volume"))).alias(f"volume_{c}")
          for c in COMPETITORS])
    joined = episodes.select(*EPISODE_KEY).join(per, EPISODE_KEY, "left")
    return joined.select(*EPISODE_KEY, *[F.coalesce(F.col(f"volume_{c}"), F.lit(0.0)).alias(f"volume_{c}")
                                         for c in COMPETITORS])


def _quantity(volume: Column, rounding: str) -> Column:
    if rounding == "round":
        return round_half_even(volume).cast("long")
    if rounding == "truncate":
        return volume.cast("long")
    raise ValueError(f"unknown rounding {rounding!r}")


def arrival_log(episodes: DataFrame, arrivals: DataFrame, rounding: str = "truncate") -> DataFrame:
    """Per episode and competitor, 'dd.MM.yy - N шт' entries in date order joined by '; '."""
    entry = F.concat(F.date_format("obs_date", "dd.MM.yy"), F.lit(" - "),
                     _quantity(F.col("volume"), rounding).cast("string"), F.lit(f" {UNIT_LABEL}"))
    with_entry = arrivals.withColumn("_entry", entry)
    per = with_entry.groupBy(*EPISODE_KEY).agg(*[
        F.array_sort(F.collect_list(F.when(F.col("competitor") == c,
                                           F.struct("obs_date", "_entry")))).alias(f"_l_{c}")
        for c in COMPETITORS])
    joined = episodes.select(*EPISODE_KEY).join(per, EPISODE_KEY, "left")

    def text(c: str) -> Column:
        items = F.coalesce(F.col(f"_l_{c}"), F.array())
        joined_text = F.array_join(F.transform(items, lambda x: x["_entry"]), "; ")
        return F.when(F.size(items) > 0, joined_text).otherwise(F.lit("0")).alias(f"log_{c}")

    return joined.select(*EPISODE_KEY, *[text(c) for c in COMPETITORS])


def restock_lead_times(arrivals: DataFrame) -> DataFrame:
    """Per competitor, days from a stock-out's start to that competitor's first restock in it.

    The first restock per episode and competitor comes from one grouped pass;
    the per-competitor figures from a second one.  There are only four
    competitors, but every aggregate combines map-side, and the exact
    median's buffer counts distinct lead days, which the episode lookback
    bounds, so no task holds more than a few hundred values.
    """
    firsts = (arrivals.groupBy(*EPISODE_KEY, "competitor")
              .agg(F.min("obs_date").alias("first_date")))
    lead = F.datediff("first_date", "start_date")
    return firsts.groupBy("competitor").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min(lead).alias("min_days"),
        F.avg(lead).alias("mean_days"),
        F.median(lead).alias("median_days"),
        F.max(lead).alias("max_days"))
