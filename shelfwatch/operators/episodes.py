"""Stock-out episodes, competitor restocks and the current stock-outs.

Everything here runs on the clean panel, whose per-item partitions are
bounded by the number of days.  Episodes and their restocks are found
with running windows over ``(item_id ORDER BY obs_date)``: each row is
tagged with the start date of the episode it belongs to, and restocks are
attributed by tag, so no range join and no pairing of episodes with rows
is ever formed.  Eligibility is a window over the same partitioning, so
the whole detection plans with one exchange of the panel by item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (COMPETITORS, DEMAND_DIVISOR, ELIGIBILITY_WINDOW_DAYS, MIN_DEMAND,
                      STOCK_COLUMNS, EpisodeProfile, profile as as_profile)
from ..functions.columns import nan_to_null



def by_item() -> Window:
    """All rows of an item."""
    return Window.partitionBy("item_id")


def by_date() -> Window:
    """An item's rows in date order."""
    return Window.partitionBy("item_id").orderBy("obs_date")


def running() -> Window:
    """An item's rows up to the current one."""
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def work_date(panel: DataFrame) -> dt.date | None:
    """The panel's latest observation date: one scalar from one aggregate."""
    return panel.agg(F.max("obs_date")).first()[0]


def competitor_total() -> Column:
    return sum((F.col(c) for c in STOCK_COLUMNS), F.lit(0.0))


def demand_lookup(item_demand: DataFrame) -> DataFrame:
    """One demand and cost row per item: its row with the lowest ``row_order``.

    Missing or NaN demand becomes 0; a missing cost stays missing.
    """
    first = (item_demand.groupBy("item_id")
             .agg(F.min(F.struct("row_order",
                                 nan_to_null("monthly_demand").alias("monthly_demand"),
                                 nan_to_null("unit_cost").alias("unit_cost"))).alias("r")))
    return first.select("item_id",
                        F.coalesce(F.col("r.monthly_demand"), F.lit(0.0)).alias("monthly_demand"),
                        F.col("r.unit_cost").alias("unit_cost"))


def threshold_expr(demand: Column, min_demand: float = MIN_DEMAND,
                   divisor: float = DEMAND_DIVISOR) -> Column:
    """Own-stock level below which an item is out: demand / 20 from a demand of 5."""
    return F.when(demand >= min_demand, demand / divisor).otherwise(F.lit(0.0))


def stockout_threshold(panel: DataFrame, demand: DataFrame) -> DataFrame:
    """Per item of the panel: its monthly demand (0 if unknown) and threshold."""
    items = panel.select("item_id").distinct()
    joined = items.join(demand.select("item_id", "monthly_demand"), "item_id", "left")
    md = F.coalesce(F.col("monthly_demand"), F.lit(0.0))
    return joined.select("item_id", md.alias("monthly_demand"), threshold_expr(md).alias("threshold"))


def _recent_from(w: dt.date) -> Column:
    return F.date_sub(F.lit(w), ELIGIBILITY_WINDOW_DAYS - 1)


def eligible_items(panel: DataFrame, w: dt.date, min_recent_rows: int) -> DataFrame:
    """Items ever stocked with at least ``min_recent_rows`` rows in the 30 days to ``w``."""
    return (panel.groupBy("item_id")
            .agg(F.bool_or(F.col("own_stock") > 0).alias("ever"),
                 F.count_if(F.col("obs_date") >= _recent_from(w)).alias("recent_rows"))
            .filter(F.col("ever") & (F.col("recent_rows") >= min_recent_rows))
            .select("item_id", "recent_rows"))


def eligible_rows(panel: DataFrame, w: dt.date, min_recent_rows: int,
                  min_rows: int = 1) -> DataFrame:
    """The panel rows of eligible items, decided with a window instead of a join."""
    return (panel
            .withColumn("_ever", F.bool_or(F.col("own_stock") > 0).over(by_item()))
            .withColumn("_recent", F.count_if(F.col("obs_date") >= _recent_from(w)).over(by_item()))
            .withColumn("_n", F.count(F.lit(1)).over(by_item()))
            .filter(F.col("_ever") & (F.col("_recent") >= min_recent_rows)
                    & (F.col("_n") >= min_rows))
            .drop("_ever", "_recent", "_n"))


def with_thresholds(panel: DataFrame, demand: DataFrame) -> DataFrame:
    """Adds each item's ``monthly_demand`` (0 if unknown) and ``threshold``."""
    joined = panel.join(demand.select("item_id", "monthly_demand"), "item_id", "left")
    md = F.coalesce(F.col("monthly_demand"), F.lit(0.0))
    return joined.withColumn("monthly_demand", md).withColumn("threshold", threshold_expr(md))


def with_arrivals(panel: DataFrame, share: float, min_units: float = 100.0) -> DataFrame:
    """Adds ``prev_<c>`` and ``arr_<c>`` (the restock volume, NULL if none) per competitor.

    A restock is a rise of at least ``min_units`` and at least ``share``
    of the previous row's value; the item's first row never has one.
    """
    out = panel
    for c in COMPETITORS:
        prev = F.lag(f"stock_{c}").over(by_date())
        out = out.withColumn(f"prev_{c}", prev)
        delta = F.col(f"stock_{c}") - F.col(f"prev_{c}")
        out = out.withColumn(
            f"arr_{c}", F.when((delta >= min_units) & (delta >= F.lit(share) * F.col(f"prev_{c}")),
                               delta))
    return out


def arrival_rows(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """One row per restock: ``keys``, competitor, obs_date, prev_stock and volume."""
    any_arrival = F.coalesce(*[F.col(f"arr_{c}") for c in COMPETITORS]).isNotNull()
    entries = F.array(*[
        F.struct(F.lit(c).alias("competitor"), F.col(f"prev_{c}").alias("prev_stock"),
                 F.col(f"arr_{c}").alias("volume"))
        for c in COMPETITORS])
    exploded = (flagged.filter(any_arrival)
                .select(*keys, "obs_date", F.explode(entries).alias("a")))
    return (exploded.filter(F.col("a.volume").isNotNull())
            .select(*keys, F.col("a.competitor").alias("competitor"), "obs_date",
                    F.col("a.prev_stock").alias("prev_stock"), F.col("a.volume").alias("volume")))


def detect_arrivals(panel: DataFrame, share: float = 0.2, min_units: float = 100.0) -> DataFrame:
    """Competitor restocks over the whole panel, one row per item, competitor and date."""
    return arrival_rows(with_arrivals(panel, share, min_units), ["item_id"])


def tag_episodes(rows: DataFrame, prof: EpisodeProfile, w: dt.date) -> DataFrame:
    """Tags each row with the episode it belongs to and whose restocks it carries.

    ``rows`` are the eligible items' panel rows (with ``threshold`` for the
    threshold rule).  Adds ``out``; ``ep``, the start date of the episode
    whose run holds the row; ``owner``, the episode the row's restocks
    count for under the profile's window; ``span``, the episode whose
    start-to-recovery span holds the row; and ``next_date``.
    """
    if prof.rule == "zero":
        out = F.col("own_stock") <= 0
    elif prof.rule == "threshold":
        out = F.col("own_stock") < F.col("threshold")
    else:
        raise ValueError(f"unknown episode rule {prof.rule!r}")
    since = F.date_sub(F.lit(w), prof.lookback_days - 1)
    staged = rows.withColumn("out", out)
    prev_out = F.lag("out").over(by_date())
    run_start = F.col("out") & (prev_out.isNull() | ~prev_out)
    staged = (staged.withColumn("_run_start", run_start)
              .withColumn("_has_prev", F.lag("obs_date").over(by_date()).isNotNull()))
    qualifies = F.col("obs_date") >= since
    if prof.rule == "zero":
        qualifies = qualifies & F.col("_has_prev") & (F.col("own_stock") == 0)
    last_start = F.last(F.when(F.col("_run_start"),
                               F.struct(qualifies.alias("ok"), F.col("obs_date").alias("d"))),
                        ignorenulls=True).over(running())
    staged = staged.withColumn("_last_start", last_start)
    staged = staged.withColumn(
        "ep", F.when(F.col("out") & F.col("_last_start.ok"), F.col("_last_start.d")))
    prev_ep = F.lag("ep", 1).over(by_date())
    if prof.arrival_window == "inclusive":
        owner = prev_ep
    elif prof.arrival_window == "strict":
        owner = F.when(F.lag("ep", 2).over(by_date()) == F.col("ep"), F.col("ep"))
    else:
        raise ValueError(f"unknown arrival window {prof.arrival_window!r}")
    return (staged.withColumn("owner", owner)
            .withColumn("span", F.coalesce(F.col("ep"), prev_ep))
            .withColumn("next_date", F.lead("obs_date").over(by_date()))
            .drop("_run_start", "_has_prev", "_last_start"))


def episode_rows(panel: DataFrame, prof: EpisodeProfile | str, w: dt.date,
                 demand: DataFrame | None = None) -> DataFrame:
    """Eligible rows of the panel, tagged for the profile, with restock volumes."""
    prof = as_profile(prof)
    if prof.rule == "threshold":
        if demand is None:
            raise ValueError("the threshold rule needs the demand lookup")
        base = eligible_rows(with_thresholds(panel, demand), w, prof.min_recent_rows, min_rows=2)
    else:
        base = eligible_rows(panel, w, prof.min_recent_rows)
    tagged = tag_episodes(base, prof, w)
    return with_arrivals(tagged, prof.arrival_share, prof.arrival_min_units)


def episodes_from_rows(tagged: DataFrame) -> DataFrame:
    """One row per episode: start, end (first recovered date, NULL if open) and out rows."""
    return (tagged.filter(F.col("ep").isNotNull())
            .groupBy("item_id", F.col("ep").alias("start_date"))
            .agg(F.max(F.struct("obs_date", "next_date"))["next_date"].alias("end_date"),
                 F.count(F.lit(1)).alias("rows")))


def episode_arrivals_from_rows(tagged: DataFrame) -> DataFrame:
    """One row per episode, competitor and restock date."""
    owned = tagged.filter(F.col("owner").isNotNull()).withColumnRenamed("owner", "start_date")
    return arrival_rows(owned, ["item_id", "start_date"]).drop("prev_stock")


def zero_stock_episodes(panel: DataFrame, w: dt.date) -> DataFrame:
    """Runs of own stock <= 0 starting at exactly 0 after an earlier row, within 90 days."""
    return episodes_from_rows(episode_rows(panel, "strict", w))


def threshold_episodes(panel: DataFrame, w: dt.date, demand: DataFrame) -> DataFrame:
    """Runs of own stock below the demand threshold, within 90 days."""
    return episodes_from_rows(episode_rows(panel, "threshold", w, demand))


def episode_arrivals(panel: DataFrame, prof: EpisodeProfile | str, w: dt.date,
                     demand: DataFrame | None = None) -> DataFrame:
    """Restocks attributed to the episodes during which they happened."""
    return episode_arrivals_from_rows(episode_rows(panel, prof, w, demand))


def episode_market_range(tagged: DataFrame) -> DataFrame:
    """Lowest and highest competitor total over each episode's start-to-recovery rows."""
    spans = (tagged.filter(F.col("span").isNotNull())
             .withColumn("_total", competitor_total())
             .groupBy("item_id", F.col("span").alias("start_date"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_total").alias("lo"),
                  F.max("_total").alias("hi")))
    return spans.select("item_id", "start_date",
                        F.when(F.col("_n") >= 2, F.col("lo")).alias("market_min"),
                        F.when(F.col("_n") >= 2, F.col("hi")).alias("market_max"))


def with_item_facts(rows: DataFrame) -> DataFrame:
    """Puts the item's first known name in ``item_name`` and adds ``last``, its latest stocks."""
    named = F.when(F.col("item_name").isNotNull(), F.struct("obs_date", "item_name"))
    return (rows.withColumn("item_name", F.min(named).over(by_item())["item_name"])
            .withColumn("last", F.max(F.struct("obs_date", "own_stock", *STOCK_COLUMNS)).over(by_item())))


def restock_measures(counts: Column) -> list[Column]:
    """Aggregates of the restocks on those rows where ``counts`` holds.

    ``restocks_<c>`` lists a competitor's restocks in date order, at most one per day.
    """
    volumes = {c: F.when(counts, F.col(f"arr_{c}")) for c in COMPETITORS}
    sums = {c: F.coalesce(F.sum(v), F.lit(0.0)) for c, v in volumes.items()}
    return [
        sum((F.count(v) for v in volumes.values()), F.lit(0)).cast("long").alias("arrival_count"),
        sum(sums.values(), F.lit(0.0)).alias("arrival_volume"),
        F.greatest(*[F.max(v) for v in volumes.values()]).alias("max_delta"),
        F.min(F.when(F.coalesce(*volumes.values()).isNotNull(), F.col("obs_date")))
        .alias("first_arrival_date"),
        *[sums[c].alias(f"volume_{c}") for c in COMPETITORS],
        *[F.array_sort(F.collect_list(F.when(v.isNotNull(), F.struct("obs_date", v.alias("volume")))))
          .alias(f"restocks_{c}") for c, v in volumes.items()]]


def episode_facts(tagged: DataFrame) -> DataFrame:
    """One row per episode: end, restocks, market range, item name and latest stocks.

    Every row that an episode's run, restocks or recovery uses carries the
    episode in ``span``, so one grouping over the rows' own partitioning gives all of it.
    """
    total = competitor_total()
    several = F.count(F.lit(1)) >= 2
    return (with_item_facts(tagged).filter(F.col("span").isNotNull())
            .groupBy("item_id", F.col("span").alias("start_date"))
            .agg(F.max(F.when(F.col("ep").isNotNull(), F.struct("obs_date", "next_date")))["next_date"]
                 .alias("end_date"),
                 F.when(several, F.min(total)).alias("market_min"),
                 F.when(several, F.max(total)).alias("market_max"),
                 F.first("item_name").alias("item_name"), F.first("last").alias("last"),
                 *restock_measures(F.col("owner").isNotNull())))


def stockout_recurrence(episodes: DataFrame) -> DataFrame:
    """Per item: its stock-out episodes, first and last start, and the mean days between starts.

    The mean of the gaps between consecutive starts telescopes to
    (last start - first start) / (episodes - 1), so one grouped pass with a
    partial aggregate gives it without ordering an item's episodes; it is
    NULL for an item with a single episode.
    """
    per_item = episodes.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))
    gap = F.when(F.col("episodes") > 1,
                 F.datediff("last_start", "first_start") / (F.col("episodes") - 1))
    return per_item.withColumn("mean_gap_days", gap)


def item_metadata(panel: DataFrame) -> DataFrame:
    """Per item: the name of its earliest row with a name, and its last date."""
    named = F.when(F.col("item_name").isNotNull(), F.struct("obs_date", "item_name"))
    return (panel.groupBy("item_id")
            .agg(F.min(named)["item_name"].alias("item_name"),
                 F.max("obs_date").alias("last_date")))


def latest_rows(panel: DataFrame) -> DataFrame:
    """Each item's own latest row: date, own stock, competitor stock and total.

    Plain numbers are aggregated by hash; the maximum of a struct would sort every panel row first.
    """
    return (panel.groupBy("item_id")
            .agg(F.max("obs_date").alias("last_date"),
                 *[F.max_by(c, "obs_date").alias(c) for c in ("own_stock", *STOCK_COLUMNS)])
            .withColumn("competitor_total", competitor_total()))


def current_stockouts(panel: DataFrame, w: dt.date, demand: DataFrame,
                      min_recent_rows: int = 3) -> DataFrame:
    """Eligible items whose latest row is below demand / 20 while competitors hold stock.

    No minimum demand applies here, so a demand between 0 and 5 can flag.
    """
    eligible = eligible_items(panel, w, min_recent_rows).select("item_id")
    # Items are chosen after the aggregate, so that panel rows don't cross the join's exchange.
    last = latest_rows(panel).join(eligible, "item_id", "left_semi")
    joined = last.join(demand.select("item_id", "monthly_demand"), "item_id", "left")
    md = F.coalesce(F.col("monthly_demand"), F.lit(0.0))
    return (joined.withColumn("monthly_demand", md)
            .filter((F.col("own_stock") < md / DEMAND_DIVISOR) & (F.col("competitor_total") > 0))
            .select("item_id", "last_date", "own_stock", "competitor_total", "monthly_demand"))


def current_stockout_start(panel: DataFrame, demand: DataFrame) -> DataFrame:
    """Per item: the last date stock met the threshold, and the first observation after it."""
    rows = with_thresholds(panel, demand)
    last_ok = F.max(F.when(F.col("own_stock") >= F.col("threshold"), F.col("obs_date"))).over(by_item())
    tagged = rows.withColumn("last_ok_date", last_ok)
    return (tagged.groupBy("item_id")
            .agg(F.max("last_ok_date").alias("last_ok_date"),
                 F.min(F.when(F.col("obs_date") > F.col("last_ok_date"), F.col("obs_date")))
                 .alias("start_date")))


def current_stockout_facts(panel: DataFrame, w: dt.date, demand: DataFrame, share: float = 0.1,
                           min_recent_rows: int = 3) -> DataFrame:
    """One row per current stock-out: start, restocks since, item name and latest stocks.

    The rules of ``current_stockouts`` and ``current_stockout_start`` in one
    pass by item, so the panel is read and exchanged once.
    """
    rows = with_item_facts(with_arrivals(with_thresholds(panel, demand), share))
    rows = rows.withColumn("_ok", F.max(F.when(F.col("own_stock") >= F.col("threshold"),
                                               F.col("obs_date"))).over(by_item()))
    rows = rows.withColumn("_start", F.min(F.when(F.col("obs_date") > F.col("_ok"),
                                                  F.col("obs_date"))).over(by_item()))
    per_item = rows.groupBy("item_id").agg(
        F.bool_or(F.col("own_stock") > 0).alias("_ever"),
        F.count_if(F.col("obs_date") >= _recent_from(w)).alias("_recent"),
        F.first("monthly_demand").alias("_demand"), F.first("_start").alias("start_date"),
        F.first("item_name").alias("item_name"), F.first("last").alias("last"),
        *restock_measures(F.col("obs_date") > F.col("_start")))
    last_total = sum((F.col(f"last.{c}") for c in STOCK_COLUMNS), F.lit(0.0))
    return (per_item.withColumn("last_total", last_total)
            .filter(F.col("_ever") & (F.col("_recent") >= min_recent_rows) & (F.col("last_total") > 0)
                    & (F.col("last.own_stock") < F.col("_demand") / DEMAND_DIVISOR))
            .drop("_ever", "_recent", "_demand"))


def last_receipts(panel: DataFrame) -> DataFrame:
    """Per item, the latest row on which own stock rose, and by how much; items without one are absent."""
    rise = F.col("own_stock") - F.lag("own_stock").over(by_date())
    return (panel.withColumn("_rise", rise).filter(F.col("_rise") > 0).groupBy("item_id")
            .agg(F.max(F.struct("obs_date", "_rise")).alias("r"))
            .select("item_id", F.col("r.obs_date").alias("last_receipt_date"),
                    F.col("r._rise").alias("receipt_volume")))


def stock_snapshots(panel: DataFrame, w: dt.date) -> DataFrame:
    """Competitor stock on exactly the day before ``w`` (0 if absent) and on each item's last date."""
    day_before = F.date_sub(F.lit(w), 1)
    last = F.max(F.struct("obs_date", "own_stock", *STOCK_COLUMNS))
    agg = panel.groupBy("item_id").agg(
        *[F.max(F.when(F.col("obs_date") == day_before, F.col(f"stock_{c}"))).alias(f"y_{c}")
          for c in COMPETITORS],
        last.alias("r"))
    return agg.select("item_id",
                      *[F.coalesce(F.col(f"y_{c}"), F.lit(0.0)).alias(f"y_{c}") for c in COMPETITORS],
                      F.col("r.own_stock").alias("last_own"),
                      *[F.col(f"r.stock_{c}").alias(f"last_{c}") for c in COMPETITORS])
