"""Detection jobs: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import STRICT, THRESHOLD, EpisodeProfile, profile as as_profile
from ..operators import arrivals as A
from ..operators import episodes as E
from ..operators import reports as R
from ..operators.ordering import with_position
from ..session import run_folder
from .context import context


def demand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demand and cost row per item, the first row winning."""
    return context(spark, data_dir).demand


def stockout_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the own-stock level below which it counts as out of stock."""
    ctx = context(spark, data_dir)
    return E.stockout_threshold(ctx.panel, ctx.demand)


def eligible_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Items ever stocked and observed at least ``n`` times in the last 30 days."""
    ctx = context(spark, data_dir)
    return E.eligible_items(ctx.panel, ctx.work_date, n)


def detect_arrivals(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Competitor restocks over the whole clean panel."""
    return E.detect_arrivals(context(spark, data_dir).panel, share)


def _rows(spark: SparkSession, data_dir: str, prof: EpisodeProfile | str) -> DataFrame:
    ctx = context(spark, data_dir)
    prof = as_profile(prof)
    demand = ctx.demand if prof.rule == "threshold" else None
    return E.episode_rows(ctx.panel, prof, ctx.work_date, demand)


def zero_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of zero own stock after stock was positive, within the last 90 days."""
    return E.episodes_from_rows(_rows(spark, data_dir, STRICT))


def threshold_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of own stock below the demand threshold, within the last 90 days."""
    return E.episodes_from_rows(_rows(spark, data_dir, THRESHOLD))


def episode_arrivals(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Competitor restocks attached to the episodes during which they happened."""
    return E.episode_arrivals_from_rows(_rows(spark, data_dir, profile))


def _episodes_and_arrivals(spark: SparkSession, data_dir: str, profile: str):
    rows = _rows(spark, data_dir, profile)
    return E.episodes_from_rows(rows), E.episode_arrivals_from_rows(rows)


def arrival_summary(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per episode: whether, how often and how much competitors restocked, and who."""
    eps, arr = _episodes_and_arrivals(spark, data_dir, profile)
    return A.arrival_summary(eps, arr)


def first_arrival(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per episode, the earliest restock date and every competitor restocking on it."""
    return A.first_arrival(E.episode_arrivals_from_rows(_rows(spark, data_dir, profile)))


def arrivals_by_competitor(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per episode, restock volume of each competitor in its own column."""
    eps, arr = _episodes_and_arrivals(spark, data_dir, profile)
    return A.arrivals_by_competitor(eps, arr)


def arrival_log(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per episode and competitor, a readable log of restocks."""
    eps, arr = _episodes_and_arrivals(spark, data_dir, profile)
    return A.arrival_log(eps, arr, as_profile(profile).volume_rounding)


def restock_lead_time(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per competitor, how many days after our stock-out began it first restocked, over all episodes.

    Shows which competitor reacts fastest to our gaps: episode counts and
    the minimum, mean, median and maximum lead in days.
    """
    return A.restock_lead_times(E.episode_arrivals_from_rows(_rows(spark, data_dir, profile)))


def stockout_recurrence(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    """Per item, how often it ran out within the lookback and how many days apart the runs began.

    Items that run out again and again point at a replenishment problem
    rather than a one-off gap.
    """
    return E.stockout_recurrence(E.episodes_from_rows(_rows(spark, data_dir, profile)))


def episode_market_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per threshold episode, the lowest and highest competitor total from start to recovery."""
    return E.episode_market_range(_rows(spark, data_dir, THRESHOLD))


def current_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose latest row is below the demand threshold while competitors hold stock."""
    ctx = context(spark, data_dir)
    return E.current_stockouts(ctx.panel, ctx.work_date, ctx.demand)


def current_stockout_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item's current stock-out began."""
    ctx = context(spark, data_dir)
    return E.current_stockout_start(ctx.panel, ctx.demand)


def stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor stock on the day before the work date and on each item's last date."""
    ctx = context(spark, data_dir)
    return E.stock_snapshots(ctx.panel, ctx.work_date)


def item_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, its first non-null name and last observed date."""
    return E.item_metadata(context(spark, data_dir).panel)


def current_stockout_report(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Items out of stock now while competitors hold stock, with start, age and restocks since.

    Writes the report to a fresh folder of the run and returns it as read back.
    """
    ctx = context(spark, data_dir)
    report = R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand)
    if not write:
        return report
    path = f"{run_folder(spark, 'current-report')}/current_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def episode_report(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    ctx = context(spark, data_dir)
    prof = as_profile(profile)
    demand = ctx.demand if prof.rule == "threshold" else None
    return R.episode_report(ctx.panel, prof, ctx.work_date, demand)


def episode_report_strict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Zero-stock episodes of the last 90 days that saw a competitor restock (strict window).

    The report replaces whatever the output folder held.
    """
    report = episode_report(spark, data_dir, "strict")
    path = output or f"{run_folder(spark, 'episode-report')}/episode_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(*R.report_order_columns())


def episode_report_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The episode report counting restocks from the day after the start through recovery."""
    return episode_report(spark, data_dir, "inclusive")


def episode_report_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Below-threshold episodes with restocks, largest restock and market range."""
    return episode_report(spark, data_dir, "threshold")


def age_category(spark: SparkSession, data_dir: str, variant: str = "threshold") -> DataFrame:
    """Bucket each current stock-out by how many days before the work date it started."""
    ctx = context(spark, data_dir)
    current = R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand)
    return R.age_category(current, ctx.work_date, variant)


def episode_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, duration and reaction lag of each strict episode."""
    ctx = context(spark, data_dir)
    return R.episode_timing(R.episode_report(ctx.panel, STRICT, ctx.work_date, ordered=False),
                            ctx.work_date)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict episode rows numbered in report order: active first, newest start, item."""
    ctx = context(spark, data_dir)
    report = R.episode_report(ctx.panel, STRICT, ctx.work_date, ordered=False)
    return with_position(report.select("item_id", "start_date", "status"),
                           R.report_order_columns(), "position")


def report_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the current report and of the threshold episode report, compared."""
    ctx = context(spark, data_dir)
    current = R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand)
    eps = R.episode_report(ctx.panel, THRESHOLD, ctx.work_date, ctx.demand, ordered=False)
    return R.report_overlap(current, eps)


def detection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items passing each eligibility and stock-out test, and episodes by status and restock."""
    ctx = context(spark, data_dir)
    panel, w = ctx.panel, ctx.work_date
    per_item = panel.groupBy("item_id").agg(
        F.bool_or(F.col("own_stock") > 0).alias("ever"),
        F.count_if(F.col("obs_date") >= F.date_sub(F.lit(w), 29)).alias("recent"))
    items = per_item.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("ever")).alias("ever_stocked"),
        F.count_if(F.col("ever") & (F.col("recent") >= 5)).alias("eligible_5"),
        F.count_if(F.col("ever") & (F.col("recent") >= 3)).alias("eligible_3"))
    current = E.current_stockouts(panel, w, ctx.demand).join(
        E.current_stockout_start(panel, ctx.demand), "item_id", "left")
    cur = current.agg(F.count(F.lit(1)).alias("current"),
                      F.count("start_date").alias("current_with_start"))
    rows = _rows(spark, data_dir, STRICT)
    eps = E.episodes_from_rows(rows)
    with_arr = E.episode_arrivals_from_rows(rows).select("item_id", "start_date").distinct()
    ep_stats = (eps.join(with_arr.withColumn("_a", F.lit(True)), ["item_id", "start_date"], "left")
                .agg(F.count_if(F.col("end_date").isNull()).alias("strict_active"),
                     F.count_if(F.col("end_date").isNotNull()).alias("strict_finished"),
                     F.count_if(F.col("_a").isNotNull()).alias("strict_with_arrival")))
    # Each one-row aggregate is turned into (stage, count) rows and the
    # three are stacked, so no join pairs them.
    parts = [(items, ["items", "ever_stocked", "eligible_5", "eligible_3"]),
             (cur, ["current", "current_with_start"]),
             (ep_stats, ["strict_active", "strict_finished", "strict_with_arrival"])]
    stacked = [df.select(*[F.col(c).cast("long").alias(c) for c in cols])
               .unpivot([], cols, "stage", "count") for df, cols in parts]
    return stacked[0].unionByName(stacked[1]).unionByName(stacked[2])
