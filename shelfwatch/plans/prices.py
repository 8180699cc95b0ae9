"""Price-move and history jobs over the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import episodes as E
from ..operators import prices as P
from ..operators import reports as R
from .context import RunContext, context


def _second_last(ctx: RunContext):
    return ctx.panel.filter(F.col("obs_date") < F.lit(ctx.work_date)).agg(F.max("obs_date")).first()[0]


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero prices as missing, carried forward from the item's last known price."""
    return P.price_forward_fill(context(spark, data_dir).panel)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's largest and smallest competitor price change on the latest date."""
    ctx = context(spark, data_dir)
    return P.price_changes(P.price_forward_fill(ctx.panel), ctx.work_date)


def _top(spark: SparkSession, data_dir: str, rises: bool) -> DataFrame:
    ctx = context(spark, data_dir)
    filled = P.price_forward_fill(ctx.panel)
    changes = P.price_changes(filled, ctx.work_date)
    return P.top_price_moves(changes, filled, ctx.work_date, _second_last(ctx), rises=rises)


def top_price_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 items with the largest price change on the latest date."""
    return _top(spark, data_dir, True)


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 items with the most negative price change on the latest date."""
    return _top(spark, data_dir, False)


def _current_items(ctx: RunContext) -> DataFrame:
    return R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand).select("item_id")


def recent_history(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The last ``n`` observations of the items currently out of stock."""
    ctx = context(spark, data_dir)
    return P.recent_history(ctx.panel, _current_items(ctx), n)


def competitor_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total stock of each competitor over all items on the 20 latest dates."""
    return P.competitor_daily_totals(context(spark, data_dir).panel)


def wide_history(spark: SparkSession, data_dir: str, value: str = "own_stock",
                 n: int = 20) -> DataFrame:
    """Item by date pivot of own stock (or ``competitor_total``) over the recent history."""
    ctx = context(spark, data_dir)
    history = P.recent_history(ctx.panel, _current_items(ctx), n)
    # One column per distinct date of the history: at most one per panel day.
    dates = [r["obs_date"] for r in history.select("obs_date").distinct().collect()]
    names = E.item_metadata(ctx.panel).select("item_id", "item_name")
    return P.wide_history(history, names, value, dates)
