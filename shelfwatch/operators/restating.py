"""What later feed rows change in panel days stored before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import active_after_cutoff

KEYS = ["item_id", "obs_date"]


def latest_loads(feed: DataFrame) -> DataFrame:
    """When the newest feed row that cleaning counts was loaded, per item and day."""
    return (active_after_cutoff(feed).filter(F.col("item_id").isNotNull())
            .groupBy("item_id", F.to_date("obs_ts").alias("obs_date"))
            .agg(F.max("loaded_at").alias("loaded_at")))


def restated_rows(stored: DataFrame, fresh: DataFrame, feed: DataFrame) -> DataFrame:
    """Clean panel rows that replace stored ones or that their day lacks, with the ``change``.

    A stored row is replaced if a feed row of its item and day was loaded after it was
    stored.  ``fresh`` holds the clean panel's rows on stored dates.
    """
    held = stored.select(*KEYS, "stored_at").join(latest_loads(feed), KEYS, "left")
    outdated = F.coalesce(F.col("loaded_at") > F.col("stored_at"), F.lit(False))
    change = F.when(F.col("stored_at").isNull(), "added").when(outdated, "replaced")
    return (fresh.join(held, KEYS, "left").withColumn("change", change)
            .filter(F.col("change").isNotNull()).drop("stored_at", "loaded_at"))


def on_dates(panel: DataFrame, dates: Sequence) -> DataFrame:
    """The panel's rows on the given dates (at most one per calendar day)."""
    return panel.filter(F.col("obs_date").isin(*dates)) if dates else panel.limit(0)
