"""Shared inputs of one run: tables, the clean panel and the work date.

The clean panel feeds almost every report, so a run builds it once and
writes it as a Parquet table in the run's folder below the shared
checkpoint folder.  That cuts the lineage back to the raw feed (a lost
executor re-reads the written panel, not the raw scan), computes the panel
exactly once (a reliable ``checkpoint`` of an unpersisted plan computes it
twice), keeps it columnar for pruning, and lets the work date be a literal
in every later plan, so date filters fold into constants.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CUTOFF
from ..operators import cleaning, episodes
from ..operators.validation import FEED_REQUIRED, require_columns
from ..session import run_folder, small_splits
from ..sources.tables import read_optional, read_table, table_path


class RunContext:
    """Lazily built inputs of one run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                 checkpoint: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.cutoff = cutoff
        self.checkpoint = checkpoint

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def optional(self, name: str) -> DataFrame:
        return read_optional(self.spark, self.data_dir, name)

    @property
    def feed(self) -> DataFrame:
        # The declared schema would fill an absent column with NULL, so the file's own is checked.
        require_columns(self.spark.read.parquet(table_path(self.data_dir, "stock_feed")),
                        FEED_REQUIRED, "stock_feed")
        return self.table("stock_feed")

    @property
    def holidays(self) -> DataFrame:
        return self.table("holiday_dates")

    def _materialise(self, built: DataFrame, name: str) -> DataFrame:
        if not self.checkpoint:
            return built
        path = f"{run_folder(self.spark, name)}/{name}"
        built.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(built.schema).parquet(path)

    def from_raw(self, built: DataFrame, name: str) -> DataFrame:
        """Rows worked out of raw feed rows, materialised while tasks read small splits of them."""
        with small_splits(self.spark):
            return self._materialise(built, name)

    @cached_property
    def days(self) -> DataFrame:
        """The raw feed's rows per item and day (weekends included), materialised once.

        It is the only step that shuffles raw rows; the panel, the cleaning
        audit and the removed-dates report all start from it.
        """
        return self.from_raw(cleaning.daily_rows(self.feed, self.cutoff), "days")

    @property
    def collapsed(self) -> DataFrame:
        """The daily collapse of the raw feed, with item texts."""
        return cleaning.with_item_texts(self.days, self.days)

    @cached_property
    def panel(self) -> DataFrame:
        """The clean panel, materialised once per run."""
        return self._materialise(self.cleaned(self.days), "clean_panel")

    def cleaned(self, days: DataFrame) -> DataFrame:
        """The clean panel of stored daily rows."""
        panel = cleaning.panel_from_collapsed(days.drop("texts", "repeats"), self.holidays)
        return cleaning.with_item_texts(panel, days)

    @cached_property
    def work_date(self) -> dt.date:
        w = episodes.work_date(self.panel)
        if w is None:
            raise ValueError("the clean panel is empty")
        return w

    @cached_property
    def demand(self) -> DataFrame:
        return episodes.demand_lookup(self.optional("item_demand"))


_LOCK = threading.Lock()
_CONTEXTS: dict[tuple[str, str, str], tuple[tuple, RunContext]] = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number and digest of the input files' paths, sizes and times; contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/*.parquet"))
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime")
                                               .cast("decimal(38,0)"))).first())


def context(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> RunContext:
    """The run context of this session and folder, built anew when the input files changed."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cutoff)
    state = _input_state(spark, data_dir)
    with _LOCK:
        known = _CONTEXTS.get(key)
        if known is None or known[0] != state:
            known = _CONTEXTS[key] = (state, RunContext(spark, data_dir, cutoff))
        return known[1]


def reset_contexts() -> None:
    """Forget built contexts, so the next job rebuilds its panel."""
    with _LOCK:
        _CONTEXTS.clear()
