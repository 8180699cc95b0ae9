"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and dates are zone-less.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Most bytes of a raw table's files that one task reads.  An aggregate of raw rows before their
# exchange holds its task's rows, which take about 17 times their compressed size.
RAW_SPLIT = "16m"


def build_session(master: str | None = None, app_name: str = "shelfwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints and their run folders below it.  When the
    setting is absent in a local session (a test, a laptop) a private
    folder is made and registered, so that ``DataFrame.checkpoint`` works;
    on a cluster a machine-local folder would be lost with its executor,
    so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="shelfwatch-")
    sc.setCheckpointDir(configured)
    # The context may qualify the path (adds a scheme or a sub-folder).
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh path for one run's outputs, below the shared root; its writer creates it.

    ``shelfwatch.output.dir`` replaces the root.  On a cluster it may not be a
    machine-local (``file:``) folder, which other executors cannot read.
    """
    root = spark.conf.get("shelfwatch.output.dir", None)
    if root and root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError("shelfwatch.output.dir must be a folder every executor can reach")
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside read files in splits of at most ``RAW_SPLIT``, so that raw rows fit in memory unspilled."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, RAW_SPLIT)
    try:
        yield
    finally:
        spark.conf.set(key, before)
