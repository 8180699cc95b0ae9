"""The scheduled daily run: extract, clean, detect, merge, gate and publish.

Steps run in order and the run stops at the first failure; publishing is
blocked when the gate reports a failed error check.  The run returns one
row per step with its status, output rows and time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import reports as R
from ..session import run_folder
from ..sources.warehouse import WarehouseTable
from . import detection, ingest, panel, quality, reporting
from .context import context

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("detail", T.StringType()),
])


def daily_stockout_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole daily chain into ``output`` and report each step."""
    folder = output or run_folder(spark, "daily")
    steps: list[tuple] = []
    state: dict[str, object] = {"failed": False}

    def step(name: str, work: Callable[[], tuple[int | None, str]]) -> None:
        if state["failed"]:
            steps.append((name, "skipped", None, 0.0, "an earlier step failed"))
            return
        t0 = time.monotonic()
        try:
            rows, detail = work()
            status = "ok" if not detail.startswith("blocked") else "blocked"
        except Exception as exc:
            state["failed"] = True
            rows, detail, status = None, f"{type(exc).__name__}: {exc}", "failed"
        steps.append((name, status, rows, time.monotonic() - t0, detail))

    def extract():
        wanted = quality.load_range(spark, data_dir).collect()
        if not wanted:
            return 0, "store complete"
        start, end = wanted[0]["start_date"], wanted[0]["end_date"]
        appended = ingest.ingest_feed_append(spark, data_dir, start, end, store=f"{folder}/raw")
        return appended.count(), f"{start}..{end} ({wanted[0]['reason']})"

    def clean():
        cleaned, _ = panel.clean_panel_run(spark, data_dir, f"{folder}/clean")
        return cleaned.count(), "panel written by date"

    def detect():
        ctx = context(spark, data_dir)
        current = R.current_stockout_report(ctx.panel, ctx.work_date, ctx.demand)
        current.write.mode("overwrite").parquet(f"{folder}/current_report")
        episodes = detection.episode_report_strict(spark, data_dir, f"{folder}/episode_report")
        return episodes.count(), f"work date {ctx.work_date}"

    def merge():
        loss = reporting.loss_report(spark, data_dir, store=f"{folder}/loss_report")
        state["loss"] = loss
        return loss.count(), "sections current, new, finished"

    def gate():
        checks = spark.read.parquet(f"{folder}/loss_report/gate")
        passed = R.gate_passes(checks)
        state["passed"] = passed
        failed = [r["check_name"] for r in checks.filter(~F.col("passed")).collect()]
        return len(failed), "passed" if passed else "failed: " + ", ".join(failed)

    def publish():
        if not state.get("passed"):
            return 0, "blocked by the gate"
        target = WarehouseTable("loss_report_current", path=f"{folder}/warehouse/loss_report_current")
        return reporting.publish_report_full(spark, data_dir, target, state["loss"]).count(), "published"

    for name, work in (("extract", extract), ("clean", clean), ("detect", detect),
                       ("merge", merge), ("gate", gate), ("publish", publish)):
        step(name, work)
    return spark.createDataFrame(steps, STEP_SCHEMA)
