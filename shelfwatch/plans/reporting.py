"""Loss-report jobs: union, rules, enrichment, costing, sections, gate and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..config import STATUS_CURRENT, STRICT
from ..operators import reports as R
from ..session import run_folder
from ..sources.tables import is_absent
from ..sources.warehouse import WarehouseTable, warehouse_types
from .context import RunContext, context


def _current(ctx: RunContext) -> DataFrame:
    return R.current_stockout_rows(ctx.panel, ctx.work_date, ctx.demand)


def _episodes(ctx: RunContext) -> DataFrame:
    return R.episode_stockouts(ctx.panel, STRICT, ctx.work_date)


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock-outs and all strict episodes stacked, with a section per row."""
    ctx = context(spark, data_dir)
    return R.union_reports(_current(ctx), _episodes(ctx))


def report_rules(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The stacked report after dropping unfinished, restock-less, repeated and short rows."""
    ctx = context(spark, data_dir)
    return R.report_rules(R.union_reports(_current(ctx), _episodes(ctx)), as_of or ctx.work_date)


def _rules(ctx: RunContext) -> DataFrame:
    return R.report_rules(R.union_reports(_current(ctx), _episodes(ctx)), ctx.work_date)


def enrich_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with rating, demand and unit cost (first row per item)."""
    ctx = context(spark, data_dir)
    return R.enrich_item(_rules(ctx), ctx.optional("item_demand"), ctx.optional("item_rating"))


def enrich_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with supplier and its manager."""
    ctx = context(spark, data_dir)
    return R.enrich_supplier(_rules(ctx), ctx.optional("item_supplier"),
                             ctx.optional("supplier_owner"))


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost sales of each report row, with its days split by section."""
    ctx = context(spark, data_dir)
    rules = _rules(ctx)
    enriched = R.enrich_item(rules, ctx.optional("item_demand"), ctx.optional("item_rating"))
    return R.lost_sales(enriched.join(rules.select("section", "item_id", "start_date",
                                                   "duration_days"),
                                      ["section", "item_id", "start_date"]))


def build_loss_report(ctx: RunContext, previous: DataFrame | None = None) -> DataFrame:
    """The loss report with all its details; ``previous`` replaces the table of the last report."""
    return R.loss_report(_current(ctx), _episodes(ctx), ctx.work_date,
                         ctx.optional("item_demand"), ctx.optional("item_rating"),
                         ctx.optional("item_supplier"), ctx.optional("supplier_owner"),
                         ctx.optional("previous_report") if previous is None else previous)


def last_stored_report(spark: SparkSession, store: str, before: dt.date) -> DataFrame | None:
    """Current rows of the newest run stored before a date, None if there is none."""
    try:
        stored = spark.read.schema("item_id long, start_date date, run_date date, section string").parquet(store)
        newest = stored.filter(F.col("run_date") < F.lit(before)).agg(F.max("run_date")).first()[0]
    except AnalysisException as exc:
        if not is_absent(exc):
            raise
        return None
    if newest is None:
        return None
    return (stored.filter((F.col("run_date") == F.lit(newest)) & (F.col("section") == "current"))
            .select("item_id", "start_date", F.lit(STATUS_CURRENT).alias("status")))


def with_new_section(loss: DataFrame) -> DataFrame:
    """The report's rows, new current ones a second time under 'new', while the report is worked out once."""
    new = (F.col("section") == "current") & F.col("is_new")
    return loss.withColumn("section", F.explode(F.when(new, F.array("section", F.lit("new"))).otherwise(F.array("section"))))


def write_sections(loss: DataFrame, store: str, run_date: dt.date) -> None:
    """Store the report under its run date, one folder per section ('new' included).

    The whole run date is replaced, a section without rows included; earlier
    runs stay as the comparison base of later ones.
    """
    (with_new_section(loss).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("section").parquet(f"{store}/run_date={run_date}"))


def read_sections(spark: SparkSession, store: str, run_date: dt.date, schema: T.StructType) -> DataFrame:
    """The stored report of a run date; ``schema`` lets a report without rows be read too."""
    return (spark.read.schema(schema).parquet(f"{store}/run_date={run_date}")
            .withColumn("run_date", F.lit(run_date)))


def loss_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Current and finished stock-outs, enriched and costed, stored in sections and gated.

    Writes the sections current, new and finished under the work date and
    the gate's checks next to them; returns the current and finished rows.
    New rows are judged against the newest earlier run in ``store``, and
    without one against the data folder's previous report.
    """
    ctx = context(spark, data_dir)
    folder = store or run_folder(spark, "loss-report")
    sections = f"{folder}/sections"
    loss = build_loss_report(ctx, last_stored_report(spark, sections, ctx.work_date))
    write_sections(loss, sections, ctx.work_date)
    stored = read_sections(spark, sections, ctx.work_date, loss.schema)
    main = stored.filter(F.col("section").isin("current", "finished"))
    R.publish_gate(R.full_loss_report(main), ctx.work_date).write.mode("overwrite").parquet(f"{folder}/gate")
    return main.select(*R.LOSS_COLUMNS)


def full_loss_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The complete report managers work from: each stock-out's loss, restocks and latest stocks.

    Each run writes a version of its own below ``store``, so earlier ones stay.
    """
    ctx = context(spark, data_dir)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")
    path = f"{store or run_folder(spark, 'full-loss-report')}/version={version}"
    R.full_loss_report(build_loss_report(ctx)).write.parquet(path)
    return spark.read.parquet(path)


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sections current, new and finished of this run."""
    ctx = context(spark, data_dir)
    folder = run_folder(spark, "report-sections")
    loss = build_loss_report(ctx)
    write_sections(loss, folder, ctx.work_date)
    return read_sections(spark, folder, ctx.work_date, loss.schema).select(
        "run_date", "section", "item_id", "start_date", "duration_days", "lost_sales")


def new_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock-outs absent from the previous report."""
    return R.new_positions(build_loss_report(context(spark, data_dir)))


def publish_gate(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                 columns: tuple[str, ...] = R.DEFAULT_GATE_COLUMNS) -> DataFrame:
    """Checks deciding whether the loss report may be sent."""
    ctx = context(spark, data_dir)
    return R.publish_gate(R.full_loss_report(build_loss_report(ctx)), as_of or ctx.work_date, columns)


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, dimension matches and total loss per section."""
    return R.report_totals(build_loss_report(context(spark, data_dir)))


def align_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and episode results on the common report columns."""
    ctx = context(spark, data_dir)
    return R.align_report_schema(_current(ctx), _episodes(ctx))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss report rendered for people."""
    return R.format_report(R.full_loss_report(build_loss_report(context(spark, data_dir))))


def export_report(spark: SparkSession, data_dir: str, output: str | None = None,
                  csv: bool = False) -> DataFrame:
    """Write the strict episode report as Parquet (and CSV), replacing the folder's content."""
    ctx = context(spark, data_dir)
    folder = output or run_folder(spark, "export")
    report = _episodes(ctx).select("item_id", "start_date", "end_date", "status",
                                   "duration_days", "arrival_count", "arrival_volume")
    report.write.mode("overwrite").parquet(f"{folder}/parquet")
    if csv:
        report.write.mode("overwrite").option("header", True).csv(f"{folder}/csv")
    return spark.read.parquet(f"{folder}/parquet")


PUBLISHED_COLUMNS = ("item_id", "start_date", "duration_days", "monthly_demand", "unit_cost",
                     "lost_sales", "supplier", "supplier_owner")


def publish_report_full(spark: SparkSession, data_dir: str,
                        target: WarehouseTable | None = None,
                        loss: DataFrame | None = None) -> DataFrame:
    """Replace a warehouse table with the current section of the loss report.

    ``loss`` is a report built before, such as one that passed the gate; else a new one is built.
    """
    target = target or WarehouseTable("loss_report_current",
                                      path=f"{run_folder(spark, 'warehouse')}/loss_report_current")
    loss = build_loss_report(context(spark, data_dir)) if loss is None else loss
    current = loss.filter(F.col("section") == "current")
    typed = warehouse_types(
        current.select(*PUBLISHED_COLUMNS),
        text_columns=("supplier", "supplier_owner"),
        float_columns=("monthly_demand", "unit_cost", "lost_sales"))
    typed = typed.withColumn("duration_days", F.col("duration_days").cast("long"))
    target.replace(typed)
    return target.read(spark).select(*PUBLISHED_COLUMNS)


def loss_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost sales and stock-outs per supplier manager, the view each manager acts on."""
    return R.loss_by_owner(build_loss_report(context(spark, data_dir)))
