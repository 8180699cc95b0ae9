"""Episode reports, the current stock-out report and the loss report.

Reports are small compared with the panel (at most a few rows per item),
so the dimension lookups join them with the first row per key of each
dimension; adaptive execution broadcasts a side only once its runtime
size is known to be under the broadcast limit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (COMPETITORS, DAYS_PER_MONTH, MIN_REPORT_DAYS, STATUS_CURRENT,
                      STATUS_FINISHED, UNIT_LABEL,
                      EpisodeProfile, profile as as_profile)
from ..functions.columns import age_bucket, nan_to_null, ordered_names, round_half_even
from .episodes import current_stockout_facts, episode_facts, episode_rows

EPISODE_REPORT_COLUMNS = ("item_id", "item_name", "start_date", "end_date", "status",
                          "duration_days", "arrival_count", "arrival_volume",
                          "first_arrival_date", "lag_days", "age_bucket")
THRESHOLD_REPORT_COLUMNS = ("item_id", "item_name", "start_date", "end_date", "status",
                            "duration_days", "arrival_count", "arrival_volume", "max_delta",
                            "first_arrival_date", "lag_days", "market_min", "market_max",
                            "age_bucket")
CURRENT_REPORT_COLUMNS = ("item_id", "item_name", "start_date", "days_ago", "age_bucket",
                          "last_own", "last_total", "arrival_count", "arrival_volume",
                          "first_arrival_date", "lag_days", "competitors_restocked")
LOSS_COLUMNS = ("section", "item_id", "item_name", "start_date", "end_date", "duration_days",
                "arrival_volume", "monthly_demand", "unit_cost", "rating", "supplier",
                "supplier_owner", "lost_sales", "is_new")
# What the loss report's rows carry for the full report; the name comes first.
LOSS_DETAILS = ("item_name", "last", *[f"volume_{c}" for c in COMPETITORS],
                *[f"restocks_{c}" for c in COMPETITORS])
DEFAULT_GATE_COLUMNS = tuple(f"{kind}_{c}" for kind in ("volume", "last") for c in COMPETITORS)


def report_order_columns() -> list[Column]:
    """Active before finished, newest start first, then item."""
    return [F.when(F.col("status") == "active", 0).otherwise(1), F.desc("start_date"),
            F.asc("item_id")]


def episode_status(end_date: Column) -> Column:
    return F.when(end_date.isNull(), F.lit("active")).otherwise(F.lit("finished"))


def episode_stockouts(panel: DataFrame, prof: EpisodeProfile | str, w: dt.date,
                      demand: DataFrame | None = None) -> DataFrame:
    """Episodes of the last 90 days that saw a competitor restock, with everything reports tell of them."""
    prof = as_profile(prof)
    days_ago = F.datediff(F.lit(w), F.col("start_date"))
    return (episode_facts(episode_rows(panel, prof, w, demand))
            .filter(F.col("arrival_count") > 0)
            .withColumn("status", episode_status(F.col("end_date")))
            .withColumn("duration_days",
                        F.datediff(F.coalesce(F.col("end_date"), F.lit(w)), F.col("start_date")))
            .withColumn("lag_days", F.datediff("first_arrival_date", "start_date"))
            .withColumn("days_ago", days_ago)
            .withColumn("age_bucket", age_bucket(days_ago, prof.age_variant)))


def episode_report(panel: DataFrame, prof: EpisodeProfile | str, w: dt.date,
                   demand: DataFrame | None = None, ordered: bool = True) -> DataFrame:
    """Episodes of the last 90 days that saw a competitor restock, one row per episode."""
    columns = THRESHOLD_REPORT_COLUMNS if as_profile(prof).rule == "threshold" else EPISODE_REPORT_COLUMNS
    report = episode_stockouts(panel, prof, w, demand).select(*columns)
    return report.orderBy(*report_order_columns()) if ordered else report


def episode_timing(report: DataFrame, w: dt.date) -> DataFrame:
    """Status, duration (calendar days, no +1) and reaction lag per episode."""
    return report.select(
        "item_id", "start_date", episode_status(F.col("end_date")).alias("status"),
        F.datediff(F.coalesce(F.col("end_date"), F.lit(w)), F.col("start_date")).alias("duration_days"),
        F.datediff("first_arrival_date", "start_date").alias("lag_days"))


def restocked_by(sep: str = ", ") -> Column:
    """Names of the competitors that restocked."""
    return ordered_names([(c, F.col(f"volume_{c}") > 0) for c in COMPETITORS], sep)


def current_stockout_rows(panel: DataFrame, w: dt.date, demand: DataFrame,
                          share: float = 0.1, min_recent_rows: int = 3) -> DataFrame:
    """Items out of stock on their latest row, with everything reports tell of them."""
    days_ago = F.datediff(F.lit(w), F.col("start_date"))
    return (current_stockout_facts(panel, w, demand, share, min_recent_rows)
            .withColumn("days_ago", days_ago)
            .withColumn("age_bucket", age_bucket(days_ago, "threshold"))
            .withColumn("lag_days", F.datediff("first_arrival_date", "start_date")))


def current_stockout_report(panel: DataFrame, w: dt.date, demand: DataFrame,
                            share: float = 0.1, min_recent_rows: int = 3) -> DataFrame:
    """Items out of stock on their latest row while competitors hold stock.

    Restocks count on the item's rows after its stock-out start; an item
    without a start or without restocks stays, with zero restocks.
    """
    return (current_stockout_rows(panel, w, demand, share, min_recent_rows)
            .withColumn("last_own", F.col("last.own_stock"))
            .withColumn("competitors_restocked", restocked_by())
            .select(*CURRENT_REPORT_COLUMNS))


def age_category(rows: DataFrame, w: dt.date, variant: str = "threshold") -> DataFrame:
    """Days between each start and the work date, and its bucket."""
    days_ago = F.datediff(F.lit(w), F.col("start_date"))
    return rows.select("item_id", "start_date", days_ago.alias("days_ago"),
                       age_bucket(days_ago, variant).alias("age_bucket"))


def union_reports(current: DataFrame, episodes: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Current stock-outs tagged 'current' and all episodes tagged 'finished'.

    ``details`` names further columns of both sides to carry along.
    """
    cur = current.select(F.lit("current").alias("section"), "item_id", "start_date",
                         F.lit(None).cast("date").alias("end_date"),
                         F.lit(None).cast("int").alias("duration_days"),
                         "arrival_count", "arrival_volume", *details)
    eps = episodes.select(F.lit("finished").alias("section"), "item_id", "start_date", "end_date",
                          "duration_days", "arrival_count", "arrival_volume", *details)
    return cur.unionByName(eps)


def report_rules(union: DataFrame, as_of: dt.date) -> DataFrame:
    """Drop unfinished, restock-less, repeated and short stock-outs, in that order."""
    current = F.col("section") == "current"
    rows = union.filter(~((F.col("section") == "finished") & F.col("end_date").isNull()))
    rows = rows.withColumn("duration_days",
                           F.when(current, F.datediff(F.lit(as_of), F.col("start_date")))
                           .otherwise(F.col("duration_days")))
    rows = rows.filter(F.coalesce(F.col("arrival_count"), F.lit(0)) > 0)
    finished = (rows.filter(F.col("section") == "finished")
                .dropDuplicates(["item_id", "start_date", "end_date"]))
    rows = rows.filter(current).unionByName(finished)
    return rows.filter(F.col("duration_days") >= MIN_REPORT_DAYS).select(*union.columns)


def first_per_key(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """The values of each key's row with the lowest ``row_order``."""
    first = df.groupBy(key).agg(F.min(F.struct("row_order", *values)).alias("r"))
    return first.select(key, *[F.col(f"r.{v}").alias(v) for v in values])


def enrich(rows: DataFrame, item_demand: DataFrame, item_rating: DataFrame,
           item_supplier: DataFrame, supplier_owner: DataFrame) -> DataFrame:
    """Adds rating, demand, cost, supplier and its manager; the row count never changes."""
    rating = first_per_key(item_rating.withColumn("rating", nan_to_null("rating")),
                           "item_id", ["rating"])
    demand = first_per_key(item_demand.withColumn("monthly_demand", nan_to_null("monthly_demand"))
                           .withColumn("unit_cost", nan_to_null("unit_cost")),
                           "item_id", ["monthly_demand", "unit_cost"])
    supplier = first_per_key(item_supplier, "item_id", ["supplier"])
    owner = first_per_key(supplier_owner.filter(F.col("supplier").isNotNull()),
                          "supplier", ["supplier_owner"])
    return (rows.join(rating, "item_id", "left").join(demand, "item_id", "left")
            .join(supplier, "item_id", "left").join(owner, "supplier", "left"))


def enrich_item(rows: DataFrame, item_demand: DataFrame, item_rating: DataFrame) -> DataFrame:
    rating = first_per_key(item_rating.withColumn("rating", nan_to_null("rating")),
                           "item_id", ["rating"])
    demand = first_per_key(item_demand.withColumn("monthly_demand", nan_to_null("monthly_demand"))
                           .withColumn("unit_cost", nan_to_null("unit_cost")),
                           "item_id", ["monthly_demand", "unit_cost"])
    return (rows.join(rating, "item_id", "left").join(demand, "item_id", "left")
            .select("section", "item_id", "start_date", "rating", "monthly_demand", "unit_cost"))


def enrich_supplier(rows: DataFrame, item_supplier: DataFrame, supplier_owner: DataFrame) -> DataFrame:
    """Supplier by item, then its manager by exact supplier text; NULL matches nothing."""
    supplier = first_per_key(item_supplier, "item_id", ["supplier"])
    owner = first_per_key(supplier_owner.filter(F.col("supplier").isNotNull()),
                          "supplier", ["supplier_owner"])
    return (rows.join(supplier, "item_id", "left").join(owner, "supplier", "left")
            .select("section", "item_id", "start_date", "supplier", "supplier_owner"))


def lost_sales_expr() -> Column:
    """unit_cost * monthly_demand / 30 * duration_days, NULL inputs as 0, rounded to cents."""
    cost = F.coalesce(F.col("unit_cost"), F.lit(0.0))
    demand = F.coalesce(F.col("monthly_demand"), F.lit(0.0))
    days = F.coalesce(F.col("duration_days"), F.lit(0)).cast("double")
    return round_half_even(cost * demand / F.lit(DAYS_PER_MONTH) * days, 2)


def lost_sales(enriched: DataFrame) -> DataFrame:
    current = F.col("section") == "current"
    return enriched.select(
        "section", "item_id", "start_date",
        F.when(current, F.col("duration_days")).otherwise(F.lit(0)).cast("int").alias("current_days"),
        F.when(~current, F.col("duration_days")).otherwise(F.lit(0)).cast("int").alias("finished_days"),
        lost_sales_expr().alias("lost_sales"))


def previous_current_keys(previous: DataFrame) -> DataFrame:
    """Distinct (item, start) of the previous report's current rows, status trimmed."""
    return (previous.filter(F.trim(F.col("status")) == STATUS_CURRENT)
            .select(F.col("item_id").alias("_p_item"), F.col("start_date").alias("_p_start"))
            .distinct())


def mark_new(rows: DataFrame, previous: DataFrame) -> DataFrame:
    """Adds ``is_new``: a current row whose item and start the previous report lacks."""
    keys = previous_current_keys(previous).withColumn("_seen", F.lit(True))
    cond = (F.col("item_id") == F.col("_p_item")) & F.col("start_date").eqNullSafe(F.col("_p_start"))
    joined = rows.join(keys, cond, "left")
    return (joined.withColumn("is_new", (F.col("section") == "current") & F.col("_seen").isNull())
            .drop("_p_item", "_p_start", "_seen"))


def loss_report(current: DataFrame, episodes: DataFrame, as_of: dt.date,
                item_demand: DataFrame, item_rating: DataFrame, item_supplier: DataFrame,
                supplier_owner: DataFrame, previous: DataFrame) -> DataFrame:
    """Current stock-outs and finished episodes, enriched and costed.

    Current rows use the threshold rule and finished rows the zero rule,
    so their days may overlap; both are kept, as each answers its own
    question.  Besides the report's own columns, each row keeps its restocks
    per competitor and its item's latest stocks, for ``full_loss_report``.
    """
    rows = report_rules(union_reports(current, episodes, LOSS_DETAILS), as_of)
    enriched = enrich(rows, item_demand, item_rating, item_supplier, supplier_owner)
    costed = enriched.withColumn("lost_sales", lost_sales_expr())
    return mark_new(costed, previous).select(*LOSS_COLUMNS, "arrival_count", *LOSS_DETAILS[1:])


def restock_log(restocks: Column, rounded: Column) -> Column:
    """'dd.MM.yy - N шт' entries joined by '; ', '0' if none; N is rounded half to even or truncated."""
    def entry(r: Column) -> Column:
        quantity = F.when(rounded, round_half_even(r["volume"])).otherwise(r["volume"]).cast("long")
        return F.concat(F.date_format(r["obs_date"], "dd.MM.yy"), F.lit(" - "), quantity.cast("string"),
                        F.lit(f" {UNIT_LABEL}"))
    return F.when(F.size(restocks) > 0, F.array_join(F.transform(restocks, entry), "; ")).otherwise("0")


def full_loss_report(loss: DataFrame) -> DataFrame:
    """Every row of the loss report with its restocks per competitor and its item's latest stocks."""
    current = F.col("section") == "current"
    days = F.coalesce(F.col("duration_days"), F.lit(0))

    def money(c: str) -> Column:
        return round_half_even(F.coalesce(F.col(c), F.lit(0.0)), 2).alias(c)

    return loss.select(
        "item_id", "item_name", "rating", money("monthly_demand"), money("unit_cost"), "supplier",
        "supplier_owner", "section", "start_date", "end_date", "duration_days",
        F.when(current, days).otherwise(0).alias("current_days"),
        F.when(current, 0).otherwise(days).alias("finished_days"),
        "lost_sales", "arrival_count",
        sum(((F.col(f"volume_{c}") > 0).cast("int") for c in COMPETITORS), F.lit(0)).alias("competitor_count"),
        restocked_by("; ").alias("competitors"),
        F.col("arrival_volume").cast("long").alias("arrival_volume"),
        *[restock_log(F.col(f"restocks_{c}"), current).alias(f"log_{c}") for c in COMPETITORS],
        *[F.col(f"volume_{c}").cast("long").alias(f"volume_{c}") for c in COMPETITORS],
        *[F.col(f"last.stock_{c}").cast("long").alias(f"last_{c}") for c in COMPETITORS],
        F.col("last.own_stock").cast("long").alias("last_own"))


def new_positions(loss: DataFrame) -> DataFrame:
    return (loss.filter((F.col("section") == "current") & F.col("is_new"))
            .select("item_id", "start_date", "duration_days", "lost_sales"))


def report_sections(loss: DataFrame, run_date: dt.date) -> DataFrame:
    """Sections current and finished, plus 'new' (a subset of current), under the run date."""
    base = loss.select(F.lit(run_date).alias("run_date"), "section", "item_id", "start_date",
                       "duration_days", "lost_sales")
    new = (loss.filter((F.col("section") == "current") & F.col("is_new"))
           .select(F.lit(run_date).alias("run_date"), F.lit("new").alias("section"), "item_id",
                   "start_date", "duration_days", "lost_sales"))
    return base.unionByName(new)


def report_totals(loss: DataFrame) -> DataFrame:
    """Rows, dimension matches and total loss per section."""
    return loss.groupBy("section").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("monthly_demand").alias("with_demand"),
        F.count("rating").alias("with_rating"),
        F.count("supplier").alias("with_supplier"),
        F.count("supplier_owner").alias("with_owner"),
        F.sum("lost_sales").alias("lost_sales_total"))


def publish_gate(loss: DataFrame, as_of: dt.date,
                 columns: Sequence[str] = DEFAULT_GATE_COLUMNS,
                 max_age_days: int = 7, min_sum: float = 100.0) -> DataFrame:
    """Checks on the current section, one row each: check_name, value, severity, passed.

    Errors block publishing: an empty section, a newest start older than
    ``max_age_days`` before ``as_of + 1``, or a listed column that is absent
    or sums below ``min_sum``.  Without any start date the freshness check
    is skipped with a warning.
    """
    current = loss.filter(F.col("section") == "current")
    present = [c for c in columns if c in loss.columns]
    stats = current.agg(
        F.count(F.lit(1)).alias("_rows"), F.max("start_date").alias("_newest"),
        *[F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_sum_{i}")
          for i, c in enumerate(present)])

    def check(name: str, value: Column, severity: Column, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check_name"), value.cast("double").alias("value"),
                        severity.alias("severity"), passed.alias("passed"))

    age = F.datediff(F.date_add(F.lit(as_of), 1), F.col("_newest"))
    checks = [
        check("non_empty", F.col("_rows"), F.lit("error"), F.col("_rows") > 0),
        check("freshness", age,
              F.when(F.col("_newest").isNull(), "warning").otherwise("error"),
              F.when(F.col("_newest").isNull(), False).otherwise(age <= max_age_days)),
    ]
    for c in columns:
        if c in present:
            total = F.coalesce(F.col(f"_sum_{present.index(c)}"), F.lit(0.0))
            checks.append(check(f"sum:{c}", total, F.lit("error"), total >= min_sum))
        else:
            checks.append(check(f"sum:{c}", F.lit(None), F.lit("error"), F.lit(False)))
    return stats.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def gate_passes(gate: DataFrame) -> bool:
    """True when no error check failed (reads the handful of check rows)."""
    failed = gate.filter((F.col("severity") == "error") & ~F.col("passed")).limit(1).count()
    return failed == 0


def report_overlap(current: DataFrame, episodes: DataFrame) -> DataFrame:
    """Items in both reports, in the current one only, or in the episodes only."""
    c = current.select("item_id").distinct().withColumn("_c", F.lit(True))
    e = episodes.groupBy("item_id").agg(F.count(F.lit(1)).alias("_eps"))
    both = c.join(e, "item_id", "full")
    cls = (F.when(F.col("_c").isNotNull() & F.col("_eps").isNotNull(), "both")
           .when(F.col("_c").isNotNull(), "current_only").otherwise("episodes_only"))
    per = (both.withColumn("class", cls).groupBy("class")
           .agg(F.count(F.lit(1)).alias("items"),
                F.coalesce(F.sum("_eps"), F.lit(0)).cast("long").alias("episodes")))
    spark = current.sparkSession
    classes = spark.createDataFrame([("both",), ("current_only",), ("episodes_only",)], "class string")
    return (classes.join(per, "class", "left")
            .select("class", F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"),
                    F.coalesce(F.col("episodes"), F.lit(0)).cast("long").alias("episodes")))


def align_report_schema(current: DataFrame, episodes: DataFrame) -> DataFrame:
    """Both results on the common report columns, NULL where a side lacks one.

    Takes ``current_stockout_rows`` and ``episode_stockouts``.
    """
    def align(df: DataFrame, section: str, rounded: bool) -> DataFrame:
        last_total = sum((F.col(f"last.stock_{c}") for c in COMPETITORS), F.lit(0.0))
        return df.select(
            F.lit(section).alias("section"), "item_id", "item_name", "start_date", "end_date", "status",
            "duration_days", "days_ago", "age_bucket", "arrival_count", "arrival_volume",
            "first_arrival_date", "lag_days", restocked_by().alias("competitors"),
            *[f"volume_{c}" for c in COMPETITORS],
            *[restock_log(F.col(f"restocks_{c}"), F.lit(rounded)).alias(f"log_{c}") for c in COMPETITORS],
            F.col("last.own_stock").alias("last_own"),
            *[F.col(f"last.stock_{c}").alias(f"last_{c}") for c in COMPETITORS],
            last_total.alias("last_total"))

    open_rows = (current.withColumn("status", F.lit("active"))
                 .withColumn("end_date", F.lit(None).cast("date"))
                 .withColumn("duration_days", F.lit(None).cast("int")))
    return align(open_rows, "current", True).unionByName(align(episodes, "finished", False))


def format_report(full: DataFrame) -> DataFrame:
    """The full loss report for people: display names, dd.MM.yyyy dates, whole quantities, cents."""
    def d(c: str) -> Column:
        return F.coalesce(F.date_format(c, "dd.MM.yyyy"), F.lit(""))

    def txt(c: str) -> Column:
        return F.coalesce(F.when(F.trim(F.col(c)) != "", F.col(c)), F.lit("0"))

    def each(prefix: str, title: str) -> list[Column]:
        return [F.col(f"{prefix}_{c}").alias(f"{title} {c}") for c in COMPETITORS]

    return full.select(
        F.when(F.col("section") == "current", STATUS_CURRENT).otherwise(STATUS_FINISHED).alias("Статус"),
        F.col("item_id").alias("Код"),
        txt("item_name").alias("Наименование"),
        F.col("rating").alias("Рейтинг"),
        F.col("monthly_demand").cast("long").alias("Спрос в месяц"),
        F.col("unit_cost").alias("Себестоимость"),
        txt("supplier").alias("Поставщик"),
        txt("supplier_owner").alias("Ответственный"),
        d("start_date").alias("Начало"),
        d("end_date").alias("Окончание"),
        F.col("duration_days").alias("Дней"),
        F.col("current_days").alias("Дней текущей"),
        F.col("finished_days").alias("Дней завершённой"),
        F.col("lost_sales").alias("Упущенные продажи"),
        F.col("arrival_count").alias("Приходов"),
        F.col("competitor_count").alias("Конкурентов с приходом"),
        F.col("competitors").alias("Конкуренты"),
        F.col("arrival_volume").alias("Объём прихода"),
        *each("log", "Приходы"), *each("volume", "Объём"), *each("last", "Остаток"),
        F.col("last_own").alias("Наш остаток"))


def loss_by_owner(loss: DataFrame) -> DataFrame:
    """Lost sales and stock-out counts per supplier manager (NULL when unknown)."""
    current = F.col("section") == "current"
    return loss.groupBy("supplier_owner").agg(
        F.count_distinct("item_id").alias("items"),
        F.count_if(current).alias("current_rows"),
        F.count_if(~current).alias("finished_rows"),
        F.coalesce(F.sum(F.when(current, F.col("lost_sales"))), F.lit(0.0)).alias("current_lost_sales"),
        F.coalesce(F.sum(F.when(~current, F.col("lost_sales"))), F.lit(0.0)).alias("finished_lost_sales"),
        F.coalesce(F.sum("lost_sales"), F.lit(0.0)).alias("lost_sales_total"))
