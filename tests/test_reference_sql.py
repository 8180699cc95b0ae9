"""The jobs against independent DuckDB statements of what they return."""

import pytest

from compare import duckdb_connection, frames_match
from folders import data_dir
from shelfwatch.plans import detection, ingest, panel, prices, quality, reporting
from shelfwatch.plans import reference_sql as sql

CASES = [
    ("base_filter", panel.base_filter, sql.BASE_FILTER, False),
    ("coerce_measures", panel.coerce_measures, sql.COERCE_MEASURES, False),
    ("collapse_daily", panel.collapse_daily, sql.COLLAPSE_DAILY, False),
    ("zero_small_stocks", panel.zero_small_stocks, sql.ZERO_SMALL_STOCKS, False),
    ("business_days", panel.business_days, sql.BUSINESS_DAYS, False),
    ("repair_stock_gaps", panel.repair_stock_gaps, sql.REPAIR_STOCK_GAPS, False),
    ("clean_panel", panel.clean_panel, sql.CLEAN_PANEL, False),
    ("demand_lookup", detection.demand_lookup, sql.DEMAND_LOOKUP, False),
    ("eligible_items", detection.eligible_items, sql.ELIGIBLE_ITEMS, False),
    ("detect_arrivals", detection.detect_arrivals, sql.DETECT_ARRIVALS, False),
    ("zero_stock_episodes", detection.zero_stock_episodes, sql.ZERO_STOCK_EPISODES, False),
    ("threshold_episodes", detection.threshold_episodes, sql.THRESHOLD_EPISODES, False),
    ("episode_arrivals", detection.episode_arrivals, sql.EPISODE_ARRIVALS, False),
    ("current_stockouts", detection.current_stockouts, sql.CURRENT_STOCKOUTS, False),
    ("current_stockout_start", detection.current_stockout_start, sql.CURRENT_STOCKOUT_START, False),
    ("episode_report_strict", detection.episode_report_strict, sql.EPISODE_REPORT_STRICT, True),
    ("episode_report_inclusive", detection.episode_report_inclusive, sql.EPISODE_REPORT_INCLUSIVE, True),
    ("episode_report_threshold", detection.episode_report_threshold, sql.EPISODE_REPORT_THRESHOLD, True),
    ("own_stock_daily", panel.own_stock_daily, sql.OWN_STOCK_DAILY, False),
    ("competitor_stock_daily", panel.competitor_stock_daily, sql.COMPETITOR_STOCK_DAILY, False),
    ("median_price_daily", panel.median_price_daily, sql.MEDIAN_PRICE_DAILY, False),
    ("item_text_rollup", panel.item_text_rollup, sql.ITEM_TEXT_ROLLUP, False),
    ("derived_columns", panel.derived_columns, sql.DERIVED_COLUMNS, False),
    ("stockout_threshold", detection.stockout_threshold, sql.STOCKOUT_THRESHOLD, False),
    ("item_metadata", detection.item_metadata, sql.ITEM_METADATA, False),
    ("stock_snapshots", detection.stock_snapshots, sql.STOCK_SNAPSHOTS, False),
    ("panel_profile", quality.panel_profile, sql.PANEL_PROFILE, False),
    ("last_seen_dates", quality.last_seen_dates, sql.LAST_SEEN_DATES, False),
    ("own_stock_profile", quality.own_stock_profile, sql.OWN_STOCK_PROFILE, False),
    ("calendar_check", quality.calendar_check, sql.CALENDAR_CHECK, False),
    ("removed_dates", quality.removed_dates, sql.REMOVED_DATES, False),
    ("missing_dates", quality.missing_dates, sql.MISSING_DATES, False),
    ("price_forward_fill", prices.price_forward_fill, sql.PRICE_FORWARD_FILL, False),
    ("price_changes", prices.price_changes, sql.PRICE_CHANGES, False),
    ("top_price_rises", prices.top_price_rises, sql.TOP_PRICE_RISES, False),
    ("top_price_drops", prices.top_price_drops, sql.TOP_PRICE_DROPS, False),
    ("competitor_daily_totals", prices.competitor_daily_totals, sql.COMPETITOR_DAILY_TOTALS, False),
    ("late_rows_report", ingest.late_rows_report, sql.LATE_ROWS_REPORT, False),
    ("arrival_summary", detection.arrival_summary, sql.ARRIVAL_SUMMARY, False),
    ("arrivals_by_competitor", detection.arrivals_by_competitor, sql.ARRIVALS_BY_COMPETITOR, False),
    ("first_arrival", detection.first_arrival, sql.FIRST_ARRIVAL, False),
    ("arrival_log", detection.arrival_log, sql.ARRIVAL_LOG, False),
    ("restock_lead_time", detection.restock_lead_time, sql.RESTOCK_LEAD_TIME, False),
    ("episode_market_range", detection.episode_market_range, sql.EPISODE_MARKET_RANGE, False),
    ("current_stockout_report", detection.current_stockout_report, sql.CURRENT_STOCKOUT_REPORT, False),
    ("union_reports", reporting.union_reports, sql.UNION_REPORTS, False),
    ("report_rules", reporting.report_rules, sql.REPORT_RULES, False),
    ("enrich_item", reporting.enrich_item, sql.ENRICH_ITEM, False),
    ("enrich_supplier", reporting.enrich_supplier, sql.ENRICH_SUPPLIER, False),
    ("lost_sales", reporting.lost_sales, sql.LOST_SALES, False),
    ("loss_report", reporting.loss_report, sql.LOSS_REPORT, False),
    ("full_loss_report", reporting.full_loss_report, sql.FULL_LOSS_REPORT, False),
    ("publish_gate", reporting.publish_gate, sql.PUBLISH_GATE, False),
    ("new_positions", reporting.new_positions, sql.NEW_POSITIONS, False),
    ("report_totals", reporting.report_totals, sql.REPORT_TOTALS, False),
    ("age_category", detection.age_category, sql.AGE_CATEGORY, False),
    ("episode_timing", detection.episode_timing, sql.EPISODE_TIMING, False),
    ("report_order", detection.report_order, sql.REPORT_ORDER, False),
    ("loss_by_owner", reporting.loss_by_owner, sql.LOSS_BY_OWNER, False),
    ("active_items", panel.active_items, sql.ACTIVE_ITEMS, False),
    ("report_overlap", detection.report_overlap, sql.REPORT_OVERLAP, False),
    ("detection_funnel", detection.detection_funnel, sql.DETECTION_FUNNEL, False),
    ("cleaning_audit", quality.cleaning_audit, sql.CLEANING_AUDIT, False),
    ("recent_history", prices.recent_history, sql.RECENT_HISTORY, False),
    ("warehouse_types", ingest.warehouse_types_query, sql.WAREHOUSE_TYPES, False),
    ("normalize_keys", ingest.normalize_keys, sql.NORMALIZE_KEYS, False),
    ("manual_feed_parse", ingest.manual_feed_parse, sql.MANUAL_FEED_PARSE, False),
    ("coercion_audit", quality.coercion_audit, sql.COERCION_AUDIT, False),
    ("latest_extract", ingest.latest_extract, sql.LATEST_EXTRACT, False),
    ("load_range", quality.load_range, sql.LOAD_RANGE, False),
    ("ingest_feed_append", ingest.ingest_feed_append, sql.INGEST_FEED_APPEND, False),
    ("warehouse_append_new_dates", ingest.warehouse_append_new_dates, sql.WAREHOUSE_APPEND_NEW_DATES, False),
    ("stockout_recurrence", detection.stockout_recurrence, sql.STOCKOUT_RECURRENCE, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, folder, name, job, statement, ordered):
    d = data_dir(folder)
    expected = duckdb_connection(d).execute(statement).df()
    ok, message = frames_match(job(spark, d), expected, ordered=ordered)
    assert ok, f"{name} on {folder}: {message}"
