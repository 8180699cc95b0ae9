"""Reference SQL (DuckDB dialect) for the jobs that look back, written like ``reference_sql``."""

from __future__ import annotations

from .reference_sql import CLEAN_PANEL_STEPS, MANUAL_FEED_PARSE, REPORT_STEPS, _arrivals

LAST_OWN_RECEIPT = f"""WITH {REPORT_STEPS},
rises AS (
  SELECT item_id, obs_date, own_stock - lag(own_stock) OVER (PARTITION BY item_id ORDER BY obs_date) AS rise
  FROM clean_panel
),
receipts AS (
  SELECT item_id, max(obs_date) AS last_receipt_date, arg_max(rise, obs_date) AS receipt_volume
  FROM rises WHERE rise > 0 GROUP BY item_id
)
SELECT c.item_id, r.last_receipt_date, r.receipt_volume,
  CAST((SELECT w FROM work) - r.last_receipt_date AS INTEGER) AS days_since
FROM cur c LEFT JOIN receipts r USING (item_id)"""

REPORT_FOLLOWUP = f"""WITH {CLEAN_PANEL_STEPS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY obs_date) AS rn,
    lag(obs_date) OVER (PARTITION BY item_id ORDER BY obs_date) AS before
  FROM clean_panel
),
restocks AS (
  SELECT a.*, n.before FROM ({_arrivals('numbered', '0.1')}) a JOIN numbered n USING (item_id, obs_date)
),
periods AS (
  SELECT DISTINCT item_id, start_date, end_date, trim(status) AS status
  FROM previous_report WHERE start_date IS NOT NULL
)
SELECT p.item_id, p.start_date, p.end_date, p.status, count(r.competitor) AS restock_count,
  coalesce(sum(r.volume), 0) AS restock_volume,
  coalesce(string_agg(DISTINCT r.competitor, ', ' ORDER BY r.competitor), '') AS competitors,
  (SELECT min(obs_date) FROM clean_panel c
   WHERE c.item_id = p.item_id AND c.obs_date > p.start_date AND c.own_stock > 0) AS back_on
FROM periods p LEFT JOIN restocks r ON r.item_id = p.item_id AND r.before >= p.start_date
  AND r.obs_date <= coalesce(p.end_date, (SELECT w FROM work))
GROUP BY ALL"""

PANEL_WITH_UPLOADS = f"""WITH
uploads AS ({MANUAL_FEED_PARSE}),
counted_uploads AS (
  SELECT * EXCLUDE (source_file), CAST(NULL AS TIMESTAMP) AS loaded_at FROM uploads u
  WHERE NOT EXISTS (SELECT 1 FROM stock_feed f WHERE f.item_id = u.item_id
                    AND CAST(f.obs_ts AS DATE) = CAST(u.obs_ts AS DATE))
),
combined AS (SELECT * FROM stock_feed UNION ALL BY NAME SELECT * FROM counted_uploads),
{CLEAN_PANEL_STEPS.replace("FROM stock_feed", "FROM combined")}
SELECT p.*, EXISTS (SELECT 1 FROM counted_uploads u WHERE u.item_id = p.item_id
                    AND CAST(u.obs_ts AS DATE) = p.obs_date) AS from_upload
FROM clean_panel p"""

# The time at which rows are restated is left out: it is that of the run.
PANEL_RESTATE = f"""WITH {CLEAN_PANEL_STEPS},
loads AS (
  SELECT item_id, CAST(obs_ts AS DATE) AS obs_date, max(loaded_at) AS loaded_at FROM filtered GROUP BY ALL
),
judged AS (
  SELECT s.*, coalesce(l.loaded_at > s.stored_at, false) AS outdated
  FROM panel_store s LEFT JOIN loads l USING (item_id, obs_date)
)
SELECT p.*, CASE WHEN j.item_id IS NULL THEN 'added' ELSE 'replaced' END AS change
FROM clean_panel p LEFT JOIN judged j USING (item_id, obs_date)
WHERE p.obs_date IN (SELECT obs_date FROM panel_store) AND (j.item_id IS NULL OR j.outdated)
UNION ALL BY NAME
SELECT j.* EXCLUDE (stored_at, outdated), 'kept' AS change FROM judged j
WHERE NOT (j.outdated AND EXISTS (SELECT 1 FROM clean_panel p WHERE p.item_id = j.item_id AND p.obs_date = j.obs_date))"""

RESUMABLE_EXTRACT = """
SELECT CAST(obs_ts AS DATE) AS obs_date, count(*) AS rows, count(DISTINCT item_id) AS items,
  max(loaded_at) AS last_loaded
FROM stock_feed GROUP BY ALL"""
