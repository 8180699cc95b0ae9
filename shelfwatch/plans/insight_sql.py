"""Reference SQL (DuckDB dialect) for the jobs for buyers and managers, written like ``reference_sql``."""

from __future__ import annotations

from .reference_sql import CLEAN_PANEL_STEPS, EPISODE_STEPS, _upload_key, _upload_timestamp

_SHARES = """count(DISTINCT item_id) AS items, count(*) AS item_days,
  count(*) FILTER (WHERE own_stock > 0) AS own_days,
  count(*) FILTER (WHERE own_stock <= 0 AND (stock_c1 > 0 OR stock_c2 > 0 OR stock_c3 > 0 OR stock_c4 > 0)) AS missed_days,
  own_days / item_days AS own_share, missed_days / item_days AS missed_share"""

AVAILABILITY_REPORT = f"""WITH {CLEAN_PANEL_STEPS},
rows AS (
  SELECT p.*, CAST(date_trunc('month', obs_date) AS DATE) AS month,
    (SELECT arg_min(struct_pack(s := s.supplier), row_order).s FROM item_supplier s WHERE s.item_id = p.item_id) AS supplier
  FROM clean_panel p
),
owners AS (SELECT supplier, arg_min(struct_pack(o := supplier_owner), row_order).o AS supplier_owner
           FROM supplier_owner GROUP BY supplier),
named AS (SELECT r.*, o.supplier_owner FROM rows r LEFT JOIN owners o USING (supplier))
SELECT month, 'supplier' AS level, supplier_owner, supplier, {_SHARES} FROM named GROUP BY month, supplier_owner, supplier
UNION ALL
SELECT month, 'owner', supplier_owner, NULL, {_SHARES} FROM named GROUP BY month, supplier_owner
UNION ALL
SELECT month, 'all', NULL, NULL, {_SHARES} FROM named GROUP BY month"""

DIVERTED_SALES = f"""WITH {EPISODE_STEPS},
long AS (
  {" UNION ALL ".join(f"SELECT item_id, obs_date, rn, own_stock, 'c{i}' AS competitor, stock_c{i} AS stock FROM numbered"
                      for i in (1, 2, 3, 4))}
),
sales AS (
  SELECT b.item_id, b.competitor, b.rn, a.stock - b.stock AS units, b.obs_date - a.obs_date AS days,
    a.own_stock > 0 AND b.own_stock > 0 AS usual
  FROM long a JOIN long b ON b.item_id = a.item_id AND b.competitor = a.competitor AND b.rn = a.rn + 1
  WHERE b.stock > 0 AND b.stock <= a.stock
),
rates AS (
  SELECT e.item_id, e.start_date, c.competitor, e.end_date,
    (SELECT sum(units) / sum(days) FROM sales s WHERE s.item_id = e.item_id AND s.competitor = c.competitor
       AND s.rn > e.s_rn AND s.rn <= e.e_rn) AS out_rate,
    (SELECT sum(units) / sum(days) FROM sales s WHERE s.item_id = e.item_id AND s.competitor = c.competitor
       AND s.usual) AS usual_rate
  FROM zero_eps e CROSS JOIN (VALUES ('c1'), ('c2'), ('c3'), ('c4')) c(competitor)
)
SELECT *, (out_rate - usual_rate) * (coalesce(end_date, (SELECT w FROM work)) - start_date) AS extra_units FROM rates"""

QUARANTINE_RESCUE = f"""WITH parsed AS (
  SELECT source_file, sku_code, item_name, {_upload_key('item_id')} AS item_id,
    CAST({_upload_timestamp('obs_date')} AS DATE) AS obs_date
  FROM manual_feed
),
names AS (SELECT lower(trim(item_name)) AS name, min(item_id) AS item_id FROM stock_feed
          WHERE lower(trim(item_name)) NOT IN ('', 'nan', 'none') GROUP BY 1 HAVING count(DISTINCT item_id) = 1),
files AS (SELECT source_file, min(obs_date) AS obs_date FROM parsed GROUP BY 1 HAVING count(DISTINCT obs_date) = 1)
SELECT p.source_file, p.sku_code, p.item_name, coalesce(p.item_id, n.item_id) AS item_id,
  coalesce(p.obs_date, f.obs_date) AS obs_date,
  coalesce(p.item_id, n.item_id) IS NOT NULL AND coalesce(p.obs_date, f.obs_date) IS NOT NULL AS rescued
FROM parsed p LEFT JOIN names n ON n.name = lower(trim(p.item_name)) LEFT JOIN files f USING (source_file)
WHERE p.item_id IS NULL OR p.obs_date IS NULL"""
