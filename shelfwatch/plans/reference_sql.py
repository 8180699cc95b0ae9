"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each constant is a full query over the input tables registered as views
under their own names (``stock_feed``, ``holiday_dates``, ...).  The tests
run them next to the Spark jobs and compare the results.  The SQL is
written from the same rules as the jobs, independently of Spark's plan.
"""

from __future__ import annotations

_C = ("c1", "c2", "c3", "c4")


def _each(template: str, sep: str = ",\n  ") -> str:
    return sep.join(template.format(c=c) for c in _C)


def _total(v: str) -> str:
    return f"coalesce(CASE WHEN isnan({v}) THEN NULL ELSE {v} END, 0)"


def _nan_null(v: str) -> str:
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


BASE_FILTER = """
SELECT DISTINCT * FROM stock_feed
WHERE active_flag = 'Да' AND obs_ts > TIMESTAMP '2025-01-01 00:00:00'
"""

COERCE_MEASURES = f"""
SELECT obs_ts, item_id, active_flag, item_name, sku_code, sku_name,
  {_total('own_stock')} AS own_stock,
  {_each('%s AS stock_{c}' % _total('stock_{c}'))},
  {_each('%s AS price_{c}' % _nan_null('price_{c}'))},
  loaded_at
FROM stock_feed
"""

# The clean-panel chain as named steps, reused by the later queries.
CLEAN_PANEL_STEPS = f"""
filtered AS ({BASE_FILTER}),
keyed AS (
  SELECT *, CAST(obs_ts AS DATE) AS obs_date, trim(sku_code) AS sku_key
  FROM filtered WHERE item_id IS NOT NULL
),
counted AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY item_id, sku_key, obs_date
                           ORDER BY obs_ts DESC, loaded_at DESC) AS rk
    FROM keyed) WHERE rk = 1
),
vals AS (
  SELECT item_id, obs_date, {_total('own_stock')} AS own_v,
    {_each('%s AS s_{c}' % _total('stock_{c}'))},
    {_each('%s AS p_{c}' % _nan_null('price_{c}'))}
  FROM counted
),
daily AS (
  SELECT item_id, obs_date, sum(own_v) AS own_stock,
    {_each('CASE WHEN min(CASE WHEN s_{c} > 0 THEN s_{c} END) < max(CASE WHEN s_{c} > 0 THEN s_{c} END) THEN sum(s_{c}) ELSE max(s_{c}) END AS stock_{c}')},
    {_each('coalesce(quantile_cont(CASE WHEN p_{c} > 0 THEN p_{c} END, 0.5), 0) AS price_{c}')}
  FROM vals GROUP BY item_id, obs_date
),
texts AS (
  SELECT item_id, obs_ts, 'item_name' AS kind, trim(item_name) AS value FROM counted
  UNION ALL SELECT item_id, obs_ts, 'sku_code', trim(sku_code) FROM counted
  UNION ALL SELECT item_id, obs_ts, 'sku_name', trim(sku_name) FROM counted
),
firsts AS (
  SELECT item_id, kind, value, min(obs_ts) AS first_ts FROM texts
  WHERE value IS NOT NULL AND value NOT IN ('', 'nan', 'None')
  GROUP BY item_id, kind, value
),
rollup AS (
  SELECT item_id,
    first(value ORDER BY first_ts, value) FILTER (WHERE kind = 'item_name') AS item_name,
    string_agg(value, '; ' ORDER BY first_ts, value) FILTER (WHERE kind = 'sku_code') AS sku_code,
    string_agg(value, '; ' ORDER BY first_ts, value) FILTER (WHERE kind = 'sku_name') AS sku_name
  FROM firsts GROUP BY item_id
),
collapsed AS (
  SELECT d.*, CAST(isodow(d.obs_date) - 1 AS INTEGER) AS weekday,
         r.item_name, r.sku_code, r.sku_name
  FROM daily d LEFT JOIN rollup r USING (item_id)
),
zeroed AS (
  SELECT item_id, obs_date,
    CASE WHEN max(own_stock) OVER (PARTITION BY item_id) > 100 AND own_stock <= 10
         THEN 0 ELSE own_stock END AS own_stock,
    {_each('CASE WHEN max(stock_{c}) OVER (PARTITION BY item_id) > 100 AND stock_{c} <= 10 THEN 0 ELSE stock_{c} END AS stock_{c}')},
    price_c1, price_c2, price_c3, price_c4, weekday, item_name, sku_code, sku_name
  FROM collapsed
),
bdays AS (
  SELECT * FROM zeroed
  WHERE isodow(obs_date) <= 5
    AND obs_date NOT IN (SELECT holiday_date FROM holiday_dates)
),
rep0 AS (
  SELECT *, (stock_c1 + stock_c2 + stock_c3 + stock_c4) = 0 AS mz FROM bdays
),
rep1 AS (
  SELECT *, lead(mz) OVER w AS mz1,
    {_each('lag(stock_{c}) OVER w AS pv_{c}, lead(stock_{c}) OVER w AS n1_{c}, lead(stock_{c}, 2) OVER w AS n2_{c}')}
  FROM rep0 WINDOW w AS (PARTITION BY item_id ORDER BY obs_date)
),
rep2 AS (
  SELECT *,
    {_each('coalesce(pv_{c} > 0 AND (stock_{c} = 0 OR mz) AND n1_{c} > 0 AND abs(n1_{c} - pv_{c}) / greatest(abs(pv_{c}), 1) <= 0.05, false) AS sg_{c}')},
    {_each('coalesce(pv_{c} > 0 AND (stock_{c} = 0 OR mz) AND (n1_{c} = 0 OR coalesce(mz1, false)) AND n2_{c} > 0 AND abs(n2_{c} - pv_{c}) / greatest(abs(pv_{c}), 1) <= 0.05, false) AS dg_{c}')},
    {_each('round_even(pv_{c} + (n2_{c} - pv_{c}) * (CAST(1 AS DOUBLE) / 3), 0) AS v1_{c}, round_even(pv_{c} + (n2_{c} - pv_{c}) * (CAST(2 AS DOUBLE) / 3), 0) AS v2_{c}')}
  FROM rep1
),
rep3 AS (
  SELECT *,
    {_each('coalesce(lag(dg_{c}) OVER w, false) AS pdg_{c}, lag(v2_{c}) OVER w AS pv2_{c}')}
  FROM rep2 WINDOW w AS (PARTITION BY item_id ORDER BY obs_date)
),
clean_panel AS (
  SELECT item_id, obs_date, own_stock,
    {_each('CASE WHEN pdg_{c} THEN pv2_{c} WHEN dg_{c} THEN v1_{c} WHEN sg_{c} THEN round_even((pv_{c} + n1_{c}) / 2, 0) ELSE stock_{c} END AS stock_{c}')},
    price_c1, price_c2, price_c3, price_c4, weekday, item_name, sku_code, sku_name
  FROM rep3
),
work AS (SELECT max(obs_date) AS w FROM clean_panel)
"""

COLLAPSE_DAILY = f"WITH {CLEAN_PANEL_STEPS} SELECT * FROM collapsed"

CLEAN_PANEL = f"WITH {CLEAN_PANEL_STEPS} SELECT * FROM clean_panel"

ZERO_SMALL_STOCKS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, own_stock, stock_c1, stock_c2, stock_c3, stock_c4 FROM zeroed"""

BUSINESS_DAYS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, own_stock, stock_c1, stock_c2, stock_c3, stock_c4 FROM bdays"""

REPAIR_STOCK_GAPS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, own_stock, stock_c1, stock_c2, stock_c3, stock_c4 FROM clean_panel"""


def _arrivals(source: str, share: str) -> str:
    parts = [
        f"SELECT item_id, rn, obs_date, '{c}' AS competitor, "
        f"lag(stock_{c}) OVER w AS prev_stock, stock_{c} - lag(stock_{c}) OVER w AS volume "
        f"FROM {source} WINDOW w AS (PARTITION BY item_id ORDER BY obs_date)"
        for c in _C]
    union = "\n  UNION ALL ".join(parts)
    return (f"SELECT * FROM ({union}) a "
            f"WHERE volume >= 100 AND volume >= CAST({share} AS DOUBLE) * prev_stock")


DEMAND_STEPS = """
demand AS (
  SELECT item_id,
    coalesce(CASE WHEN isnan(first(monthly_demand ORDER BY row_order)) THEN NULL
                  ELSE first(monthly_demand ORDER BY row_order) END, 0) AS monthly_demand,
    first(unit_cost ORDER BY row_order) AS unit_cost
  FROM item_demand GROUP BY item_id
)
"""

# Episodes by islands (row number minus row number within the out/in state),
# restocks attached with a row-range join.
EPISODE_STEPS = f"""
{CLEAN_PANEL_STEPS},
{DEMAND_STEPS},
items AS (
  SELECT p.item_id, bool_or(own_stock > 0) AS ever,
    count(*) FILTER (WHERE obs_date >= (SELECT w FROM work) - 29) AS recent, count(*) AS n
  FROM clean_panel p GROUP BY p.item_id
),
numbered AS (
  SELECT p.*, row_number() OVER (PARTITION BY item_id ORDER BY obs_date) AS rn,
    count(*) OVER (PARTITION BY item_id) AS last_rn,
    coalesce(d.monthly_demand, 0) AS md,
    CASE WHEN coalesce(d.monthly_demand, 0) >= 5 THEN d.monthly_demand / 20 ELSE 0 END AS thr
  FROM clean_panel p LEFT JOIN demand d USING (item_id)
),
zero_isl AS (
  SELECT n.*, rn - row_number() OVER (PARTITION BY item_id, own_stock <= 0 ORDER BY obs_date) AS grp
  FROM numbered n JOIN items i USING (item_id)
  WHERE i.ever AND i.recent >= 5
),
zero_runs AS (
  SELECT item_id, min(rn) AS s_rn, max(rn) AS r_rn, max(last_rn) AS last_rn,
    min(obs_date) AS start_date, count(*) AS rows, arg_min(own_stock, rn) AS first_own
  FROM zero_isl WHERE own_stock <= 0 GROUP BY item_id, grp
),
zero_eps AS (
  SELECT r.item_id, r.start_date, nx.obs_date AS end_date, r.rows, r.s_rn,
    CASE WHEN nx.rn IS NULL THEN r.last_rn ELSE nx.rn END AS e_rn, nx.rn IS NULL AS open
  FROM zero_runs r LEFT JOIN numbered nx ON nx.item_id = r.item_id AND nx.rn = r.r_rn + 1
  WHERE r.first_own = 0 AND r.s_rn > 1 AND r.start_date >= (SELECT w FROM work) - 89
),
thr_isl AS (
  SELECT n.*, rn - row_number() OVER (PARTITION BY item_id, own_stock < thr ORDER BY obs_date) AS grp
  FROM numbered n JOIN items i USING (item_id)
  WHERE i.ever AND i.recent >= 3 AND i.n >= 2
),
thr_runs AS (
  SELECT item_id, min(rn) AS s_rn, max(rn) AS r_rn, max(last_rn) AS last_rn,
    min(obs_date) AS start_date, count(*) AS rows
  FROM thr_isl WHERE own_stock < thr GROUP BY item_id, grp
),
thr_eps AS (
  SELECT r.item_id, r.start_date, nx.obs_date AS end_date, r.rows, r.s_rn,
    CASE WHEN nx.rn IS NULL THEN r.last_rn ELSE nx.rn END AS e_rn, nx.rn IS NULL AS open
  FROM thr_runs r LEFT JOIN numbered nx ON nx.item_id = r.item_id AND nx.rn = r.r_rn + 1
  WHERE r.start_date >= (SELECT w FROM work) - 89
),
arr20 AS ({_arrivals('numbered', '0.2')}),
arr10 AS ({_arrivals('numbered', '0.1')}),
strict_arr AS (
  SELECT e.item_id, e.start_date, a.competitor, a.obs_date, a.volume
  FROM zero_eps e JOIN arr20 a ON a.item_id = e.item_id
   AND a.rn BETWEEN e.s_rn + 2 AND CASE WHEN e.open THEN e.e_rn ELSE e.e_rn - 1 END
),
inclusive_arr AS (
  SELECT e.item_id, e.start_date, a.competitor, a.obs_date, a.volume
  FROM zero_eps e JOIN arr20 a ON a.item_id = e.item_id AND a.rn BETWEEN e.s_rn + 1 AND e.e_rn
),
threshold_arr AS (
  SELECT e.item_id, e.start_date, a.competitor, a.obs_date, a.volume
  FROM thr_eps e JOIN arr10 a ON a.item_id = e.item_id AND a.rn BETWEEN e.s_rn + 1 AND e.e_rn
),
names AS (
  SELECT item_id, arg_min(item_name, obs_date) FILTER (WHERE item_name IS NOT NULL) AS item_name
  FROM clean_panel GROUP BY item_id
)
"""


def _episode_report(eps: str, arr: str, zero_variant: bool, extra: str = "") -> str:
    bucket = ("CASE WHEN d <= 40 THEN '1-40' WHEN d <= 90 THEN '41-90' ELSE '>90' END"
              if zero_variant else
              "CASE WHEN d <= 0 THEN '0' WHEN d <= 40 THEN '1-40' WHEN d <= 90 THEN '41-90' ELSE '>90' END")
    return f"""WITH {EPISODE_STEPS},
tot AS (SELECT item_id, start_date, count(*) AS arrival_count, sum(volume) AS arrival_volume,
          max(volume) AS max_delta, min(obs_date) AS first_arrival_date
        FROM {arr} GROUP BY item_id, start_date),
rep AS (
  SELECT e.item_id, nm.item_name, e.start_date, e.end_date,
    CASE WHEN e.end_date IS NULL THEN 'active' ELSE 'finished' END AS status,
    CAST(datediff('day', e.start_date, coalesce(e.end_date, (SELECT w FROM work))) AS INTEGER) AS duration_days,
    t.arrival_count, t.arrival_volume, t.max_delta, t.first_arrival_date,
    CAST(datediff('day', e.start_date, t.first_arrival_date) AS INTEGER) AS lag_days,
    datediff('day', e.start_date, (SELECT w FROM work)) AS d, e.s_rn, e.e_rn
  FROM {eps} e JOIN tot t USING (item_id, start_date) LEFT JOIN names nm USING (item_id)
)
SELECT item_id, item_name, start_date, end_date, status, duration_days,
  arrival_count, arrival_volume, {extra} first_arrival_date, lag_days, {{market}} {bucket} AS age_bucket
FROM rep {{market_join}}
ORDER BY CASE WHEN status = 'active' THEN 0 ELSE 1 END, start_date DESC, item_id"""


DETECT_ARRIVALS = f"""WITH {EPISODE_STEPS}
SELECT item_id, competitor, obs_date, prev_stock, volume FROM arr20"""

ELIGIBLE_ITEMS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, count(*) FILTER (WHERE obs_date >= (SELECT w FROM work) - 29) AS recent_rows
FROM clean_panel GROUP BY item_id
HAVING bool_or(own_stock > 0) AND recent_rows >= 5"""

ZERO_STOCK_EPISODES = f"""WITH {EPISODE_STEPS}
SELECT item_id, start_date, end_date, rows FROM zero_eps"""

THRESHOLD_EPISODES = f"""WITH {EPISODE_STEPS}
SELECT item_id, start_date, end_date, rows FROM thr_eps"""

EPISODE_ARRIVALS = f"""WITH {EPISODE_STEPS}
SELECT item_id, start_date, competitor, obs_date, volume FROM strict_arr"""

EPISODE_REPORT_STRICT = _episode_report("zero_eps", "strict_arr", True).format(
    market="", market_join="")
EPISODE_REPORT_INCLUSIVE = _episode_report("zero_eps", "inclusive_arr", True).format(
    market="", market_join="")
EPISODE_REPORT_THRESHOLD = _episode_report("thr_eps", "threshold_arr", False, "max_delta,").format(
    market="""CASE WHEN m.n >= 2 THEN m.lo END AS market_min,
  CASE WHEN m.n >= 2 THEN m.hi END AS market_max,""",
    market_join="""LEFT JOIN LATERAL (
  SELECT count(*) AS n, min(stock_c1 + stock_c2 + stock_c3 + stock_c4) AS lo,
         max(stock_c1 + stock_c2 + stock_c3 + stock_c4) AS hi
  FROM numbered x WHERE x.item_id = rep.item_id AND x.rn BETWEEN rep.s_rn AND rep.e_rn) m ON true""")

DEMAND_LOOKUP = f"WITH {DEMAND_STEPS} SELECT * FROM demand"

CURRENT_STOCKOUTS = f"""WITH {EPISODE_STEPS},
last_rows AS (
  SELECT n.item_id, n.obs_date AS last_date, n.own_stock,
    n.stock_c1 + n.stock_c2 + n.stock_c3 + n.stock_c4 AS competitor_total, n.md AS monthly_demand
  FROM numbered n JOIN items i USING (item_id)
  WHERE n.rn = n.last_rn AND i.ever AND i.recent >= 3
)
SELECT * FROM last_rows WHERE own_stock < monthly_demand / 20 AND competitor_total > 0"""

CURRENT_STOCKOUT_START = f"""WITH {EPISODE_STEPS},
ok AS (SELECT item_id, max(obs_date) FILTER (WHERE own_stock >= thr) AS last_ok_date
       FROM numbered GROUP BY item_id)
SELECT ok.item_id, ok.last_ok_date,
  (SELECT min(obs_date) FROM numbered n WHERE n.item_id = ok.item_id AND n.obs_date > ok.last_ok_date) AS start_date
FROM ok"""


# ---------------------------------------------------------------------------
# Daily collapse parts, panel profiles and price moves.

OWN_STOCK_DAILY = f"WITH {CLEAN_PANEL_STEPS} SELECT item_id, obs_date, own_stock FROM daily"
COMPETITOR_STOCK_DAILY = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, stock_c1, stock_c2, stock_c3, stock_c4 FROM daily"""
MEDIAN_PRICE_DAILY = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, price_c1, price_c2, price_c3, price_c4 FROM daily"""
ITEM_TEXT_ROLLUP = f"WITH {CLEAN_PANEL_STEPS} SELECT item_id, item_name, sku_code, sku_name FROM rollup"

DERIVED_COLUMNS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id, obs_date, stock_c1 + stock_c2 + stock_c3 + stock_c4 AS competitor_total, weekday
FROM clean_panel"""

STOCKOUT_THRESHOLD = f"""WITH {EPISODE_STEPS}
SELECT DISTINCT item_id, md AS monthly_demand, thr AS threshold FROM numbered"""

ITEM_METADATA = f"""WITH {EPISODE_STEPS}
SELECT p.item_id, nm.item_name, max(p.obs_date) AS last_date
FROM clean_panel p LEFT JOIN names nm USING (item_id) GROUP BY p.item_id, nm.item_name"""

STOCK_SNAPSHOTS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT item_id,
  {_each('coalesce(max(stock_{c}) FILTER (WHERE obs_date = (SELECT w FROM work) - 1), 0) AS y_{c}')},
  arg_max(own_stock, obs_date) AS last_own,
  {_each('arg_max(stock_{c}, obs_date) AS last_{c}')}
FROM clean_panel GROUP BY item_id"""

PANEL_PROFILE = f"""WITH {CLEAN_PANEL_STEPS}
SELECT count(*) AS rows, count(DISTINCT item_id) AS items, count(DISTINCT obs_date) AS dates,
  min(obs_date) AS min_date, max(obs_date) AS max_date,
  count(DISTINCT item_id) FILTER (WHERE obs_date = (SELECT w FROM work)) AS items_on_work_date
FROM clean_panel"""

LAST_SEEN_DATES = f"""WITH {CLEAN_PANEL_STEPS},
last AS (SELECT item_id, max(obs_date) AS last_date FROM clean_panel GROUP BY item_id)
SELECT last_date, count(*) AS items FROM last GROUP BY last_date
ORDER BY items DESC, last_date DESC LIMIT 5"""

OWN_STOCK_PROFILE = f"""WITH {CLEAN_PANEL_STEPS},
s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE own_stock = 0) AS zero_rows,
    count(*) FILTER (WHERE own_stock > 0) AS positive_rows,
    count(*) FILTER (WHERE own_stock < 0) AS negative_rows,
    quantile_cont(own_stock, 0.5) FILTER (WHERE own_stock > 0) AS median_positive,
    max(own_stock) FILTER (WHERE own_stock > 0) AS max_positive
  FROM clean_panel)
SELECT zero_rows, positive_rows, negative_rows, zero_rows / n AS zero_share,
  positive_rows / n AS positive_share, median_positive, max_positive,
  CASE WHEN zero_rows / n > 0.5 THEN 'high_zero' WHEN zero_rows / n < 0.1 THEN 'low_zero'
       ELSE 'normal' END AS band
FROM s"""

CALENDAR_CHECK = """
SELECT count(*) FILTER (WHERE isodow(obs_date) >= 6) AS weekend_rows,
  count(*) FILTER (WHERE isodow(obs_date) <= 5
                   AND obs_date IN (SELECT holiday_date FROM holiday_dates)) AS holiday_rows,
  count(*) FILTER (WHERE isodow(obs_date) >= 6) = 0
  AND count(*) FILTER (WHERE isodow(obs_date) <= 5
                       AND obs_date IN (SELECT holiday_date FROM holiday_dates)) = 0 AS ok
FROM panel_store"""

REMOVED_DATES = f"""WITH {CLEAN_PANEL_STEPS}
SELECT obs_date,
  CASE WHEN isodow(obs_date) >= 6 THEN 'weekend'
       WHEN obs_date IN (SELECT holiday_date FROM holiday_dates)
         THEN 'holiday_' || CAST(year(obs_date) AS VARCHAR)
       ELSE 'unexplained' END AS reason,
  count(*) AS rows
FROM collapsed WHERE obs_date NOT IN (SELECT obs_date FROM clean_panel)
GROUP BY obs_date"""

MISSING_DATES = """
WITH win AS (SELECT (SELECT max(obs_date) FROM panel_store) - CAST(i AS INTEGER) AS d FROM range(16) r(i)),
gone AS (SELECT d FROM win WHERE d NOT IN (SELECT obs_date FROM panel_store))
SELECT count(*) AS missing_count, min(d) AS first_missing, max(d) AS last_missing FROM gone"""

PRICE_STEPS = f"""
{EPISODE_STEPS},
filled AS (
  SELECT item_id, obs_date,
    {_each('last_value(CASE WHEN price_{c} <> 0 THEN price_{c} END IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_{c}')}
  FROM clean_panel
),
changes AS (
  SELECT item_id, obs_date,
    {_each('price_{c} - lag(price_{c}) OVER (PARTITION BY item_id ORDER BY obs_date) AS change_{c}')}
  FROM filled
),
latest AS (
  SELECT *, greatest(change_c1, change_c2, change_c3, change_c4) AS max_change,
    least(change_c1, change_c2, change_c3, change_c4) AS min_change
  FROM changes WHERE obs_date = (SELECT w FROM work)
),
price_changes AS (
  SELECT item_id, change_c1, change_c2, change_c3, change_c4, max_change,
    CASE WHEN change_c1 = max_change THEN 'c1' WHEN change_c3 = max_change THEN 'c3'
         WHEN change_c2 = max_change THEN 'c2' WHEN change_c4 = max_change THEN 'c4' END AS max_competitor,
    min_change,
    CASE WHEN change_c1 = min_change THEN 'c1' WHEN change_c3 = min_change THEN 'c3'
         WHEN change_c2 = min_change THEN 'c2' WHEN change_c4 = min_change THEN 'c4' END AS min_competitor
  FROM latest WHERE max_change IS NOT NULL
),
second_last AS (SELECT max(obs_date) AS w2 FROM clean_panel WHERE obs_date < (SELECT w FROM work))
"""

PRICE_FORWARD_FILL = f"WITH {PRICE_STEPS} SELECT * FROM filled"
PRICE_CHANGES = f"WITH {PRICE_STEPS} SELECT * FROM price_changes"


def _top(value: str, owner: str, direction: str) -> str:
    pick = " ".join(f"WHEN '{c}' THEN {{t}}.price_{c}" for c in _C)
    return f"""WITH {PRICE_STEPS},
top AS (
  SELECT item_id, {owner} AS competitor, {value} AS change,
    row_number() OVER (ORDER BY {value} {direction}, item_id) AS rank
  FROM price_changes ORDER BY {value} {direction}, item_id LIMIT 20)
SELECT CAST(top.rank AS INTEGER) AS rank, top.item_id, top.competitor, top.change,
  CASE top.competitor {pick.format(t='p')} END AS price_prev,
  CASE top.competitor {pick.format(t='l')} END AS price_last
FROM top
LEFT JOIN filled l ON l.item_id = top.item_id AND l.obs_date = (SELECT w FROM work)
LEFT JOIN filled p ON p.item_id = top.item_id AND p.obs_date = (SELECT w2 FROM second_last)
ORDER BY top.rank"""


TOP_PRICE_RISES = _top("max_change", "max_competitor", "DESC")
TOP_PRICE_DROPS = _top("min_change", "min_competitor", "ASC")

COMPETITOR_DAILY_TOTALS = f"""WITH {CLEAN_PANEL_STEPS}
SELECT obs_date, sum(own_stock) AS own_total,
  {_each('sum(stock_{c}) AS total_{c}')}
FROM clean_panel GROUP BY obs_date ORDER BY obs_date DESC LIMIT 20"""

LATE_ROWS_REPORT = """
SELECT CAST(s.loaded_at AS DATE) AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', CAST(s.obs_ts AS DATE), CAST(s.loaded_at AS DATE)) >= 2) AS late_rows,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM stock_feed e
    WHERE e.item_id IS NOT DISTINCT FROM s.item_id AND e.sku_code IS NOT DISTINCT FROM s.sku_code
      AND e.obs_ts = s.obs_ts AND e.own_stock IS DISTINCT FROM s.own_stock
      AND e.loaded_at < s.loaded_at)) AS corrections,
  CAST(max(date_diff('day', CAST(s.obs_ts AS DATE), CAST(s.loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM stock_feed s GROUP BY CAST(s.loaded_at AS DATE)"""

# ---------------------------------------------------------------------------
# Per-episode restock aggregates (strict profile) and the market range.

ARRIVAL_SUMMARY = f"""WITH {EPISODE_STEPS},
agg AS (SELECT item_id, start_date, count(*) AS n, sum(volume) AS vol, max(volume) AS mx,
          count(DISTINCT competitor) AS k, string_agg(DISTINCT competitor, ', ' ORDER BY competitor) AS who
        FROM strict_arr GROUP BY item_id, start_date)
SELECT e.item_id, e.start_date, coalesce(a.n, 0) > 0 AS has_arrival, coalesce(a.n, 0) AS arrival_count,
  coalesce(a.vol, 0) AS arrival_volume, a.mx AS max_delta, CAST(coalesce(a.k, 0) AS INTEGER) AS competitor_count,
  coalesce(a.who, '') AS competitors
FROM zero_eps e LEFT JOIN agg a USING (item_id, start_date)"""

ARRIVALS_BY_COMPETITOR = f"""WITH {EPISODE_STEPS}
SELECT e.item_id, e.start_date,
  {_each("coalesce(sum(a.volume) FILTER (WHERE a.competitor = '{c}'), 0) AS volume_{c}")}
FROM zero_eps e LEFT JOIN strict_arr a USING (item_id, start_date)
GROUP BY e.item_id, e.start_date"""

FIRST_ARRIVAL = f"""WITH {EPISODE_STEPS},
first_days AS (SELECT item_id, start_date, min(obs_date) AS first_arrival_date FROM strict_arr GROUP BY ALL)
SELECT f.item_id, f.start_date, f.first_arrival_date,
  string_agg(a.competitor, ', ' ORDER BY a.competitor) AS first_competitors,
  sum(a.volume) AS first_volume,
  CAST(datediff('day', f.start_date, f.first_arrival_date) AS INTEGER) AS lag_days
FROM first_days f JOIN strict_arr a ON a.item_id = f.item_id AND a.start_date = f.start_date
  AND a.obs_date = f.first_arrival_date
GROUP BY f.item_id, f.start_date, f.first_arrival_date"""

# Days from each strict episode's start to each competitor's first restock in it.
RESTOCK_LEAD_TIME = f"""WITH {EPISODE_STEPS},
lead_days AS (
  SELECT competitor, datediff('day', start_date, min(obs_date)) AS lead
  FROM strict_arr GROUP BY item_id, start_date, competitor
)
SELECT competitor, count(*) AS episodes, CAST(min(lead) AS INTEGER) AS min_days,
  avg(lead) AS mean_days, median(lead) AS median_days, CAST(max(lead) AS INTEGER) AS max_days
FROM lead_days GROUP BY competitor"""

ARRIVAL_LOG = f"""WITH {EPISODE_STEPS}
SELECT e.item_id, e.start_date,
  {_each("coalesce(string_agg(strftime(a.obs_date, '%d.%m.%y') || ' - ' || CAST(CAST(trunc(a.volume) AS BIGINT) AS VARCHAR) || ' шт', '; ' ORDER BY a.obs_date) FILTER (WHERE a.competitor = '{c}'), '0') AS log_{c}")}
FROM zero_eps e LEFT JOIN strict_arr a USING (item_id, start_date)
GROUP BY e.item_id, e.start_date"""

EPISODE_MARKET_RANGE = f"""WITH {EPISODE_STEPS}
SELECT e.item_id, e.start_date,
  CASE WHEN count(*) >= 2 THEN min(x.stock_c1 + x.stock_c2 + x.stock_c3 + x.stock_c4) END AS market_min,
  CASE WHEN count(*) >= 2 THEN max(x.stock_c1 + x.stock_c2 + x.stock_c3 + x.stock_c4) END AS market_max
FROM thr_eps e JOIN numbered x ON x.item_id = e.item_id AND x.rn BETWEEN e.s_rn AND e.e_rn
GROUP BY e.item_id, e.start_date"""

# ---------------------------------------------------------------------------
# Current report, loss report and its parts.

REPORT_STEPS = f"""
{EPISODE_STEPS},
flagged AS (
  SELECT n.item_id, n.obs_date AS last_date, n.own_stock,
    n.stock_c1 + n.stock_c2 + n.stock_c3 + n.stock_c4 AS competitor_total, n.md AS monthly_demand
  FROM numbered n JOIN items i USING (item_id)
  WHERE n.rn = n.last_rn AND i.ever AND i.recent >= 3
    AND n.own_stock < n.md / 20 AND n.stock_c1 + n.stock_c2 + n.stock_c3 + n.stock_c4 > 0
),
ok AS (SELECT item_id, max(obs_date) FILTER (WHERE own_stock >= thr) AS last_ok FROM numbered GROUP BY item_id),
starts AS (
  SELECT ok.item_id, (SELECT min(obs_date) FROM numbered n WHERE n.item_id = ok.item_id AND n.obs_date > ok.last_ok) AS start_date
  FROM ok
),
cur_arr AS (
  SELECT f.item_id, count(*) AS n, sum(a.volume) AS vol, min(a.obs_date) AS first_date,
    string_agg(DISTINCT a.competitor, ', ' ORDER BY a.competitor) AS who
  FROM flagged f JOIN starts s USING (item_id) JOIN arr10 a ON a.item_id = f.item_id AND a.obs_date > s.start_date
  GROUP BY f.item_id
),
cur AS (
  SELECT f.item_id, nm.item_name, s.start_date,
    CAST(datediff('day', s.start_date, (SELECT w FROM work)) AS INTEGER) AS days_ago,
    CASE WHEN s.start_date IS NULL THEN '>90'
         WHEN datediff('day', s.start_date, (SELECT w FROM work)) <= 0 THEN '0'
         WHEN datediff('day', s.start_date, (SELECT w FROM work)) <= 40 THEN '1-40'
         WHEN datediff('day', s.start_date, (SELECT w FROM work)) <= 90 THEN '41-90' ELSE '>90' END AS age_bucket,
    f.own_stock AS last_own, f.competitor_total AS last_total,
    coalesce(c.n, 0) AS arrival_count, coalesce(c.vol, 0) AS arrival_volume,
    c.first_date AS first_arrival_date,
    CAST(datediff('day', s.start_date, c.first_date) AS INTEGER) AS lag_days,
    coalesce(c.who, '') AS competitors_restocked
  FROM flagged f LEFT JOIN starts s USING (item_id) LEFT JOIN cur_arr c USING (item_id)
  LEFT JOIN names nm USING (item_id)
),
strict_tot AS (SELECT item_id, start_date, count(*) AS arrival_count, sum(volume) AS arrival_volume
               FROM strict_arr GROUP BY ALL),
eprep AS (
  SELECT e.item_id, e.start_date, e.end_date,
    CAST(datediff('day', e.start_date, coalesce(e.end_date, (SELECT w FROM work))) AS INTEGER) AS duration_days,
    t.arrival_count, t.arrival_volume
  FROM zero_eps e JOIN strict_tot t USING (item_id, start_date)
),
uni AS (
  SELECT 'current' AS section, item_id, start_date, CAST(NULL AS DATE) AS end_date,
    CAST(NULL AS INTEGER) AS duration_days, arrival_count, arrival_volume FROM cur
  UNION ALL
  SELECT 'finished', item_id, start_date, end_date, duration_days, arrival_count, arrival_volume FROM eprep
),
r2 AS (
  SELECT section, item_id, start_date, end_date,
    CASE WHEN section = 'current' THEN CAST(datediff('day', start_date, (SELECT w FROM work)) AS INTEGER)
         ELSE duration_days END AS duration_days, arrival_count, arrival_volume
  FROM uni WHERE NOT (section = 'finished' AND end_date IS NULL) AND coalesce(arrival_count, 0) > 0
),
rules AS (
  SELECT section, item_id, start_date, end_date, duration_days, arrival_count, arrival_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY section, item_id, start_date, end_date
                                 ORDER BY duration_days) AS k FROM r2)
  WHERE (section = 'current' OR k = 1) AND duration_days >= 3
),
rating AS (SELECT item_id, first(rating ORDER BY row_order) AS rating FROM item_rating GROUP BY item_id),
dem AS (SELECT item_id, first(monthly_demand ORDER BY row_order) AS monthly_demand,
          first(unit_cost ORDER BY row_order) AS unit_cost FROM item_demand GROUP BY item_id),
sup AS (SELECT item_id, first(supplier ORDER BY row_order) AS supplier FROM item_supplier GROUP BY item_id),
own AS (SELECT supplier, first(supplier_owner ORDER BY row_order) AS supplier_owner
        FROM supplier_owner WHERE supplier IS NOT NULL GROUP BY supplier),
prevkeys AS (SELECT DISTINCT item_id, start_date FROM previous_report WHERE trim(status) = 'Текущая'),
loss AS (
  SELECT r.section, r.item_id, nm.item_name, r.start_date, r.end_date, r.duration_days, r.arrival_volume,
    d.monthly_demand, d.unit_cost, ra.rating, s.supplier, o.supplier_owner,
    round_even(coalesce(d.unit_cost, 0) * coalesce(d.monthly_demand, 0) / 30
               * coalesce(r.duration_days, 0) * 100, 0) / 100 AS lost_sales,
    r.section = 'current' AND NOT EXISTS (
      SELECT 1 FROM prevkeys p WHERE p.item_id = r.item_id
        AND p.start_date IS NOT DISTINCT FROM r.start_date) AS is_new
  FROM rules r LEFT JOIN rating ra USING (item_id) LEFT JOIN dem d USING (item_id)
  LEFT JOIN sup s USING (item_id) LEFT JOIN own o ON o.supplier = s.supplier
  LEFT JOIN names nm ON nm.item_id = r.item_id
)
"""

CURRENT_STOCKOUT_REPORT = f"WITH {REPORT_STEPS} SELECT * FROM cur"
UNION_REPORTS = f"WITH {REPORT_STEPS} SELECT * FROM uni"
REPORT_RULES = f"WITH {REPORT_STEPS} SELECT * FROM rules"
ENRICH_ITEM = f"""WITH {REPORT_STEPS}
SELECT section, item_id, start_date, rating, monthly_demand, unit_cost FROM loss"""
ENRICH_SUPPLIER = f"""WITH {REPORT_STEPS}
SELECT section, item_id, start_date, supplier, supplier_owner FROM loss"""
LOST_SALES = f"""WITH {REPORT_STEPS}
SELECT section, item_id, start_date,
  CASE WHEN section = 'current' THEN duration_days ELSE 0 END AS current_days,
  CASE WHEN section = 'finished' THEN duration_days ELSE 0 END AS finished_days, lost_sales
FROM loss"""
LOSS_REPORT = f"WITH {REPORT_STEPS} SELECT * FROM loss"
def _log(volume: str) -> str:
    return _each("coalesce(string_agg(strftime(obs_date, '%d.%m.%y') || ' - ' || CAST(CAST(" + volume
                 + " AS BIGINT) AS VARCHAR) || ' шт', '; ' ORDER BY obs_date)"
                 " FILTER (WHERE competitor = '{c}'), '0') AS log_{c}")


_RESTOCKS = f"""count(*) AS n, count(DISTINCT competitor) AS nc, string_agg(DISTINCT competitor, '; ' ORDER BY competitor) AS who,
  {_each("coalesce(sum(volume) FILTER (WHERE competitor = '{c}'), 0) AS volume_{c}")}"""
FULL_LOSS_REPORT = f"""WITH {REPORT_STEPS},
restocks AS (
  SELECT 'current' AS section, f.item_id, s.start_date, {_RESTOCKS}, {_log("round_even(volume, 0)")}
  FROM flagged f JOIN starts s USING (item_id) JOIN arr10 a ON a.item_id = f.item_id AND a.obs_date > s.start_date
  GROUP BY ALL
  UNION ALL
  SELECT 'finished', item_id, start_date, {_RESTOCKS}, {_log("trunc(volume)")} FROM strict_arr GROUP BY ALL
)
SELECT l.item_id, l.item_name, l.rating, round_even(coalesce(l.monthly_demand, 0) * 100, 0) / 100 AS monthly_demand,
  round_even(coalesce(l.unit_cost, 0) * 100, 0) / 100 AS unit_cost, l.supplier, l.supplier_owner, l.section,
  l.start_date, l.end_date, l.duration_days,
  CASE WHEN l.section = 'current' THEN l.duration_days ELSE 0 END AS current_days,
  CASE WHEN l.section = 'finished' THEN l.duration_days ELSE 0 END AS finished_days, l.lost_sales,
  r.n AS arrival_count, r.nc AS competitor_count, r.who AS competitors,
  CAST(trunc(l.arrival_volume) AS BIGINT) AS arrival_volume, {_each("r.log_{c}")},
  {_each("CAST(trunc(r.volume_{c}) AS BIGINT) AS volume_{c}")},
  {_each("CAST(trunc(n.stock_{c}) AS BIGINT) AS last_{c}")}, CAST(trunc(n.own_stock) AS BIGINT) AS last_own
FROM loss l JOIN restocks r USING (section, item_id, start_date)
JOIN numbered n ON n.item_id = l.item_id AND n.rn = n.last_rn"""
_GATE_COLUMNS = [f"{kind}_{c}" for kind in ("volume", "last") for c in _C]
PUBLISH_GATE = f"""WITH cur AS (SELECT * FROM ({FULL_LOSS_REPORT}) WHERE section = 'current'),
age AS (SELECT datediff('day', max(start_date), (SELECT max(w) FROM (WITH {EPISODE_STEPS} SELECT w FROM work)) + 1) AS days FROM cur)
SELECT 'non_empty' AS check_name, CAST(count(*) AS DOUBLE) AS value, 'error' AS severity, count(*) > 0 AS passed FROM cur
UNION ALL
SELECT 'freshness', days, CASE WHEN days IS NULL THEN 'warning' ELSE 'error' END, coalesce(days <= 7, false) FROM age
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'sum:{c}', coalesce(sum({c}), 0), 'error', coalesce(sum({c}), 0) >= 100 FROM cur" for c in _GATE_COLUMNS)
NEW_POSITIONS = f"""WITH {REPORT_STEPS}
SELECT item_id, start_date, duration_days, lost_sales FROM loss WHERE section = 'current' AND is_new"""
REPORT_TOTALS = f"""WITH {REPORT_STEPS}
SELECT section, count(*) AS rows, count(monthly_demand) AS with_demand, count(rating) AS with_rating,
  count(supplier) AS with_supplier, count(supplier_owner) AS with_owner, sum(lost_sales) AS lost_sales_total
FROM loss GROUP BY section"""
AGE_CATEGORY = f"WITH {REPORT_STEPS} SELECT item_id, start_date, days_ago, age_bucket FROM cur"
EPISODE_TIMING = f"""WITH {REPORT_STEPS}
SELECT item_id, start_date, CASE WHEN end_date IS NULL THEN 'active' ELSE 'finished' END AS status,
  duration_days, CAST(datediff('day', e.start_date, a.first_date) AS INTEGER) AS lag_days
FROM eprep e JOIN (SELECT item_id, start_date, min(obs_date) AS first_date FROM strict_arr GROUP BY ALL) a
  USING (item_id, start_date)"""
REPORT_ORDER = f"""WITH {REPORT_STEPS}
SELECT row_number() OVER (ORDER BY CASE WHEN end_date IS NULL THEN 0 ELSE 1 END, start_date DESC, item_id) AS position,
  item_id, start_date, CASE WHEN end_date IS NULL THEN 'active' ELSE 'finished' END AS status
FROM eprep"""
LOSS_BY_OWNER = f"""WITH {REPORT_STEPS}
SELECT supplier_owner, count(DISTINCT item_id) AS items,
  count(*) FILTER (WHERE section = 'current') AS current_rows,
  count(*) FILTER (WHERE section <> 'current') AS finished_rows,
  coalesce(sum(lost_sales) FILTER (WHERE section = 'current'), 0) AS current_lost_sales,
  coalesce(sum(lost_sales) FILTER (WHERE section <> 'current'), 0) AS finished_lost_sales,
  coalesce(sum(lost_sales), 0) AS lost_sales_total
FROM loss GROUP BY supplier_owner"""

# Whole clean-panel history of items anyone held above 0 in the last 3 months.
ACTIVE_ITEMS = f"""WITH {CLEAN_PANEL_STEPS},
since AS (SELECT max(obs_date) - INTERVAL 3 MONTH AS m FROM clean_panel),
held AS (
  SELECT DISTINCT p.item_id FROM clean_panel p JOIN since s ON p.obs_date >= s.m
  WHERE greatest(p.own_stock, p.stock_c1, p.stock_c2, p.stock_c3, p.stock_c4) > 0
)
SELECT item_id, obs_date, own_stock, stock_c1, stock_c2, stock_c3, stock_c4
FROM clean_panel WHERE item_id IN (SELECT item_id FROM held)"""

# Items of the current report and the threshold episode report, classed.
REPORT_OVERLAP = f"""WITH c AS (SELECT DISTINCT item_id FROM ({CURRENT_STOCKOUT_REPORT})),
e AS (SELECT item_id, count(*) AS n FROM ({EPISODE_REPORT_THRESHOLD}) GROUP BY item_id),
classes(class) AS (VALUES ('both'), ('current_only'), ('episodes_only')),
j AS (
  SELECT CASE WHEN c.item_id IS NOT NULL AND e.item_id IS NOT NULL THEN 'both'
              WHEN c.item_id IS NOT NULL THEN 'current_only' ELSE 'episodes_only' END AS class,
         coalesce(e.n, 0) AS n
  FROM c FULL JOIN e ON c.item_id = e.item_id
)
SELECT k.class, count(j.n) AS items, coalesce(sum(j.n), 0) AS episodes
FROM classes k LEFT JOIN j ON j.class = k.class GROUP BY k.class"""

# Items passing each eligibility and stock-out test; strict episodes by status and restock.
DETECTION_FUNNEL = f"""WITH {EPISODE_STEPS},
cur AS (
  SELECT n.item_id FROM numbered n JOIN items i USING (item_id)
  WHERE n.rn = n.last_rn AND i.ever AND i.recent >= 3
    AND n.own_stock < n.md / 20 AND n.stock_c1 + n.stock_c2 + n.stock_c3 + n.stock_c4 > 0
),
ok AS (SELECT item_id, max(obs_date) FILTER (WHERE own_stock >= thr) AS last_ok FROM numbered GROUP BY item_id),
started AS (SELECT DISTINCT ok.item_id FROM ok JOIN numbered n ON n.item_id = ok.item_id AND n.obs_date > ok.last_ok)
SELECT 'items' AS stage, count(*) AS count FROM items
UNION ALL SELECT 'ever_stocked', count(*) FILTER (WHERE ever) FROM items
UNION ALL SELECT 'eligible_5', count(*) FILTER (WHERE ever AND recent >= 5) FROM items
UNION ALL SELECT 'eligible_3', count(*) FILTER (WHERE ever AND recent >= 3) FROM items
UNION ALL SELECT 'current', count(*) FROM cur
UNION ALL SELECT 'current_with_start', count(*) FROM cur WHERE item_id IN (SELECT item_id FROM started)
UNION ALL SELECT 'strict_active', count(*) FILTER (WHERE open) FROM zero_eps
UNION ALL SELECT 'strict_finished', count(*) FILTER (WHERE NOT open) FROM zero_eps
UNION ALL SELECT 'strict_with_arrival', count(*) FROM zero_eps e
  WHERE EXISTS (SELECT 1 FROM strict_arr a WHERE a.item_id = e.item_id AND a.start_date = e.start_date)"""

# What cleaning changed: repeats dropped, cells zeroed and repaired, calendar rows dropped.
CLEANING_AUDIT = f"""WITH {CLEAN_PANEL_STEPS},
active AS (SELECT * FROM stock_feed WHERE active_flag = 'Да' AND obs_ts > TIMESTAMP '2025-01-01 00:00:00')
SELECT 'repeats' AS step, '*' AS column_name,
  (SELECT count(*) FROM active) - (SELECT count(*) FROM filtered) AS cells
UNION ALL SELECT 'zeroed', 'own_stock', count(*) FILTER (WHERE z.own_stock IS DISTINCT FROM c.own_stock)
  FROM zeroed z JOIN collapsed c USING (item_id, obs_date)
{_each("UNION ALL SELECT 'zeroed', 'stock_{c}', count(*) FILTER (WHERE z.stock_{c} IS DISTINCT FROM c.stock_{c}) FROM zeroed z JOIN collapsed c USING (item_id, obs_date)", chr(10))}
UNION ALL SELECT 'weekend', '*', count(*) FILTER (WHERE isodow(obs_date) > 5) FROM zeroed
UNION ALL SELECT 'holiday', '*', count(*) FILTER (
  WHERE isodow(obs_date) <= 5 AND obs_date IN (SELECT holiday_date FROM holiday_dates)) FROM zeroed
{_each("UNION ALL SELECT 'repaired', 'stock_{c}', count(*) FILTER (WHERE p.stock_{c} IS DISTINCT FROM b.stock_{c}) FROM clean_panel p JOIN bdays b USING (item_id, obs_date)", chr(10))}"""

# The 20 latest clean-panel rows of each item in the current stock-out report.
RECENT_HISTORY = f"""WITH {REPORT_STEPS},
ranked AS (
  SELECT item_id, obs_date, own_stock, stock_c1 + stock_c2 + stock_c3 + stock_c4 AS competitor_total,
    row_number() OVER (PARTITION BY item_id ORDER BY obs_date DESC) AS r
  FROM clean_panel WHERE item_id IN (SELECT item_id FROM cur)
)
SELECT item_id, obs_date, own_stock, competitor_total FROM ranked WHERE r <= 20"""


def _warehouse_float(c: str) -> str:
    v = f"try_cast({c} AS FLOAT)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END AS {c}"


def _warehouse_text(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) = 'nan' THEN NULL ELSE {c} END AS {c}"


# Feed rows in warehouse types.
WAREHOUSE_TYPES = f"""
SELECT date_trunc('second', obs_ts) AS obs_ts, CAST(item_id AS BIGINT) AS item_id,
  {", ".join(_warehouse_text(c) for c in ("active_flag", "item_name", "sku_code", "sku_name"))},
  {", ".join(_warehouse_float(c) for c in ("own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4",
                                           "price_c1", "price_c2", "price_c3", "price_c4"))},
  date_trunc('second', loaded_at) AS loaded_at
FROM stock_feed"""


def _upload_timestamp(c: str) -> str:
    t = f"trim({c})"
    return f"""CASE
    WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d')
    WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')
  END"""


def _upload_number(c: str) -> str:
    t = f"trim({c})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def _upload_key(c: str) -> str:
    return f"CAST(trunc({_upload_number(c)}) AS BIGINT)"


# Upload date and key text read in the analysis, storage and lookup key modes.
NORMALIZE_KEYS = f"""
SELECT obs_date AS raw_obs_date, item_id AS raw_item_id,
  {_upload_timestamp('obs_date')} AS obs_ts,
  {_upload_key('item_id')} AS key_analysis,
  CASE WHEN regexp_full_match(regexp_replace(trim(item_id), '\\.0$', ''), '[0-9]+')
       THEN regexp_replace(trim(item_id), '\\.0$', '') END AS key_storage,
  coalesce(CAST({_upload_key('item_id')} AS VARCHAR), trim(item_id)) AS key_lookup
FROM manual_feed"""

# Typed rows of the text uploads whose date and key can be read.
MANUAL_FEED_PARSE = f"""
SELECT * FROM (
  SELECT {_upload_timestamp('obs_date')} AS obs_ts, {_upload_key('item_id')} AS item_id,
    active_flag, item_name, sku_code, sku_name,
    {", ".join(f"coalesce({_upload_number(c)}, 0) AS {c}"
               for c in ("own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4"))},
    {", ".join(f"{_upload_number(c)} AS {c}" for c in ("price_c1", "price_c2", "price_c3", "price_c4"))},
    source_file
  FROM manual_feed
) WHERE obs_ts IS NOT NULL AND item_id IS NOT NULL"""


def _audit_column(c: str, parsed: str | None) -> str:
    missing = f"{c} IS NULL OR trim({c}) = ''"
    bad = f"count(*) FILTER (WHERE NOT ({missing}) AND {parsed} IS NULL)" if parsed else "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS missing, "
            f"CAST({bad} AS BIGINT) AS bad, "
            f"(count(*) - count(*) FILTER (WHERE {missing})) / count(*) AS filled_share FROM manual_feed")


# Per upload column: rows, missing values and values that cannot be read.
COERCION_AUDIT = "\nUNION ALL ".join(
    [_audit_column("obs_date", _upload_timestamp("obs_date")),
     _audit_column("item_id", _upload_key("item_id"))]
    + [_audit_column(c, None) for c in ("active_flag", "item_name", "sku_code", "sku_name")]
    + [_audit_column(c, _upload_number(c)) for c in ("own_stock", "stock_c1", "stock_c2", "stock_c3",
                                                     "stock_c4", "price_c1", "price_c2", "price_c3",
                                                     "price_c4")])

# Feed rows of the newest load day, unchanged.
LATEST_EXTRACT = """
SELECT obs_ts, item_id, sku_code, own_stock, loaded_at FROM stock_feed
WHERE CAST(loaded_at AS DATE) = (SELECT max(CAST(loaded_at AS DATE)) FROM stock_feed)"""

# Automatic load range with the default run date: the gap before the newest stored date.
LOAD_RANGE = f"""WITH gap AS ({MISSING_DATES})
SELECT first_missing AS start_date, last_missing AS end_date, 'gap' AS reason FROM gap WHERE missing_count > 0"""

# Every feed row as appended to the raw store over the whole span: day added, NaN measures NULL.
INGEST_FEED_APPEND = f"""
SELECT obs_ts, CAST(obs_ts AS DATE) AS obs_date, item_id, active_flag, item_name, sku_code, sku_name,
  {", ".join(f"{_nan_null(c)} AS {c}" for c in ("own_stock", "stock_c1", "stock_c2", "stock_c3",
                                                "stock_c4", "price_c1", "price_c2", "price_c3",
                                                "price_c4"))},
  loaded_at
FROM stock_feed"""

# A fresh warehouse table loaded from the stored panel: every stored row in warehouse types.
WAREHOUSE_APPEND_NEW_DATES = f"""
SELECT CAST(item_id AS BIGINT) AS item_id, obs_date,
  {", ".join(_warehouse_float(c) for c in ("own_stock", "stock_c1", "stock_c2", "stock_c3", "stock_c4",
                                           "price_c1", "price_c2", "price_c3", "price_c4"))},
  CAST(weekday AS BIGINT) AS weekday,
  {", ".join(_warehouse_text(c) for c in ("item_name", "sku_code", "sku_name"))}
FROM panel_store"""

# Per item: strict episodes in the lookback, first and last start, mean days between starts.
STOCKOUT_RECURRENCE = f"""WITH {EPISODE_STEPS},
starts AS (
  SELECT item_id, start_date, lag(start_date) OVER (PARTITION BY item_id ORDER BY start_date) AS prev_start
  FROM zero_eps
)
SELECT item_id, count(*) AS episodes, min(start_date) AS first_start, max(start_date) AS last_start,
  avg(datediff('day', prev_start, start_date)) AS mean_gap_days
FROM starts GROUP BY item_id"""
