"""Reference SQL (DuckDB dialect) for the jobs that explain spend."""

from ledgerspark.plans.ledger_sql import ATTACH_DIMENSIONS, CURRENT, PLANS, round2

BUDGET_GAP_EXPLAINED_SQL = f"""WITH {ATTACH_DIMENSIONS}, {PLANS},
keys AS (SELECT lineup, period FROM observed UNION SELECT lineup, period FROM plans),
months AS (
  SELECT k.lineup, o.actual AS a, p.plan AS p,
    CASE WHEN EXISTS (SELECT 1 FROM dims d WHERE d.lineup IS NOT DISTINCT FROM k.lineup)
      THEN (SELECT d.site FROM dims d WHERE d.lineup IS NOT DISTINCT FROM k.lineup) ELSE p.site END AS site
  FROM keys k
  LEFT JOIN observed o ON o.lineup IS NOT DISTINCT FROM k.lineup AND o.period = k.period
  LEFT JOIN plans p ON p.lineup IS NOT DISTINCT FROM k.lineup AND p.period = k.period
  WHERE year(k.period) = 2025
),
lineups AS (SELECT site, lineup, coalesce(sum(a), 0) - coalesce(sum(p), 0) AS gap FROM months GROUP BY site, lineup),
main AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY abs(gap) DESC, lineup ASC NULLS LAST) AS place FROM lineups
),
sites AS (
  SELECT site, coalesce(sum(p), 0) AS planned, coalesce(sum(a), 0) AS spent,
    coalesce(sum(a) FILTER (p IS NULL), 0) AS unplanned, coalesce(-sum(p) FILTER (a IS NULL), 0) AS unused,
    coalesce(sum(a - p) FILTER (a > p), 0) AS overspent, coalesce(sum(a - p) FILTER (a < p), 0) AS saved
  FROM months GROUP BY site
)
SELECT s.site, planned, spent, spent - planned AS gap, unplanned, unused, overspent, saved,
  m.lineup AS main_lineup, m.gap AS main_gap
FROM sites s JOIN main m ON s.site IS NOT DISTINCT FROM m.site AND m.place = 1"""

SPEND_CHANGE_EXPLAINED_SQL = f"""WITH {ATTACH_DIMENSIONS},
spelled AS (SELECT * REPLACE (upper(trim(token)) AS token) FROM clean),
loads AS (
  SELECT profile, line_item, budget_unit, token, body, site, lineup, institutions, period, file_name,
         max(loaded_at) AS loaded_at, sum(actual) AS actual
  FROM spelled GROUP BY ALL
),
latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY profile, line_item, budget_unit, token, body, site, lineup, institutions, period
    ORDER BY loaded_at DESC, file_name DESC) AS place
  FROM loads
),
spend AS (
  SELECT lineup, token AS currency, period, CAST(sum(actual) AS DOUBLE) AS actual FROM latest
  WHERE place = 1 AND year(period) IN (2024, 2025) GROUP BY lineup, token, period HAVING sum(actual) IS NOT NULL
),
closing AS (
  SELECT currency, period, CASE WHEN currency = 'GBP' THEN 1.0 ELSE (
    SELECT r.gbp_per_unit FROM exchange_rates r
    WHERE r.currency = m.currency AND r.rate_date <= last_day(m.period) AND r.gbp_per_unit IS NOT NULL
    ORDER BY r.rate_date DESC, r.published_at DESC LIMIT 1) END AS rate
  FROM (SELECT DISTINCT currency, make_date(y, month(period), 1) AS period FROM spend, (VALUES (2024), (2025)) years(y)) m
),
rated AS (
  SELECT s.lineup, year(s.period) AS y, s.actual, x.rate AS ra, z.rate AS rb
  FROM spend s
  LEFT JOIN closing x ON x.currency = s.currency AND x.period = make_date(2024, month(s.period), 1)
  LEFT JOIN closing z ON z.currency = s.currency AND z.period = make_date(2025, month(s.period), 1)
),
lineups AS (
  SELECT lineup, count(*) FILTER (y = 2024 AND ra + rb IS NOT NULL) AS n_before,
    count(*) FILTER (y = 2025 AND ra + rb IS NOT NULL) AS n_after FROM rated GROUP BY lineup
),
parts AS (
  SELECT d.site, r.*, n_before = 0 AS is_new, n_after = 0 AS is_ended, ra + rb IS NOT NULL AS kept
  FROM rated r JOIN lineups l ON l.lineup IS NOT DISTINCT FROM r.lineup
  LEFT JOIN dims d ON d.lineup IS NOT DISTINCT FROM r.lineup
),
sums AS (
  SELECT site,
    coalesce(sum(actual * ra) FILTER (kept AND y = 2024), 0) AS spend_before,
    coalesce(sum(actual * rb) FILTER (kept AND is_new), 0) AS new_lineups,
    coalesce(sum(-actual * ra) FILTER (kept AND is_ended), 0) AS ended_lineups,
    coalesce(sum(actual * (rb - ra)) FILTER (kept AND y = 2025 AND NOT is_new AND NOT is_ended), 0) AS exchange_effect,
    coalesce(sum(CASE WHEN y = 2025 THEN actual ELSE -actual END * ra) FILTER (kept AND NOT is_new AND NOT is_ended), 0) AS real_change,
    coalesce(sum(actual * rb) FILTER (kept AND y = 2025), 0) AS spend_after,
    count(*) FILTER (NOT kept) AS left_out
  FROM parts GROUP BY site
)
SELECT site, {", ".join(f"{round2(c)} AS {c}" for c in ("spend_before", "new_lineups", "ended_lineups", "exchange_effect", "real_change", "spend_after"))}, left_out
FROM sums"""

SEASONAL_PATTERNS_SQL = f"""WITH {CURRENT},
used AS (
  SELECT o.lineup, o.period, month(o.period) AS month,
    {round2("CAST(o.actual AS DOUBLE) - CAST(sum(CASE WHEN abs(datediff('month', o.period, n.period)) = 6 THEN n.actual ELSE 2 * n.actual END) AS DOUBLE) / 24", 6)} AS d
  FROM observed o JOIN observed n
    ON o.lineup IS NOT DISTINCT FROM n.lineup AND abs(datediff('month', o.period, n.period)) <= 6
  GROUP BY o.lineup, o.period, o.actual HAVING count(*) = 13
),
means AS (SELECT lineup, month, avg(d) AS mean, count(*) AS n FROM used GROUP BY lineup, month),
whole AS (SELECT lineup, avg(mean) AS level FROM means GROUP BY lineup HAVING count(*) = 12 AND min(n) >= 2),
effects AS (
  SELECT m.lineup, m.month, m.mean - w.level AS effect, {round2("m.mean - w.level")} AS shown
  FROM means m JOIN whole w ON m.lineup IS NOT DISTINCT FROM w.lineup
),
series AS (
  SELECT u.lineup, count(*) AS months, min(d) < max(d) AS moves, 1 - var_pop(d - effect) / nullif(var_pop(d), 0) AS strength
  FROM used u JOIN effects e ON u.lineup IS NOT DISTINCT FROM e.lineup AND u.month = e.month GROUP BY u.lineup
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY lineup ORDER BY shown DESC, month) AS top,
    row_number() OVER (PARTITION BY lineup ORDER BY shown, month) AS bottom FROM effects
)
SELECT s.lineup, months, CASE WHEN moves THEN {round2("strength", 4)} END AS strength,
  CASE WHEN moves THEN p.month END AS peak_month, CASE WHEN moves THEN p.shown END AS peak_effect,
  CASE WHEN moves THEN q.month END AS low_month, CASE WHEN moves THEN q.shown END AS low_effect
FROM series s
JOIN places p ON s.lineup IS NOT DISTINCT FROM p.lineup AND p.top = 1
JOIN places q ON s.lineup IS NOT DISTINCT FROM q.lineup AND q.bottom = 1"""

SITE_CORRELATIONS_SQL = f"""WITH {CURRENT},
totals AS (SELECT site, period, sum(actual) AS total FROM current_ledger WHERE site IS NOT NULL GROUP BY site, period),
changes AS (
  SELECT t.site, t.period, CAST(t.total - b.total AS DOUBLE) AS c
  FROM totals t JOIN totals b ON t.site = b.site AND b.period = t.period - INTERVAL 1 MONTH
  WHERE t.total IS NOT NULL AND b.total IS NOT NULL
)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS months,
  CASE WHEN min(a.c) < max(a.c) AND min(b.c) < max(b.c) THEN {round2("corr(a.c, b.c)", 4)} END AS correlation
FROM changes a JOIN changes b ON a.period = b.period AND a.site < b.site
GROUP BY a.site, b.site HAVING count(*) >= 12"""
