"""Reference SQL (DuckDB dialect) for the outlook jobs."""

from ledgerspark.plans.ledger_sql import ATTACH_DIMENSIONS, CURRENT, PARSED_ACTUALS, PLANS

SPEND_ANOMALIES_SQL = f"""WITH {CURRENT},
before AS (
  SELECT lineup, period, actual, count(*) OVER w AS n,
    quantile_cont(CAST(actual AS DOUBLE), 0.25) OVER w AS q1, quantile_cont(CAST(actual AS DOUBLE), 0.75) OVER w AS q3
  FROM observed
  WINDOW w AS (PARTITION BY lineup ORDER BY period ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM before WHERE n = 12)
SELECT lineup, period, actual, lower, upper, CASE WHEN actual < lower THEN 'low' ELSE 'high' END AS direction
FROM fences
WHERE CAST(actual AS DOUBLE) - upper > 1e-6 OR lower - CAST(actual AS DOUBLE) > 1e-6"""

YEAR_END_OUTLOOK_SQL = f"""WITH {ATTACH_DIMENSIONS}, {PLANS},
run AS (SELECT DISTINCT lineup, period, forecast FROM saved_forecasts
        WHERE run_id = 1001 AND period BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'),
year_plans AS (SELECT lineup, period, plan FROM plans WHERE year(period) = 2025),
open_plans AS (
  SELECT p.lineup, count(*) AS uncovered FROM year_plans p
  WHERE month(p.period) > 6 AND NOT EXISTS (
    SELECT 1 FROM run r WHERE r.lineup = p.lineup AND r.period = p.period AND r.forecast IS NOT NULL)
  GROUP BY p.lineup
),
parts AS (
  SELECT lineup, sum(actual) AS a, NULL AS f, NULL AS p, 0 AS u FROM monthly
  WHERE period BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY lineup
  UNION ALL SELECT lineup, NULL, sum(forecast), NULL, 0 FROM run GROUP BY lineup
  UNION ALL SELECT lineup, NULL, NULL, sum(plan), 0 FROM year_plans GROUP BY lineup
  UNION ALL SELECT lineup, NULL, NULL, NULL, uncovered FROM open_plans
),
placed AS (SELECT d.profile, d.site, parts.* FROM parts LEFT JOIN dims d ON parts.lineup IS NOT DISTINCT FROM d.lineup),
members AS (
  SELECT 'profile' AS level, profile AS member, a, f, p, u FROM placed
  UNION ALL SELECT 'site', site, a, f, p, u FROM placed
  UNION ALL SELECT 'lineup', lineup, a, f, p, u FROM placed
),
totals AS (
  SELECT level, member, CAST(sum(a) AS DECIMAL(28,2)) AS actual_to_date, sum(f) AS forecast_rest,
    CASE WHEN sum(a) IS NOT NULL OR sum(f) IS NOT NULL
      THEN coalesce(CAST(sum(a) AS DOUBLE), 0) + coalesce(sum(f), 0) END AS outlook,
    CAST(sum(p) AS DECIMAL(28,2)) AS plan, CAST(sum(u) AS BIGINT) AS uncovered
  FROM members GROUP BY level, member
)
SELECT level, member, actual_to_date, forecast_rest, outlook, plan, outlook - CAST(plan AS DOUBLE) AS gap,
  outlook > CAST(plan AS DOUBLE) AS over_budget, uncovered
FROM totals"""

ACTUALS_KNOWN_AT_RUN_SQL = f"""WITH {PARSED_ACTUALS},
runs AS (SELECT run_id, max(run_at) AS run_at FROM saved_forecasts GROUP BY run_id
         UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
known AS (SELECT r.run_id, c.* FROM clean c JOIN runs r ON c.loaded_at <= r.run_at),
files AS (
  SELECT run_id, profile, line_item, budget_unit, token, body, site, lineup, institutions, period, file_name,
         max(loaded_at) AS loaded_at, sum(actual) AS actual
  FROM known GROUP BY ALL
),
winners AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, profile, line_item, budget_unit, token, body, site, lineup, institutions, period
    ORDER BY loaded_at DESC, file_name DESC) AS place
  FROM files
),
series AS (SELECT run_id, lineup, period, CAST(sum(actual) AS DECIMAL(28,2)) AS actual FROM winners WHERE place = 1
           GROUP BY run_id, lineup, period)
SELECT a.run_id, a.lineup, a.period, a.actual AS actual_then, b.actual AS actual_now, b.actual - a.actual AS change
FROM series a JOIN series b
  ON a.run_id IS NOT NULL AND b.run_id IS NULL AND a.lineup IS NOT DISTINCT FROM b.lineup AND a.period = b.period"""
