"""Reference SQL (DuckDB dialect) for the feature, timeline, variance, risk and what-if jobs."""

from ledgerspark.plans.ledger_sql import ATTACH_DIMENSIONS, CURRENT, PLANS, pct, round2

FEATURES_BASE = f"""{CURRENT},
f0 AS (
  SELECT lineup, period, CAST(actual AS DOUBLE) AS y,
    row_number() OVER w - 1 AS time_index,
    avg(CAST(actual AS DOUBLE)) OVER (PARTITION BY lineup) AS fill,
    lag(CAST(actual AS DOUBLE), 1) OVER w AS l1, lag(CAST(actual AS DOUBLE), 2) OVER w AS l2,
    lag(CAST(actual AS DOUBLE), 3) OVER w AS l3, lag(CAST(actual AS DOUBLE), 6) OVER w AS l6,
    lag(CAST(actual AS DOUBLE), 12) OVER w AS l12,
    avg(CAST(actual AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rm3,
    avg(CAST(actual AS DOUBLE)) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rm6,
    stddev_samp(CAST(actual AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs3,
    stddev_samp(CAST(actual AS DOUBLE)) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rs6,
    count(*) OVER (PARTITION BY lineup) AS n_rows
  FROM observed WINDOW w AS (PARTITION BY lineup ORDER BY period)
),
features AS (
  SELECT lineup, period, y AS actual, time_index,
    CAST(month(period) AS INTEGER) AS month, CAST(year(period) AS INTEGER) AS year,
    CAST(quarter(period) AS INTEGER) AS quarter, CAST(dayofyear(period) AS INTEGER) AS day_of_year,
    coalesce(l1, fill) AS lag_1, coalesce(l2, fill) AS lag_2, coalesce(l3, fill) AS lag_3,
    coalesce(l6, fill) AS lag_6, coalesce(l12, fill) AS lag_12,
    coalesce(rm3, fill) AS rolling_mean_3, coalesce(rm6, fill) AS rolling_mean_6,
    coalesce(rs3, 0) AS rolling_std_3, coalesce(rs6, 0) AS rolling_std_6,
    sin(month(period) * 2 * pi() / 12) AS sin_month, cos(month(period) * 2 * pi() / 12) AS cos_month,
    sin(quarter(period) * 2 * pi() / 4) AS sin_quarter, cos(quarter(period) * 2 * pi() / 4) AS cos_quarter,
    time_index AS trend, time_index * time_index AS trend_squared,
    month(period) * time_index AS month_trend, quarter(period) * time_index AS quarter_trend,
    coalesce(y - l1, 0) AS diff_1, coalesce(y - l2, 0) AS diff_2,
    coalesce(y / nullif(l1, 0) - 1, 0) AS pct_change_1, coalesce(y / nullif(l3, 0) - 1, 0) AS pct_change_3,
    n_rows
  FROM f0
),
eligible AS (
  SELECT lineup, count(*) AS n_rows, min(period) AS first_period, max(period) AS last_period
  FROM observed GROUP BY lineup HAVING count(*) >= 15
),
split AS (
  SELECT *, CASE WHEN time_index >= n_rows - (n_rows + 4) // 5 THEN 'holdout' ELSE 'train' END AS role
  FROM features WHERE n_rows >= 15
)"""

FEATURE_COLUMNS = (
    "time_index, month, year, quarter, day_of_year, lag_1, lag_2, lag_3, lag_6, lag_12, "
    "rolling_mean_3, rolling_mean_6, rolling_std_3, rolling_std_6, sin_month, cos_month, sin_quarter, "
    "cos_quarter, trend, trend_squared, month_trend, quarter_trend, diff_1, diff_2, pct_change_1, pct_change_3"
)

TRAINING_FEATURES_SQL = f"WITH {FEATURES_BASE} SELECT lineup, period, actual, {FEATURE_COLUMNS} FROM features"

ELIGIBLE_SERIES_SQL = f"WITH {FEATURES_BASE} SELECT * FROM eligible"

CHRONOLOGICAL_SPLIT_SQL = f"WITH {FEATURES_BASE} SELECT lineup, period, time_index, role FROM split"

LATEST_ROWS_SQL = f"""WITH {CURRENT}
SELECT lineup, period, actual, recency FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lineup ORDER BY period DESC) AS INTEGER) AS recency FROM observed)
WHERE recency <= 12"""

CALENDAR = f"""{FEATURES_BASE},
calendar AS (
  SELECT e.lineup, CAST(s.step AS INTEGER) AS step,
    CAST(date_trunc('month', e.last_period) + to_months(CAST(s.step AS INTEGER)) AS DATE) AS period,
    e.n_rows - 1 + s.step AS time_index
  FROM eligible e, range(1, 13) s(step)
)"""

FUTURE_CALENDAR_SQL = f"WITH {CALENDAR} SELECT * FROM calendar"

FUTURE_FEATURES_SQL = f"""WITH {CALENDAR},
recent AS (
  SELECT o.lineup, CAST(o.actual AS DOUBLE) AS y,
    row_number() OVER (PARTITION BY o.lineup ORDER BY o.period DESC) AS r
  FROM observed o JOIN eligible e ON o.lineup IS NOT DISTINCT FROM e.lineup
),
hist AS (
  SELECT lineup,
    max(y) FILTER (WHERE r = 1) AS y1, max(y) FILTER (WHERE r = 2) AS y2, max(y) FILTER (WHERE r = 3) AS y3,
    max(y) FILTER (WHERE r = 6) AS y6, max(y) FILTER (WHERE r = 12) AS y12,
    avg(y) FILTER (WHERE r <= 3) AS rm3, avg(y) FILTER (WHERE r <= 12) AS rm6,
    stddev_pop(y) FILTER (WHERE r <= 3) AS rs3, stddev_pop(y) FILTER (WHERE r <= 12) AS rs6
  FROM recent GROUP BY lineup
)
SELECT c.lineup, c.period, c.time_index,
  CAST(month(c.period) AS INTEGER) AS month, CAST(year(c.period) AS INTEGER) AS year,
  CAST(quarter(c.period) AS INTEGER) AS quarter, CAST(dayofyear(c.period) AS INTEGER) AS day_of_year,
  y1 AS lag_1, y2 AS lag_2, y3 AS lag_3, y6 AS lag_6, y12 AS lag_12,
  rm3 AS rolling_mean_3, rm6 AS rolling_mean_6, rs3 AS rolling_std_3, rs6 AS rolling_std_6,
  sin(month(c.period) * 2 * pi() / 12) AS sin_month, cos(month(c.period) * 2 * pi() / 12) AS cos_month,
  sin(quarter(c.period) * 2 * pi() / 4) AS sin_quarter, cos(quarter(c.period) * 2 * pi() / 4) AS cos_quarter,
  c.time_index AS trend, c.time_index * c.time_index AS trend_squared,
  month(c.period) * c.time_index AS month_trend, quarter(c.period) * c.time_index AS quarter_trend,
  y1 - y2 AS diff_1, y2 - y3 AS diff_2,
  coalesce((y1 - y2) / nullif(y2, 0), 0) AS pct_change_1, coalesce((y1 - y3) / nullif(y3, 0), 0) AS pct_change_3
FROM calendar c JOIN hist h ON c.lineup IS NOT DISTINCT FROM h.lineup"""


def _accuracy(source: str, pred: str) -> str:
    return f"""SELECT lineup, count(*) AS holdout_rows,
  100 * avg(abs(actual - {pred}) / greatest(abs(actual), pow(2, -52))) AS mape,
  avg(abs(actual - {pred})) AS mae,
  CASE WHEN var_pop(actual) = 0 THEN CASE WHEN max(abs(actual - {pred})) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((actual - {pred}) * (actual - {pred})) / var_pop(actual) END AS r2
FROM {source} GROUP BY lineup"""


NAIVE_HOLDOUT_ACCURACY_SQL = f"""WITH {FEATURES_BASE}, hold AS (SELECT * FROM split WHERE role = 'holdout')
{_accuracy('hold', 'lag_1')}"""

LATEST = """
runs AS (
  SELECT lineup, run_id FROM (
    SELECT lineup, run_id, row_number() OVER (PARTITION BY lineup ORDER BY run_at DESC, run_id DESC) AS rn
    FROM saved_forecasts) WHERE rn = 1
),
latest AS (
  SELECT DISTINCT s.lineup, s.period, s.forecast, s.run_id
  FROM saved_forecasts s JOIN runs r ON s.lineup = r.lineup AND s.run_id = r.run_id
)"""

ATTACH = f"""{PLANS}, {LATEST},
with_plan AS (
  SELECT l.lineup, l.period, l.forecast, p.plan
  FROM latest l LEFT JOIN plans p ON l.lineup IS NOT DISTINCT FROM p.lineup AND l.period = p.period
)"""

ATTACH_PLAN_SQL = f"WITH {ATTACH} SELECT * FROM with_plan"

TIMELINE = f"""{ATTACH_DIMENSIONS}, {ATTACH},
stacked AS (
  SELECT lineup, period, 'actual' AS row_type, actual, CAST(NULL AS DECIMAL(18,2)) AS plan, CAST(NULL AS DOUBLE) AS forecast
  FROM observed
  UNION ALL
  SELECT lineup, period, 'forecast', CAST(NULL AS DECIMAL(28,2)), plan, forecast FROM with_plan
),
timeline AS (
  SELECT d.profile, d.line_item, d.budget_unit, d.token, d.body, d.site, s.lineup, d.institutions,
         s.period, s.row_type, s.actual, s.plan, s.forecast
  FROM stacked s LEFT JOIN dims d ON s.lineup IS NOT DISTINCT FROM d.lineup
)"""

BUILD_TIMELINE_SQL = f"WITH {TIMELINE} SELECT * FROM timeline"

TIMELINE_COVERAGE_SQL = f"""WITH {TIMELINE}
SELECT lineup, count(*) AS row_count, count(actual) AS with_actual, count(forecast) AS with_forecast,
       count(plan) AS with_plan FROM timeline GROUP BY lineup"""

FORECAST_SUMMARY_SQL = f"""WITH {LATEST}
SELECT lineup, count(forecast) AS forecast_count, {round2('avg(forecast)')} AS mean_forecast,
       {round2('sum(forecast)')} AS sum_forecast FROM latest GROUP BY lineup"""

FORECAST_SPAN_SQL = f"""WITH {LATEST}
SELECT count(*) AS forecast_rows, min(period) AS first_period, max(period) AS last_period
FROM latest WHERE forecast IS NOT NULL"""

FORECAST_BACKTEST_SQL = f"""WITH {CURRENT},
run AS (SELECT DISTINCT lineup, period, forecast FROM saved_forecasts WHERE run_id = 1001 AND forecast IS NOT NULL),
pairs AS (SELECT r.lineup, CAST(o.actual AS DOUBLE) AS y, r.forecast AS f
          FROM run r JOIN observed o ON r.lineup = o.lineup AND r.period = o.period)
SELECT lineup, count(*) AS months, 100 * avg(abs(y - f) / greatest(abs(y), pow(2, -52))) AS mape,
       avg(abs(y - f)) AS mae, avg(f - y) AS bias FROM pairs GROUP BY lineup"""

BASELINE = """
baseline AS (
  SELECT lineup, CAST(month(period) AS INTEGER) AS month, CAST(sum(actual) AS DOUBLE) / count(actual) AS baseline,
         count(actual) AS years
  FROM monthly WHERE actual IS NOT NULL GROUP BY lineup, month(period)
)"""

SEASONAL_BASELINE_SQL = f"WITH {CURRENT}, {BASELINE} SELECT * FROM baseline"

DETAIL = f"""{CURRENT}, {BASELINE}, {ATTACH},
detail AS (
  SELECT w.lineup, w.period, {round2('b.baseline')} AS baseline, w.plan, {round2('w.forecast')} AS forecast,
    {round2('w.forecast - CAST(w.plan AS DOUBLE)')} AS plan_vs_forecast_amt,
    {round2(pct('w.forecast', 'w.plan'))} AS plan_vs_forecast_pct,
    {round2('b.baseline - CAST(w.plan AS DOUBLE)')} AS hist_vs_plan_amt,
    {round2(pct('b.baseline', 'w.plan'))} AS hist_vs_plan_pct,
    {round2('b.baseline - w.forecast')} AS hist_vs_forecast_amt,
    {round2(pct('b.baseline', 'w.forecast'))} AS hist_vs_forecast_pct
  FROM with_plan w JOIN baseline b ON w.lineup IS NOT DISTINCT FROM b.lineup AND month(w.period) = b.month
  WHERE w.period >= DATE '2026-01-01' AND w.period < DATE '2027-01-01'
)"""


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,2))) AS DOUBLE) / nullif(count({c}), 0)"


VARIANCE_DETAIL_SQL = f"WITH {DETAIL} SELECT * FROM detail"

OVERALL = f"""{DETAIL},
overall AS (
  SELECT count(*) AS detail_rows, {_mean('plan_vs_forecast_pct')} AS mean_plan_vs_forecast_pct,
         {_mean('hist_vs_plan_pct')} AS mean_hist_vs_plan_pct, {_mean('hist_vs_forecast_pct')} AS mean_hist_vs_forecast_pct
  FROM detail
)"""

VARIANCE_OVERALL_SQL = f"WITH {OVERALL} SELECT * FROM overall"

VARIANCE_BY_SERIES_SQL = f"""WITH {DETAIL}
SELECT lineup, count(*) AS months, {_mean('plan_vs_forecast_pct')} AS mean_plan_vs_forecast_pct,
       {_mean('hist_vs_plan_pct')} AS mean_hist_vs_plan_pct FROM detail GROUP BY lineup"""

VARIANCE_FLAGS_SQL = f"""WITH {OVERALL}
SELECT 'plan_vs_forecast' AS comparison, mean_plan_vs_forecast_pct AS mean_pct, 10 AS limit_pct,
       coalesce(abs(mean_plan_vs_forecast_pct) > 10, false) AS flagged FROM overall
UNION ALL SELECT 'hist_vs_plan', mean_hist_vs_plan_pct, 15, coalesce(abs(mean_hist_vs_plan_pct) > 15, false) FROM overall
UNION ALL SELECT 'hist_vs_forecast', mean_hist_vs_forecast_pct, 20, coalesce(abs(mean_hist_vs_forecast_pct) > 20, false) FROM overall"""

VARIANCE_REPORT_SQL = VARIANCE_FLAGS_SQL

CLOSED_YEAR_VARIANCE_SQL = f"""WITH {CURRENT}, {PLANS},
run AS (SELECT DISTINCT lineup, period, forecast FROM saved_forecasts WHERE run_id = 1001)
SELECT o.lineup, o.period, o.actual, p.plan, r.forecast,
  {round2('CAST(o.actual - p.plan AS DOUBLE)')} AS actual_vs_plan_amt,
  {round2(pct('o.actual', 'p.plan'))} AS actual_vs_plan_pct,
  {round2('CAST(o.actual AS DOUBLE) - r.forecast')} AS actual_vs_forecast_amt,
  {round2(pct('o.actual', 'r.forecast'))} AS actual_vs_forecast_pct
FROM observed o
JOIN plans p ON o.lineup IS NOT DISTINCT FROM p.lineup AND o.period = p.period
LEFT JOIN run r ON o.lineup IS NOT DISTINCT FROM r.lineup AND o.period = r.period
WHERE o.period >= DATE '2025-01-01' AND o.period < DATE '2026-01-01'"""

RISK = f"""{LATEST},
risk AS (
  SELECT lineup, count(forecast) AS n, avg(forecast) AS mean, stddev_pop(forecast) AS std,
    avg(forecast) * 12 AS total, stddev_pop(forecast) * sqrt(12) AS spread,
    CASE WHEN avg(forecast) = 0 THEN 0.0 ELSE stddev_pop(forecast) / avg(forecast) END AS volatility
  FROM latest WHERE forecast IS NOT NULL GROUP BY lineup
)"""

FORECAST_RISK_SQL = f"""WITH {RISK}
SELECT *, CASE WHEN volatility > 0.30 THEN 'High' WHEN volatility > 0.15 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM risk"""

RISK_LEVEL_COUNTS_SQL = f"""WITH {ATTACH_DIMENSIONS}, {RISK},
levels AS (SELECT lineup, CASE WHEN volatility > 0.30 THEN 'High' WHEN volatility > 0.15 THEN 'Medium' ELSE 'Low' END AS risk_level FROM risk)
SELECT d.site, l.risk_level, count(*) AS series
FROM levels l LEFT JOIN dims d ON l.lineup IS NOT DISTINCT FROM d.lineup GROUP BY d.site, l.risk_level"""

BASES = """
bases AS (
  SELECT lineup, revenue_base, cost_base FROM (
    SELECT *, row_number() OVER (PARTITION BY lineup ORDER BY updated_at DESC) AS rn FROM series_bases) WHERE rn = 1
)"""

SCENARIO = f"""{BASES},
sp AS (SELECT scenario_id, coalesce(growth_pct, 0) AS g, coalesce(cost_change_pct, 0) AS c FROM scenario_params),
kinds AS (
  SELECT b.lineup, sp.scenario_id, k.row_kind,
    CASE WHEN k.row_kind IN ('growth', 'combined') THEN CAST(b.revenue_base AS DOUBLE) * sp.g / 100 ELSE 0.0 END AS revenue_impact,
    CASE WHEN k.row_kind IN ('cost', 'combined') THEN -(CAST(b.cost_base AS DOUBLE) * sp.c) / 100 ELSE 0.0 END AS cost_impact
  FROM bases b, sp, (VALUES ('base'), ('growth'), ('cost'), ('combined')) k(row_kind)
  WHERE k.row_kind = 'base' OR (k.row_kind = 'growth' AND sp.g <> 0) OR (k.row_kind = 'cost' AND sp.c <> 0)
     OR (k.row_kind = 'combined' AND sp.g <> 0 AND sp.c <> 0)
),
impact AS (SELECT *, revenue_impact + cost_impact AS net_impact FROM kinds)"""

SCENARIO_IMPACT_SQL = f"WITH {SCENARIO} SELECT * FROM impact"

SCENARIO_REPORT_SQL = f"""WITH {SCENARIO}
SELECT i.scenario_id, i.row_kind, p.scenario_name,
  CASE WHEN p.market_conditions IS NULL THEN NULL ELSE array_to_string(p.market_conditions, ', ') END AS conditions,
  count(*) AS series, sum(i.revenue_impact) AS total_revenue_impact, sum(i.cost_impact) AS total_cost_impact,
  sum(i.net_impact) AS total_net_impact
FROM impact i JOIN scenario_params p USING (scenario_id)
GROUP BY i.scenario_id, i.row_kind, p.scenario_name, p.market_conditions"""

GROWTH_SENSITIVITY_SQL = f"""WITH {BASES}
SELECT b.lineup, CAST(g.rate AS INTEGER) AS growth_pct, CAST(b.revenue_base AS DOUBLE) * g.rate / 100 AS net_impact
FROM bases b, (VALUES (-20), (-10), (0), (10), (20)) g(rate)"""

STRESS = f"""{BASES},
st AS (
  SELECT b.lineup, b.revenue_base, b.cost_base, s.stress_id,
    CAST(b.revenue_base AS DOUBLE) * s.revenue_shock_pct / 100 * s.revenue_months AS revenue_impact,
    CAST(b.cost_base AS DOUBLE) * s.cost_shock_pct / 100 * s.cost_months AS cost_impact,
    CAST(CASE WHEN contains(s.severity, 'Mild Stress') THEN 1 WHEN contains(s.severity, 'Moderate Stress') THEN 3
         WHEN contains(s.severity, 'Severe Stress') THEN 6 WHEN contains(s.severity, 'Extreme Stress') THEN 12
         ELSE 3 END AS INTEGER) AS recovery_months
  FROM bases b, stress_params s
),
stress AS (
  SELECT lineup, stress_id, revenue_impact, cost_impact, revenue_impact + cost_impact AS net_impact,
    revenue_impact - cost_impact AS profit_impact,
    CASE WHEN revenue_impact + cost_impact IS NULL OR revenue_base IS NULL THEN NULL
         WHEN abs(revenue_impact + cost_impact) > CAST(revenue_base AS DOUBLE) THEN 'High'
         WHEN abs(revenue_impact + cost_impact) > CAST(revenue_base AS DOUBLE) / 2 THEN 'Medium' ELSE 'Low' END AS risk_level,
    recovery_months, revenue_base, cost_base
  FROM st
)"""

STRESS_IMPACT_SQL = f"""WITH {STRESS}
SELECT lineup, stress_id, revenue_impact, cost_impact, net_impact, profit_impact, risk_level, recovery_months FROM stress"""

STRESS_PATH_SQL = f"""WITH {STRESS}
SELECT lineup, stress_id, CAST(m.month AS INTEGER) AS month,
  CAST(revenue_base AS DOUBLE) + revenue_impact / 12 * m.month AS revenue,
  CAST(cost_base AS DOUBLE) + cost_impact / 12 * m.month AS cost
FROM stress, range(1, 13) m(month)"""

STRESS_REPORT_SQL = f"""WITH {STRESS}
SELECT s.stress_id, p.stress_name, count(*) AS series, sum(s.net_impact) AS total_net_impact,
  sum(s.profit_impact) AS total_profit_impact,
  count(*) FILTER (WHERE s.risk_level = 'High') AS high, count(*) FILTER (WHERE s.risk_level = 'Medium') AS medium,
  count(*) FILTER (WHERE s.risk_level = 'Low') AS low, min(s.recovery_months) AS recovery_months,
  CASE WHEN p.stress_factors IS NULL THEN NULL ELSE array_to_string(p.stress_factors, ', ') END AS factors
FROM stress s JOIN stress_params p USING (stress_id)
GROUP BY s.stress_id, p.stress_name, p.stress_factors"""

PLAN_COVERAGE_SQL = f"""WITH {CURRENT}, {PLANS}, {LATEST},
f AS (SELECT DISTINCT lineup, period FROM latest WHERE period >= DATE '2026-01-01' AND period < DATE '2027-01-01'),
p AS (SELECT lineup, period FROM plans WHERE period >= DATE '2026-01-01' AND period < DATE '2027-01-01'),
both_sides AS (
  SELECT coalesce(f.lineup, p.lineup) AS lineup, f.period IS NOT NULL AS has_f, p.period IS NOT NULL AS has_p
  FROM f FULL OUTER JOIN p ON f.lineup IS NOT DISTINCT FROM p.lineup AND f.period = p.period
),
per_lineup AS (
  SELECT lineup,
    count(*) FILTER (WHERE has_f) AS forecast_months,
    count(*) FILTER (WHERE has_p) AS planned_months,
    count(*) FILTER (WHERE has_f AND NOT has_p) AS forecast_without_plan,
    count(*) FILTER (WHERE has_p AND NOT has_f) AS plan_without_forecast
  FROM both_sides GROUP BY lineup
),
seen AS (SELECT DISTINCT lineup FROM observed)
SELECT l.lineup, l.forecast_months, l.planned_months, l.forecast_without_plan, l.plan_without_forecast,
  s.lineup IS NOT NULL OR (l.lineup IS NULL AND EXISTS (SELECT 1 FROM seen WHERE lineup IS NULL)) AS has_actuals
FROM per_lineup l LEFT JOIN seen s ON l.lineup = s.lineup"""

FORECAST_RUN_COMPARISON_SQL = """WITH
a AS (SELECT DISTINCT lineup, period, forecast FROM saved_forecasts WHERE run_id = 1001),
b AS (SELECT DISTINCT lineup, period, forecast FROM saved_forecasts WHERE run_id = 1002)
SELECT coalesce(a.lineup, b.lineup) AS lineup, coalesce(a.period, b.period) AS period,
  a.forecast AS earlier_forecast, b.forecast AS later_forecast, b.forecast - a.forecast AS change
FROM a FULL OUTER JOIN b ON a.lineup IS NOT DISTINCT FROM b.lineup AND a.period = b.period"""
