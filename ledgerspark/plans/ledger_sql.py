"""Reference SQL (DuckDB dialect) for the ledger jobs, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names. The shared common table expressions restate the
validation and merge rules independently of the Spark code.
"""

# Validation of raw actuals lines: distinct lines, parsed period and amount, status.
PARSED_ACTUALS = r"""
lines AS (SELECT DISTINCT * FROM ledger_actuals),
parsed_text AS (
  SELECT *, trim(date_text) AS dt, replace(trim(actual_text), ',', '') AS amt,
    CASE
      WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( 00:00:00)?')
        OR regexp_full_match(trim(date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( 00:00:00)?') THEN 'dmy'
      WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( 00:00:00)?') THEN 'ymd'
    END AS shape
  FROM lines
),
parsed_parts AS (
  SELECT *, string_split(replace(split_part(dt, ' ', 1), '/', '-'), '-') AS parts FROM parsed_text
),
parsed AS (
  SELECT *,
    date_trunc('month', CASE shape
      WHEN 'dmy' THEN try_cast(parts[3] || '-' || lpad(parts[2], 2, '0') || '-' || lpad(parts[1], 2, '0') AS DATE)
      WHEN 'ymd' THEN try_cast(parts[1] || '-' || lpad(parts[2], 2, '0') || '-' || lpad(parts[3], 2, '0') AS DATE)
    END)::DATE AS period,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(amt AS DECIMAL(18,2)) END AS actual,
    (actual_text IS NULL OR regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?')) AS amount_ok,
    (profile IS NULL AND line_item IS NULL AND budget_unit IS NULL AND token IS NULL AND body IS NULL
      AND site IS NULL AND lineup IS NULL AND institutions IS NULL AND date_text IS NULL AND actual_text IS NULL) AS blank
  FROM parsed_parts
),
status AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN period IS NULL THEN 'bad_date'
                 WHEN NOT amount_ok THEN 'bad_amount' ELSE 'ok' END AS status
  FROM parsed
),
clean AS (
  SELECT file_name, line_no, loaded_at, profile, line_item, budget_unit, token, body, site, lineup,
         institutions, period, actual
  FROM status WHERE status = 'ok'
)"""

# The current ledger: per posting key, the lines of the latest-loaded file.
CURRENT = PARSED_ACTUALS + r""",
per_file AS (
  SELECT profile, line_item, budget_unit, token, body, site, lineup, institutions, period, file_name,
         max(loaded_at) AS loaded_at, CAST(sum(actual) AS DECIMAL(28,2)) AS actual, count(*) AS line_count
  FROM clean
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY profile, line_item, budget_unit, token, body, site, lineup, institutions, period
      ORDER BY loaded_at DESC, file_name DESC) AS rn
  FROM per_file
),
current_ledger AS (
  SELECT profile, line_item, budget_unit, token, body, site, lineup, institutions, period,
         actual, line_count, file_name, loaded_at
  FROM ranked WHERE rn = 1
),
monthly AS (
  SELECT lineup, period, CAST(sum(actual) AS DECIMAL(28,2)) AS actual, count(*) AS postings
  FROM current_ledger GROUP BY lineup, period
),
observed AS (SELECT lineup, period, actual FROM monthly WHERE actual IS NOT NULL)"""

# Validation of plan lines and the current plan per (lineup, period).
PLANS = r"""
plan_lines AS (SELECT DISTINCT * FROM ledger_plans),
plan_text_parts AS (
  SELECT *, trim(date_text) AS dt, replace(trim(plan_text), ',', '') AS amt,
    CASE
      WHEN regexp_full_match(trim(date_text), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( 00:00:00)?')
        OR regexp_full_match(trim(date_text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( 00:00:00)?') THEN 'dmy'
      WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( 00:00:00)?') THEN 'ymd'
    END AS shape,
    string_split(replace(split_part(trim(date_text), ' ', 1), '/', '-'), '-') AS parts
  FROM plan_lines
),
plan_parsed AS (
  SELECT *,
    date_trunc('month', CASE shape
      WHEN 'dmy' THEN try_cast(parts[3] || '-' || lpad(parts[2], 2, '0') || '-' || lpad(parts[1], 2, '0') AS DATE)
      WHEN 'ymd' THEN try_cast(parts[1] || '-' || lpad(parts[2], 2, '0') || '-' || lpad(parts[3], 2, '0') AS DATE)
    END)::DATE AS period,
    CASE WHEN regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(amt AS DECIMAL(18,2)) END AS plan,
    (plan_text IS NULL OR regexp_full_match(amt, '-?[0-9]+(\.[0-9]{1,2})?')) AS amount_ok,
    (profile IS NULL AND line_item IS NULL AND budget_unit IS NULL AND token IS NULL AND body IS NULL
      AND site IS NULL AND lineup IS NULL AND institutions IS NULL AND date_text IS NULL AND plan_text IS NULL) AS blank
  FROM plan_text_parts
),
plan_ok AS (
  SELECT * FROM plan_parsed WHERE NOT blank AND period IS NOT NULL AND amount_ok AND plan IS NOT NULL
),
plan_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lineup, period ORDER BY loaded_at DESC, line_no, file_name) AS rn
  FROM plan_ok
),
plans AS (
  SELECT lineup, period, plan, profile, line_item, budget_unit, token, body, site, institutions, file_name, loaded_at
  FROM plan_ranked WHERE rn = 1
)"""



def round2(x: str, digits: int = 2) -> str:
    """Halves-up rounding in SQL: floor(x * 10^d + 0.5) / 10^d."""
    scale = 10**digits
    return (
        f"(CASE WHEN abs(CAST({x} AS DOUBLE) * {scale}) < 4503599627370496 "
        f"THEN floor(CAST({x} AS DOUBLE) * {scale} + 0.5) / {scale} ELSE CAST({x} AS DOUBLE) END)"
    )


def pct(a: str, b: str) -> str:
    """(a - b) / b * 100, 0 when b = 0, NULL when either is NULL."""
    return (
        f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN 0.0 "
        f"ELSE (CAST({a} AS DOUBLE) - CAST({b} AS DOUBLE)) / CAST({b} AS DOUBLE) * 100 END)"
    )


INGEST_ACTUALS_SQL = f"WITH {PARSED_ACTUALS} SELECT * FROM clean"

QUARANTINED_ACTUALS_SQL = f"""WITH {PARSED_ACTUALS}
SELECT file_name, line_no, loaded_at, profile, line_item, budget_unit, token, body, site, lineup,
       institutions, date_text, actual_text, status AS reason
FROM status WHERE status IN ('bad_date', 'bad_amount')"""

LOAD_QUALITY_BY_FILE_SQL = f"""WITH {PARSED_ACTUALS},
copies AS (SELECT file_name, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
                  max(loaded_at) AS loaded_at FROM ledger_actuals GROUP BY file_name)
SELECT c.file_name, c.loaded_at, c.lines, c.repeated_lines,
  count(*) FILTER (WHERE s.status = 'blank') AS blank_lines,
  count(*) FILTER (WHERE s.status = 'bad_date') AS bad_date_lines,
  count(*) FILTER (WHERE s.status = 'bad_amount') AS bad_amount_lines,
  count(*) FILTER (WHERE s.status = 'ok' AND s.actual_text IS NULL) AS null_amount_lines
FROM copies c JOIN status s USING (file_name)
GROUP BY c.file_name, c.loaded_at, c.lines, c.repeated_lines"""

MERGE_RESTATED_ACTUALS_SQL = f"WITH {CURRENT} SELECT * FROM current_ledger"

MONTHLY_SERIES_SQL = f"WITH {CURRENT} SELECT * FROM monthly"

INGEST_PLANS_SQL = f"WITH {PLANS} SELECT * FROM plans"

CURRENT_BASES_SQL = """
SELECT lineup, revenue_base, cost_base, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lineup ORDER BY updated_at DESC) AS rn FROM series_bases)
WHERE rn = 1"""

LATEST_FORECASTS_SQL = """
WITH runs AS (
  SELECT lineup, run_id FROM (
    SELECT lineup, run_id, row_number() OVER (PARTITION BY lineup ORDER BY run_at DESC, run_id DESC) AS rn
    FROM saved_forecasts) WHERE rn = 1
)
SELECT DISTINCT s.lineup, s.period, s.forecast, s.run_id
FROM saved_forecasts s JOIN runs r ON s.lineup = r.lineup AND s.run_id = r.run_id"""

DATASET_SUMMARY_SQL = f"""WITH {CURRENT}
SELECT count(*) AS row_count, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT lineup) AS lineup_count, count(DISTINCT site) AS site_count,
       count(DISTINCT profile) AS profile_count
FROM current_ledger"""

LEDGER_KPIS_SQL = f"""WITH {CURRENT}
SELECT CAST(sum(actual) AS DECIMAL(28,2)) AS total_spend,
       CAST(sum(actual) AS DOUBLE) / nullif(count(actual), 0) AS avg_per_row,
       CAST(min(actual) AS DECIMAL(18,2)) AS min_actual, CAST(max(actual) AS DECIMAL(18,2)) AS max_actual,
       count(*) AS record_count, count(DISTINCT lineup) AS lineup_count, count(DISTINCT site) AS site_count
FROM current_ledger"""

DISTINCT_MEMBERS_SQL = f"""WITH {CURRENT}
SELECT DISTINCT 'lineup' AS level, lineup AS member FROM current_ledger WHERE lineup IS NOT NULL
UNION ALL SELECT DISTINCT 'site', site FROM current_ledger WHERE site IS NOT NULL
UNION ALL SELECT DISTINCT 'profile', profile FROM current_ledger WHERE profile IS NOT NULL"""

LEVEL_TOTALS_SQL = f"""WITH {CURRENT}
SELECT profile, CAST(sum(actual) AS DECIMAL(28,2)) AS total FROM current_ledger GROUP BY profile"""

SPEND_SHARE_SQL = f"""WITH {CURRENT},
totals AS (SELECT site, CAST(sum(actual) AS DECIMAL(28,2)) AS total FROM current_ledger GROUP BY site),
grand AS (SELECT CAST(sum(actual) AS DOUBLE) AS g FROM current_ledger)
SELECT site, total,
  CASE WHEN g = 0 OR total IS NULL THEN NULL ELSE {round2('100.0 * CAST(total AS DOUBLE) / g')} END AS share_pct
FROM totals, grand"""

MONTH_EXTREMES_SQL = f"""WITH {CURRENT},
m AS (SELECT period, CAST(sum(actual) AS DECIMAL(28,2)) AS total FROM current_ledger GROUP BY period
      HAVING sum(actual) IS NOT NULL),
hi AS (SELECT period, total FROM m ORDER BY total DESC, period LIMIT 1),
lo AS (SELECT period, total FROM m ORDER BY total ASC, period LIMIT 1)
SELECT hi.period AS max_period, hi.total AS max_total, lo.period AS min_period, lo.total AS min_total
FROM hi, lo"""

LEVEL_MONTHLY_TOTALS_SQL = f"""WITH {CURRENT}
SELECT 'profile' AS level, profile AS member, period, CAST(sum(actual) AS DECIMAL(28,2)) AS total
FROM current_ledger GROUP BY profile, period
UNION ALL
SELECT 'site', site, period, CAST(sum(actual) AS DECIMAL(28,2)) FROM current_ledger GROUP BY site, period"""


def _level_values(level: str) -> str:
    return (
        f"SELECT {level} AS member, lineup, period, sum(actual) AS value FROM current_ledger "
        f"GROUP BY {level}, lineup, period HAVING sum(actual) IS NOT NULL"
    )


def _stats(source: str, keys: str) -> str:
    return f"""SELECT {keys}, count(*) AS n, CAST(sum(value) AS DECIMAL(28,2)) AS total,
  {round2('CAST(sum(value) AS DOUBLE) / count(*)')} AS mean,
  {round2('stddev_samp(CAST(value AS DOUBLE))')} AS std,
  {round2('min(value)')} AS min, {round2('max(value)')} AS max
FROM {source} GROUP BY {keys}"""


HIERARCHY_STATS_SQL = f"""WITH {CURRENT}, v AS ({_level_values('site')})
{_stats('v', 'member').replace('SELECT member,', 'SELECT member AS site,', 1)}"""

HIERARCHY_REPORT_SQL = f"""WITH {CURRENT}, v AS (
  SELECT 'profile' AS level, * FROM ({_level_values('profile')})
  UNION ALL SELECT 'site', * FROM ({_level_values('site')})
  UNION ALL SELECT 'lineup', * FROM ({_level_values('lineup')}))
{_stats('v', 'level, member')}"""

SPEND_DISTRIBUTION_SQL = f"""WITH {CURRENT}, v AS (SELECT member AS site, CAST(value AS DOUBLE) AS v FROM ({_level_values('site')})),
q AS (SELECT site, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY site)
SELECT q.site, q.n, q.q1, q.median, q.q3,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.site IS NOT DISTINCT FROM v.site
GROUP BY q.site, q.n, q.q1, q.median, q.q3"""

GROWTH = f"""{CURRENT},
site_months AS (SELECT site, period, CAST(sum(actual) AS DECIMAL(28,2)) AS total FROM current_ledger GROUP BY site, period),
growth AS (
  SELECT site, period, total,
    CAST(total - lag(total) OVER w AS DOUBLE) / nullif(CAST(lag(total) OVER w AS DOUBLE), 0) * 100 AS growth_pct
  FROM site_months WINDOW w AS (PARTITION BY site ORDER BY period))"""

GROWTH_RATE_SQL = f"WITH {GROWTH} SELECT * FROM growth"

TREND_TAIL_SQL = f"""WITH {GROWTH}
SELECT CAST(row_number() OVER (ORDER BY site DESC NULLS LAST, period DESC) AS INTEGER) AS rank, site, period, total, growth_pct
FROM growth ORDER BY site DESC NULLS LAST, period DESC LIMIT 10"""

LEDGER_PREVIEW_SQL = f"""WITH {CURRENT}
SELECT CAST(row_number() OVER (ORDER BY lineup NULLS FIRST, period, profile NULLS FIRST, site NULLS FIRST,
    line_item NULLS FIRST, budget_unit NULLS FIRST, body NULLS FIRST, institutions NULLS FIRST, token NULLS FIRST) AS INTEGER) AS rank,
  profile, line_item, budget_unit, token, body, site, lineup, institutions, period, actual, line_count
FROM current_ledger
ORDER BY rank LIMIT 10"""

ATTACH_DIMENSIONS = f"""{CURRENT},
dims_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lineup ORDER BY period DESC, loaded_at DESC,
      profile ASC NULLS LAST, site ASC NULLS LAST, line_item ASC NULLS LAST, budget_unit ASC NULLS LAST,
      body ASC NULLS LAST, institutions ASC NULLS LAST, token ASC NULLS LAST) AS drn
  FROM current_ledger),
dims AS (SELECT profile, line_item, budget_unit, token, body, site, lineup, institutions FROM dims_ranked WHERE drn = 1)"""

ATTACH_DIMENSIONS_SQL = f"WITH {ATTACH_DIMENSIONS} SELECT * FROM dims"

COLUMN_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n FROM ledger_actuals),
c AS (
  UNPIVOT (SELECT count(file_name) AS file_name, count(line_no) AS line_no, count(loaded_at) AS loaded_at,
      count(profile) AS profile, count(line_item) AS line_item, count(budget_unit) AS budget_unit,
      count(token) AS token, count(body) AS body, count(site) AS site, count(lineup) AS lineup,
      count(institutions) AS institutions, count(date_text) AS date_text, count(actual_text) AS actual_text
    FROM ledger_actuals) ON COLUMNS(*) INTO NAME column_name VALUE filled)
SELECT column_name,
  CASE column_name WHEN 'line_no' THEN 'bigint' WHEN 'loaded_at' THEN 'timestamp' ELSE 'string' END AS data_type,
  n AS total_rows, n - filled AS null_count,
  CASE WHEN n = 0 THEN NULL ELSE floor(100.0 * (1.0 - CAST(n - filled AS DOUBLE) / n) * 100 + 0.5) / 100 END AS completeness_pct,
  13 AS column_count, 3 AS type_count
FROM c, t"""

KPI_EXPORT_SQL = f"""WITH {CURRENT},
k AS (SELECT count(*) AS record_count, sum(actual) AS total_spend,
             CAST(sum(actual) AS DOUBLE) / nullif(count(actual), 0) AS avg_per_row,
             count(DISTINCT lineup) AS lineup_count, count(DISTINCT site) AS site_count FROM current_ledger)
SELECT 'Total Records' AS metric, CAST(record_count AS VARCHAR) AS value FROM k
UNION ALL SELECT 'Total Spending', '$' || format('{{:,}}', CAST(round(total_spend, 0) AS HUGEINT)) FROM k
UNION ALL SELECT 'Average Monthly', '$' || format('{{:,}}', CAST(round(avg_per_row, 0) AS HUGEINT)) FROM k
UNION ALL SELECT 'Number of Lineups', CAST(lineup_count AS VARCHAR) FROM k
UNION ALL SELECT 'Number of Sites', CAST(site_count AS VARCHAR) FROM k"""

APPROX_MEMBER_COUNTS_EXACT_SQL = f"""WITH {CURRENT}
SELECT profile, count(DISTINCT lineup) AS lineups_approx, count(DISTINCT site) AS sites_approx
FROM current_ledger GROUP BY profile"""

SERIES_GAPS_SQL = f"""WITH {CURRENT},
stepped AS (
  SELECT lineup, period,
    (year(period) * 12 + month(period))
      - lag(year(period) * 12 + month(period)) OVER (PARTITION BY lineup ORDER BY period) - 1 AS gap
  FROM observed
)
SELECT lineup, min(period) AS first_period, max(period) AS last_period,
  CAST((year(max(period)) * 12 + month(max(period))) - (year(min(period)) * 12 + month(min(period))) + 1 AS BIGINT)
    AS span_months,
  count(*) AS observed_months,
  CAST((year(max(period)) * 12 + month(max(period))) - (year(min(period)) * 12 + month(min(period))) + 1 AS BIGINT)
    - count(*) AS missing_months,
  CAST(coalesce(max(gap), 0) AS BIGINT) AS largest_gap
FROM stepped GROUP BY lineup"""

LINEUP_SITE_MOVES_SQL = f"""WITH {CURRENT},
per_site AS (
  SELECT lineup, site, min(period) AS first_period, max(period) AS last_period, count(*) AS postings
  FROM current_ledger GROUP BY lineup, site
),
counted AS (SELECT *, count(*) OVER (PARTITION BY lineup) AS sites FROM per_site)
SELECT lineup, site, first_period, last_period, postings, sites FROM counted WHERE sites > 1"""

CURRENCY_VARIANTS_SQL = f"""WITH {CURRENT},
per_token AS (
  SELECT lineup, token, CAST(sum(actual) AS DECIMAL(28,2)) AS spend, count(*) AS postings
  FROM current_ledger GROUP BY lineup, token
)
SELECT lineup, token, spend, postings, count(*) OVER (PARTITION BY lineup) AS spellings FROM per_token"""
