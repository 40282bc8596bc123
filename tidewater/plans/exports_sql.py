"""Plain SQL statements of the export jobs, written for DuckDB over the raw tables
(registered as views under their own names). Tests compare the Spark jobs with them."""

# Strip every kind of white space (RE2 syntax).
_S = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def strip_sql(c: str) -> str:
    return _S.format(c=c)


# Monthly export facts from the long history feed, cut-off 2018-01-01.
EXPORT_HISTORY_LOAD_SQL = f"""
WITH lines AS (
  SELECT
    upper(nullif({strip_sql('country_code')}, '')) AS country_code,
    CASE WHEN length({strip_sql('hs_11_digit')}) >= 11 THEN {strip_sql('hs_11_digit')}
         ELSE lpad({strip_sql('hs_11_digit')}, 11, '0') END AS hs_11_code,
    CAST(try_strptime(substr({strip_sql('date')}, 1, 10), '%Y-%m-%d') AS DATE) AS export_date,
    CASE lower({strip_sql('type')}) WHEN 'quantity' THEN 'quantity' WHEN 'value_usd' THEN 'value_usd'
         WHEN 'value_baht' THEN 'value_thb' END AS measure,
    try_cast(replace({strip_sql('value')}, ',', '') AS DECIMAL(38,10)) AS value
  FROM trade_export_long
)
SELECT export_date,
       CAST(year(export_date) AS INTEGER) AS export_year,
       CAST(month(export_date) AS INTEGER) AS export_month,
       country_code, hs_11_code,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'quantity'), 0) AS DECIMAL(24,4)) AS quantity,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'value_usd'), 0) AS DECIMAL(24,4)) AS value_usd,
       CAST(coalesce(sum(value) FILTER (WHERE measure = 'value_thb'), 0) AS DECIMAL(24,4)) AS value_thb
FROM lines
WHERE country_code IS NOT NULL AND export_date IS NOT NULL AND export_date >= DATE '2018-01-01'
  AND measure IS NOT NULL AND value > 0
GROUP BY export_date, country_code, hs_11_code
"""

YEARLY_EXPORT_SUMMARY_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL})
SELECT export_year, count(*) AS row_count, count(DISTINCT hs_11_code) AS distinct_codes,
       count(DISTINCT country_code) AS distinct_countries,
       CAST(sum(value_thb) AS DOUBLE) / 1e9 AS value_thb_billion,
       CAST(sum(value_usd) AS DOUBLE) / 1e9 AS value_usd_billion
FROM facts GROUP BY export_year ORDER BY export_year
"""

MONTHLY_EXPORT_BREAKDOWN_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL})
SELECT export_year, export_month, count(*) AS row_count, count(DISTINCT hs_11_code) AS distinct_codes,
       count(DISTINCT country_code) AS distinct_countries
FROM facts GROUP BY export_year, export_month
"""

EXPORT_YOY_GROWTH_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL}),
yearly AS (SELECT country_code, export_year, CAST(sum(value_thb) AS DECIMAL(38,4)) AS value_thb FROM facts GROUP BY ALL)
SELECT y.country_code, y.export_year, y.value_thb, p.value_thb AS prev_value_thb,
       CASE WHEN p.value_thb IS NULL OR p.value_thb = 0 THEN NULL
            ELSE CAST(y.value_thb AS DOUBLE) / CAST(p.value_thb AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.country_code = y.country_code AND p.export_year = y.export_year - 1
"""

TOP_COUNTRIES_PER_CODE_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL}),
sums AS (SELECT hs_11_code, export_year, country_code, CAST(sum(value_thb) AS DECIMAL(38,4)) AS value_thb FROM facts GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY hs_11_code, export_year ORDER BY value_thb DESC, country_code) AS INTEGER) AS rank FROM sums)
SELECT hs_11_code, export_year, rank, country_code, value_thb FROM ranked WHERE rank <= 3
"""

EXPORT_PERIOD_VERIFICATION_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL}),
scoped AS (SELECT * FROM facts WHERE export_date = (SELECT max(export_date) FROM facts))
SELECT count(*) AS row_count, count(DISTINCT hs_11_code) AS distinct_codes, count(DISTINCT country_code) AS distinct_countries,
       CAST(round(sum(value_thb) / 1000000000, 2) AS DECIMAL(20,2)) AS value_thb_billion
FROM scoped
"""

EXPORT_NEXT_PERIOD_SQL = f"""
WITH facts AS ({EXPORT_HISTORY_LOAD_SQL}),
s AS (SELECT coalesce(CAST(date_trunc('month', max(export_date)) + INTERVAL 1 MONTH AS DATE), DATE '2026-07-01') AS period_start FROM facts)
SELECT CAST(year(period_start) AS INTEGER) AS year, CAST(month(period_start) AS INTEGER) AS month, period_start,
       CAST(last_day(period_start) AS DATE) AS period_end FROM s
"""

# Export service answers: records of list bodies (or an object's data list), as text.
TRADE_JSON_ROWS_SQL = """
WITH r AS (
  SELECT response_id, request_year, request_month, hs_code, trim(body) AS b FROM landed_responses
  WHERE feed IN ('export_api', 'import_api')
), lists AS (
  SELECT response_id, request_year, request_month, hs_code,
    CASE WHEN starts_with(b, '[') AND json_valid(b) THEN b
         WHEN starts_with(b, '{') AND json_valid(b) AND json_type(b, '$.data') = 'ARRAY' THEN json_extract(b, '$.data')::VARCHAR END AS items
  FROM r
), e AS (
  SELECT response_id, request_year, request_month, hs_code, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS position, items
  FROM lists WHERE items IS NOT NULL
), x AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, request_year, request_month, hs_code, json_extract(items, '$[' || position || ']') AS item FROM e
)
SELECT response_id, position, request_year, request_month, hs_code,
  CASE WHEN json_type(item, '$.country_code') = 'NULL' THEN NULL WHEN json_type(item, '$.country_code') = 'VARCHAR' THEN json_extract_string(item, '$.country_code') ELSE json_extract(item, '$.country_code')::VARCHAR END AS country_code,
  json_extract_string(item, '$.country_name_th') AS country_name_th,
  json_extract_string(item, '$.country_name_en') AS country_name_en,
  json_extract_string(item, '$.quantity') AS quantity,
  json_extract_string(item, '$.acc_quantity') AS acc_quantity,
  json_extract_string(item, '$.value_usd') AS value_usd,
  json_extract_string(item, '$.acc_value_usd') AS acc_value_usd,
  json_extract_string(item, '$.value_baht') AS value_baht,
  json_extract_string(item, '$.acc_value_baht') AS acc_value_baht,
  json_extract_string(item, '$.unit_code') AS unit_code
FROM x WHERE json_type(item) = 'OBJECT'
"""

_KIND = """CASE WHEN coalesce(trim(body), '') = '' THEN 'blank'
  WHEN starts_with(trim(body), '[') AND json_valid(trim(body)) THEN 'list'
  WHEN starts_with(trim(body), '{') AND json_valid(trim(body)) THEN CASE WHEN json_type(trim(body)) = 'OBJECT' THEN 'object' ELSE 'other' END
  ELSE 'other' END"""


def _measure(c: str) -> str:
    return f"coalesce(CAST(round_even(try_cast(replace({strip_sql(c)}, ',', '') AS DECIMAL(38,10)), 4) AS DECIMAL(24,4)), CAST(0 AS DECIMAL(24,4)))"


# Full fact rows of the backfill: list answers only, last row per key by (response, position).
TRADE_API_FACTS_SQL = f"""
WITH j AS ({TRADE_JSON_ROWS_SQL}),
r AS (SELECT response_id, feed, http_status, {_KIND} AS kind FROM landed_responses),
rows AS (
  SELECT j.response_id, j.position, make_date(j.request_year, j.request_month, 1) AS export_date,
    substr({strip_sql('j.country_code')}, 1, 10) AS country_code, j.hs_code AS hs_11_code,
    nullif({strip_sql('j.country_name_th')}, '') AS country_name_th, nullif({strip_sql('j.country_name_en')}, '') AS country_name_en,
    {_measure('j.quantity')} AS quantity, {_measure('j.acc_quantity')} AS acc_quantity,
    {_measure('j.value_usd')} AS value_usd, {_measure('j.acc_value_usd')} AS acc_value_usd,
    {_measure('j.value_baht')} AS value_thb, {_measure('j.acc_value_baht')} AS acc_value_thb,
    {strip_sql('j.unit_code')} AS unit_code
  FROM j JOIN r USING (response_id)
  WHERE r.feed = 'export_api' AND r.http_status = 200 AND r.kind = 'list' AND coalesce({strip_sql('j.country_code')}, '') <> ''
)
SELECT export_date, country_code, hs_11_code,
  arg_max_null(country_name_th, (response_id, position)) AS country_name_th,
  arg_max_null(country_name_en, (response_id, position)) AS country_name_en,
  arg_max(quantity, (response_id, position)) AS quantity, arg_max(acc_quantity, (response_id, position)) AS acc_quantity,
  arg_max(value_usd, (response_id, position)) AS value_usd, arg_max(acc_value_usd, (response_id, position)) AS acc_value_usd,
  arg_max(value_thb, (response_id, position)) AS value_thb, arg_max(acc_value_thb, (response_id, position)) AS acc_value_thb,
  arg_max_null(unit_code, (response_id, position)) AS unit_code
FROM rows GROUP BY export_date, country_code, hs_11_code
"""

# Monthly load rows: the answer in force per request, nonzero country rows, later position wins.
EXPORT_MONTHLY_INGEST_SQL = f"""
WITH j AS ({TRADE_JSON_ROWS_SQL}),
r AS (SELECT *, {_KIND} AS kind FROM landed_responses WHERE feed = 'export_api'),
chosen AS (
  SELECT arg_max(response_id, (attempt, received_at, response_id)) AS response_id
  FROM r WHERE http_status = 200 AND kind IN ('list', 'object') GROUP BY request_year, request_month, hs_code
),
rows AS (
  SELECT j.position, make_date(j.request_year, j.request_month, 1) AS export_date, upper({strip_sql('j.country_code')}) AS country_code,
    j.hs_code AS hs_11_code, {_measure('j.quantity')} AS quantity, {_measure('j.value_usd')} AS value_usd, {_measure('j.value_baht')} AS value_thb
  FROM j JOIN chosen USING (response_id)
)
SELECT export_date, country_code, hs_11_code,
  arg_max(quantity, position) AS quantity, arg_max(value_usd, position) AS value_usd, arg_max(value_thb, position) AS value_thb
FROM rows WHERE coalesce(country_code, '') <> '' AND (quantity > 0 OR value_usd > 0 OR value_thb > 0)
GROUP BY export_date, country_code, hs_11_code
"""

_OUTCOMES = f"""
SELECT request_year, request_month, hs_code,
  min(attempt) FILTER (WHERE http_status = 200 AND {_KIND} IN ('list', 'object')) AS first_valid_attempt,
  max(attempt) AS max_attempt
FROM landed_responses WHERE feed = 'export_api' GROUP BY ALL
"""

EXPORT_RETRY_PASSES_SQL = f"""
WITH o AS ({_OUTCOMES})
SELECT CAST(request_year AS INTEGER) AS year, CAST(request_month AS INTEGER) AS month, hs_code,
  CAST(CASE WHEN first_valid_attempt <= 3 THEN first_valid_attempt END AS INTEGER) AS resolved_pass,
  CAST(CASE WHEN first_valid_attempt <= 3 THEN first_valid_attempt ELSE least(max_attempt, 3) END AS INTEGER) AS passes_run
FROM o
"""

INGESTION_SCORECARD_SQL = f"""
WITH o AS ({_OUTCOMES}),
t AS (SELECT DISTINCT year(export_date) AS y, month(export_date) AS m, hs_11_code FROM ({EXPORT_MONTHLY_INGEST_SQL})),
j AS (SELECT o.*, t.hs_11_code IS NOT NULL AS traded FROM o LEFT JOIN t ON t.y = o.request_year AND t.m = o.request_month AND t.hs_11_code = o.hs_code),
a AS (
  SELECT request_year, request_month, count(*) AS targets, count(*) FILTER (WHERE first_valid_attempt = 1) AS pass1_ok,
         count(*) FILTER (WHERE first_valid_attempt > 1) AS recovered, count(*) FILTER (WHERE traded) AS traded
  FROM j GROUP BY ALL
)
SELECT CAST(request_year AS INTEGER) AS year, CAST(request_month AS INTEGER) AS month, targets, pass1_ok, recovered,
  targets - pass1_ok - recovered AS unresolved, traded, targets - traded - (targets - pass1_ok - recovered) AS zero_trade,
  CAST(pass1_ok AS DOUBLE) / targets AS success_rate,
  CASE WHEN targets - pass1_ok - recovered > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status
FROM a
"""

_DONE = f"""
SELECT DISTINCT CAST(request_year AS INTEGER) AS year, CAST(request_month AS INTEGER) AS month, hs_code
FROM landed_responses WHERE feed = 'export_api' AND http_status = 200 AND {_KIND} IN ('list', 'blank')
"""

FAILURE_RETRY_SET_SQL = f"""
WITH f AS (SELECT * FROM fetch_failures WHERE feed = 'export_api'),
g AS (SELECT year, month, hs_code, arg_max(error_msg, (failed_at, error_msg)) AS last_error, count(*) AS failures FROM f GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, hs_code, last_error, failures FROM g
WHERE NOT EXISTS (SELECT 1 FROM ({_DONE}) d WHERE d.year IS NOT DISTINCT FROM g.year AND d.month IS NOT DISTINCT FROM g.month AND d.hs_code IS NOT DISTINCT FROM g.hs_code)
"""

EXPORT_YTD_RECONCILE_SQL = f"""
WITH a AS ({TRADE_API_FACTS_SQL}),
c AS (
  SELECT export_date, country_code, hs_11_code, acc_value_thb,
    CAST(sum(value_thb) OVER (PARTITION BY country_code, hs_11_code, year(export_date) ORDER BY export_date
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS computed_acc_value_thb
  FROM a
)
SELECT *, CAST(acc_value_thb - computed_acc_value_thb AS DECIMAL(38,4)) AS diff FROM c
"""

PURGE_ZERO_EXPORT_FACTS_SQL = f"""
WITH h AS ({EXPORT_HISTORY_LOAD_SQL}), a AS ({TRADE_API_FACTS_SQL}),
u AS (
  SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb FROM h
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.export_date = h.export_date AND a.country_code = h.country_code AND a.hs_11_code = h.hs_11_code)
  UNION ALL
  SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb FROM a
)
SELECT * FROM u
WHERE NOT ((coalesce(quantity = 0, false) AND coalesce(value_usd = 0, false) AND coalesce(value_thb = 0, false))
        OR (quantity IS NULL AND value_usd IS NULL AND value_thb IS NULL))
"""

EXPORT_VALUE_IN_CURRENCY_SQL_TEMPLATE = """
WITH facts AS ({facts}), fx AS ({fx}), dim AS ({dim}),
busiest AS (SELECT arg_max(currency_code, (n, currency_code)) AS code FROM (SELECT currency_code, count(*) AS n FROM fx GROUP BY ALL)),
mid AS (SELECT rate_date, currency_code, CAST(round_even((buying_transfer + selling) * CAST(0.5 AS DECIMAL(2,1)), 4) AS DECIMAL(12,4)) AS mid_rate FROM fx),
rate AS (
  SELECT CAST(date_trunc('month', rate_date) AS DATE) AS export_date, avg(CAST(mid_rate AS DOUBLE)) / any_value(d.unit_multiplier) AS monthly_rate
  FROM mid JOIN dim d USING (currency_code) WHERE currency_code = (SELECT code FROM busiest) GROUP BY 1
),
sums AS (SELECT export_date, country_code, CAST(sum(value_thb) AS DECIMAL(38,4)) AS value_thb FROM facts GROUP BY ALL)
SELECT s.export_date, s.country_code, s.value_thb, CAST(s.value_thb AS DOUBLE) / r.monthly_rate AS value_in_currency
FROM sums s LEFT JOIN rate r USING (export_date)
"""

EXPORT_PENDING_WORK_SQL_TEMPLATE = """
WITH valid AS ({valid}),
months AS (SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
           FROM (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS m)),
cand AS (SELECT months.year, months.month, valid.hs_11_code FROM months JOIN valid USING (year)),
done AS ({done})
SELECT year, month, hs_11_code FROM cand
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.year = cand.year AND d.month = cand.month AND d.hs_code = cand.hs_11_code)
"""


def _value_in_currency() -> str:
    from tidewater.plans.fx_sql import DIM_CURRENCY_BUILD_SQL, FX_HISTORY_LOAD_SQL

    return EXPORT_VALUE_IN_CURRENCY_SQL_TEMPLATE.format(facts=EXPORT_HISTORY_LOAD_SQL, fx=FX_HISTORY_LOAD_SQL, dim=DIM_CURRENCY_BUILD_SQL)


def _pending_work() -> str:
    from tidewater.plans.tariffs_sql import HS_CODES_VALID_FOR_YEAR_SQL

    return EXPORT_PENDING_WORK_SQL_TEMPLATE.format(valid=HS_CODES_VALID_FOR_YEAR_SQL, done=_DONE)


# Monthly value per country converted at the busiest currency's monthly mean mid rate.
EXPORT_VALUE_IN_CURRENCY_SQL = _value_in_currency()

# (month, code) requests of 2018-01 to 2026-06 not yet answered validly.
EXPORT_PENDING_WORK_SQL = _pending_work()

COMPACT_EXPORT_FACTS_SQL = f"""
SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb FROM ({EXPORT_HISTORY_LOAD_SQL})
"""

# The stream's final facts: per request the last valid answer by (received_at, response_id).
EXPORT_RESPONSE_STREAM_SQL = EXPORT_MONTHLY_INGEST_SQL.replace(
    "arg_max(response_id, (attempt, received_at, response_id))", "arg_max(response_id, (received_at, response_id))"
)


def _backfill() -> str:
    from tidewater.plans.tariffs_sql import HS_CODES_VALID_FOR_YEAR_SQL

    return f"""
WITH h AS ({EXPORT_HISTORY_LOAD_SQL}), v AS ({HS_CODES_VALID_FOR_YEAR_SQL}),
a AS (SELECT * FROM ({TRADE_API_FACTS_SQL}) f WHERE EXISTS (SELECT 1 FROM v WHERE v.year = year(f.export_date) AND v.hs_11_code = f.hs_11_code))
SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb, acc_quantity, acc_value_usd, acc_value_thb, unit_code FROM a
UNION ALL
SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb, CAST(0 AS DECIMAL(24,4)), CAST(0 AS DECIMAL(24,4)),
       CAST(0 AS DECIMAL(24,4)), CAST(NULL AS VARCHAR)
FROM h WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.export_date = h.export_date AND a.country_code = h.country_code AND a.hs_11_code = h.hs_11_code)
"""


# History facts under the answers for codes that could be asked for in their year.
EXPORT_BACKFILL_SYNC_SQL = _backfill()
