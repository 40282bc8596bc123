"""Plain SQL of the exchange-rate jobs for DuckDB over the raw tables, used by tests."""

from tidewater.plans.exports_sql import strip_sql

# Daily rate fact: first non-NULL value per (date, currency, measure) in file order.
FX_HISTORY_LOAD_SQL = f"""
WITH lines AS (
  SELECT source_file, line_no,
    upper(nullif({strip_sql('currency_id')}, '')) AS currency_code,
    CAST(try_strptime({strip_sql('rate_date')}, '%m/%d/%Y') AS DATE) AS rate_date,
    CASE {strip_sql('type_label')}
      WHEN 'ซื้อตั๋วเงิน' THEN 'buying_sight_bill'
      WHEN 'ซื้อเงินโอน' THEN 'buying_transfer'
      WHEN 'ซื้อเงินโอน 1/' THEN 'buying_transfer'
      WHEN 'ซื้อ' THEN 'buying_transfer'
      WHEN 'ขาย' THEN 'selling' END AS measure,
    CAST(try_cast({strip_sql('rate_value')} AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS value
  FROM fx_history_long
), ok AS (
  SELECT * FROM lines WHERE currency_code IS NOT NULL AND rate_date IS NOT NULL AND measure IS NOT NULL AND value IS NOT NULL
)
SELECT rate_date, currency_code,
  arg_min(value, (source_file, line_no)) FILTER (WHERE measure = 'buying_sight_bill') AS buying_sight_bill,
  arg_min(value, (source_file, line_no)) FILTER (WHERE measure = 'buying_transfer') AS buying_transfer,
  arg_min(value, (source_file, line_no)) FILTER (WHERE measure = 'selling') AS selling
FROM ok GROUP BY rate_date, currency_code
"""

FX_MID_RATES_SQL = f"""
WITH f AS ({FX_HISTORY_LOAD_SQL})
SELECT rate_date, currency_code, CAST(round_even((buying_transfer + selling) * CAST(0.5 AS DECIMAL(2,1)), 4) AS DECIMAL(12,4)) AS mid_rate FROM f
"""

_LABEL = f"{strip_sql('currency_label')}"

# Currency dimension from the first label per raw id in file order.
DIM_CURRENCY_BUILD_SQL = f"""
WITH firsts AS (
  SELECT currency_id, arg_min_null(currency_label, (source_file, line_no)) AS currency_label, min((source_file, line_no)) AS ord
  FROM fx_history_long GROUP BY currency_id
), kept AS (
  SELECT {strip_sql('currency_id')} AS currency_code, {_LABEL} AS label, ord FROM firsts
  WHERE coalesce({strip_sql('currency_id')}, '') <> '' AND coalesce({_LABEL}, '') <> ''
), one AS (
  SELECT currency_code, arg_min(label, ord) AS label FROM kept GROUP BY currency_code
), parts AS (
  SELECT currency_code,
    CASE WHEN strpos(label, ' : ') > 0 THEN split_part(label, ' : ', 1) ELSE label END AS country,
    CASE WHEN strpos(label, ' : ') > 0 THEN substr(label, strpos(label, ' : ') + 3) ELSE label END AS rest
  FROM one
)
SELECT currency_code, {strip_sql('country')} AS country_name,
  {strip_sql("regexp_replace(regexp_replace(rest, '\\s*\\([A-Z]{3}\\)\\s*$', ''), '\\s*\\([0-9][0-9,]*\\s+[^)]*\\)', '', 'g')")} AS currency_name,
  CAST(CASE WHEN try_cast(replace(regexp_extract(rest, '\\(([0-9][0-9,]*)\\s+[^)]*\\)', 1), ',', '') AS INTEGER) > 1
       THEN try_cast(replace(regexp_extract(rest, '\\(([0-9][0-9,]*)\\s+[^)]*\\)', 1), ',', '') AS INTEGER) ELSE 1 END AS INTEGER) AS unit_multiplier
FROM parts
"""

# Monthly files applied over the history: last monthly row per key replaces all rates.
FX_MONTHLY_INGEST_SQL = f"""
WITH hist AS ({FX_HISTORY_LOAD_SQL}),
dim AS ({DIM_CURRENCY_BUILD_SQL}),
m AS (
  SELECT source_file, line_no, upper({strip_sql('currency_code')}) AS currency_code,
    CAST(try_strptime({strip_sql('rate_date')}, '%d/%m/%Y') AS DATE) AS rate_date,
    CAST(try_cast({strip_sql('buying_sight_bill')} AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS buying_sight_bill,
    CAST(try_cast({strip_sql('buying_transfer')} AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS buying_transfer,
    CAST(try_cast({strip_sql('selling')} AS DECIMAL(38,10)) AS DECIMAL(12,4)) AS selling
  FROM fx_monthly_wide
), last AS (
  SELECT rate_date, currency_code, arg_max((buying_sight_bill, buying_transfer, selling), (source_file, line_no)) AS v
  FROM m WHERE rate_date IS NOT NULL AND currency_code IN (SELECT currency_code FROM dim) GROUP BY ALL
)
SELECT rate_date, currency_code, v[1] AS buying_sight_bill, v[2] AS buying_transfer, v[3] AS selling FROM last
UNION ALL
SELECT h.* FROM hist h WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.rate_date = h.rate_date AND l.currency_code = h.currency_code)
"""

FX_UNKNOWN_CURRENCIES_SQL = f"""
WITH dim AS ({DIM_CURRENCY_BUILD_SQL})
SELECT source_file, coalesce(upper({strip_sql('currency_code')}), '') AS currency_code, count(*) AS rows
FROM fx_monthly_wide WHERE coalesce(upper({strip_sql('currency_code')}), '') NOT IN (SELECT currency_code FROM dim)
GROUP BY ALL
"""

CURRENCY_SPOT_STATS_SQL = f"""
WITH dim AS ({DIM_CURRENCY_BUILD_SQL}), f AS ({FX_HISTORY_LOAD_SQL})
SELECT d.currency_code, count(f.rate_date) AS row_count, min(f.rate_date) AS first_date, max(f.rate_date) AS last_date,
       avg(CAST(f.buying_transfer AS DOUBLE)) AS avg_transfer, avg(CAST(f.selling AS DOUBLE)) AS avg_selling
FROM dim d LEFT JOIN f USING (currency_code) GROUP BY d.currency_code
"""

LATEST_FX_RATES_SQL = f"""
WITH dim AS ({DIM_CURRENCY_BUILD_SQL}), f AS ({FX_HISTORY_LOAD_SQL})
SELECT f.rate_date, f.currency_code, d.currency_name, f.buying_transfer, f.selling
FROM f JOIN dim d USING (currency_code) ORDER BY f.rate_date DESC, f.currency_code LIMIT 5
"""

# The stream's final fact equals the monthly files applied over the history.
FX_MONTHLY_STREAM_SQL = FX_MONTHLY_INGEST_SQL
