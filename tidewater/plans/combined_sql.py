"""Plain SQL of the jobs over several warehouses, to compare their results with."""

from tidewater.plans.countries_sql import COUNTRY_DIMENSION_LOAD_SQL
from tidewater.plans.customs_sql import CUSTOMS_SYNC_RESTATE_SQL
from tidewater.plans.exports_sql import EXPORT_HISTORY_LOAD_SQL, EXPORT_MONTHLY_INGEST_SQL
from tidewater.plans.fx_sql import DIM_CURRENCY_BUILD_SQL, FX_HISTORY_LOAD_SQL, FX_MID_RATES_SQL
from tidewater.plans.prices_sql import DIM_PRODUCT_BUILD_SQL, PRICE_HISTORY_BACKFILL_SQL, PRICE_SOURCE_FALLBACK_SQL
from tidewater.plans.tariffs_sql import HS11_DIMENSION_BUILD_SQL

EXPORT_WAREHOUSE_REFRESH_SQL = f"""
WITH h AS ({EXPORT_HISTORY_LOAD_SQL}),
i AS (SELECT * FROM ({EXPORT_MONTHLY_INGEST_SQL}) WHERE export_date IS NOT NULL AND hs_11_code IS NOT NULL),
u AS (
  SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb FROM i
  UNION ALL
  SELECT export_date, country_code, hs_11_code, quantity, value_usd, value_thb FROM h ANTI JOIN i USING (export_date, country_code, hs_11_code)
)
SELECT export_date, CAST(year(export_date) AS INTEGER) AS export_year, CAST(month(export_date) AS INTEGER) AS export_month,
  country_code, hs_11_code, quantity, value_usd, value_thb FROM u
"""

EXPORT_CUSTOMS_RECONCILE_SQL = f"""
WITH e AS (
  SELECT export_date AS period_date, country_code, hs_11_code, CAST(sum(value_thb) AS DECIMAL(38,4)) AS ours
  FROM ({EXPORT_WAREHOUSE_REFRESH_SQL}) WHERE export_date >= DATE '2018-01-01' GROUP BY ALL
),
c AS (
  SELECT period_date, upper(trim(country_code)) AS country_code, hs_code || stat_code AS hs_11_code, CAST(sum(value_thb) AS DECIMAL(38,4)) AS theirs
  FROM ({CUSTOMS_SYNC_RESTATE_SQL}) WHERE fact = 'country' AND trade_type = 'EXPORT' AND period_date >= DATE '2018-01-01' GROUP BY ALL
)
SELECT coalesce(e.period_date, c.period_date) AS period_date, coalesce(e.country_code, c.country_code) AS country_code,
  coalesce(e.hs_11_code, c.hs_11_code) AS hs_11_code, ours AS export_value_thb, theirs AS customs_value_thb,
  coalesce(ours, 0) - coalesce(theirs, 0) AS difference_thb
FROM e FULL JOIN c ON e.period_date = c.period_date AND e.country_code = c.country_code AND e.hs_11_code = c.hs_11_code
"""

CUSTOMS_REGION_REPORT_SQL = f"""
WITH d AS ({COUNTRY_DIMENSION_LOAD_SQL}),
f AS (
  SELECT CAST(year(r.period_date) AS INTEGER) AS period_year, r.trade_type, coalesce(d.iso_region, 'Unknown') AS region,
    coalesce(d.iso_sub_region, 'Unknown') AS sub_region, r.value_thb
  FROM ({CUSTOMS_SYNC_RESTATE_SQL}) r LEFT JOIN d ON upper(r.country_code) = upper(d.country_code) WHERE r.fact = 'country'
),
t AS (SELECT period_year, trade_type, sum(value_thb) AS total FROM f GROUP BY ALL),
l AS (
  SELECT period_year, trade_type, region, sub_region, sum(value_thb) AS v FROM f GROUP BY ALL
  UNION ALL SELECT period_year, trade_type, region, NULL, sum(value_thb) FROM f GROUP BY ALL
  UNION ALL SELECT period_year, trade_type, NULL, NULL, total FROM t
)
SELECT period_year, trade_type, region AS iso_region, sub_region AS iso_sub_region, CAST(v AS DECIMAL(38,2)) AS value_thb,
  CASE WHEN total <> 0 THEN CAST(v AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM l JOIN t USING (period_year, trade_type)
"""

PRICE_IN_CURRENCY_SQL = f"""
WITH p AS ({PRICE_HISTORY_BACKFILL_SQL}),
c AS (SELECT currency_code FROM ({FX_HISTORY_LOAD_SQL}) GROUP BY ALL ORDER BY count(*) DESC, currency_code LIMIT 1),
m AS (
  SELECT rate_date, CAST(mid_rate AS DOUBLE) / coalesce(d.unit_multiplier, 1) AS baht_per_unit
  FROM ({FX_MID_RATES_SQL}) r JOIN c USING (currency_code) LEFT JOIN ({DIM_CURRENCY_BUILD_SQL}) d USING (currency_code) WHERE mid_rate > 0
)
SELECT p.price_date, p.product_id, p.price_avg, (SELECT currency_code FROM c) AS currency_code, m.rate_date, m.baht_per_unit,
  CAST(p.price_avg AS DOUBLE) / m.baht_per_unit AS price_in_currency
FROM p ASOF LEFT JOIN m ON p.price_date >= m.rate_date
"""

FACT_CONSTRAINT_REJECTS_SQL = f"""
WITH p AS ({PRICE_HISTORY_BACKFILL_SQL}), x AS ({FX_HISTORY_LOAD_SQL}), e AS ({EXPORT_HISTORY_LOAD_SQL})
SELECT 'price' AS fact, price_date AS fact_date, product_id AS member_code, CAST(NULL AS VARCHAR) AS hs_11_code, 'unknown_member' AS rule
FROM p WHERE upper(product_id) NOT IN (SELECT upper(product_id) FROM ({DIM_PRODUCT_BUILD_SQL}))
UNION ALL SELECT 'fx', rate_date, currency_code, NULL, 'unknown_member' FROM x
WHERE upper(currency_code) NOT IN (SELECT upper(currency_code) FROM ({DIM_CURRENCY_BUILD_SQL}))
UNION ALL SELECT 'fx', rate_date, currency_code, NULL, 'too_long' FROM x WHERE length(currency_code) > 3
UNION ALL SELECT 'export', export_date, country_code, hs_11_code, 'unknown_member' FROM e
WHERE coalesce(upper(hs_11_code), '') NOT IN (SELECT upper(hs_11_code) FROM ({HS11_DIMENSION_BUILD_SQL}) WHERE hs_11_code IS NOT NULL)
UNION ALL SELECT 'export', export_date, country_code, hs_11_code, 'too_long' FROM e WHERE length(country_code) > 10 OR length(hs_11_code) > 11
UNION ALL SELECT 'export', export_date, country_code, hs_11_code, 'out_of_range' FROM e WHERE greatest(quantity, value_usd, value_thb) >= 100000000000000
"""

# Without the wording of the message.
PRICE_API_FAILURES_SQL = f"""
WITH failed AS (SELECT product_id, from_date, to_date FROM ({PRICE_SOURCE_FALLBACK_SQL}) WHERE outcome = 'error')
SELECT arg_max(r.feed, (r.received_at, r.response_id)) AS feed, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, CAST(NULL AS VARCHAR) AS hs_code,
  f.product_id, f.from_date, f.to_date, max(r.received_at) AS failed_at
FROM failed f JOIN landed_responses r ON r.feed IN ('price_portal', 'price_api') AND r.product_id IS NOT DISTINCT FROM f.product_id
  AND r.from_date IS NOT DISTINCT FROM f.from_date AND r.to_date IS NOT DISTINCT FROM f.to_date
GROUP BY ALL
"""
