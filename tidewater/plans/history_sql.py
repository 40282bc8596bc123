"""Plain-SQL statements of the jobs over versions, restatements, growth and member use."""

from __future__ import annotations

from tidewater.plans.combined_sql import EXPORT_WAREHOUSE_REFRESH_SQL
from tidewater.plans.countries_sql import COUNTRY_DIMENSION_SYNC_SQL
from tidewater.plans.fx_sql import DIM_CURRENCY_BUILD_SQL, FX_HISTORY_LOAD_SQL
from tidewater.plans.prices_sql import DIM_PRODUCT_BUILD_SQL, PRICE_MONTHLY_SYNC_SQL
from tidewater.plans.tariffs_sql import HS11_DIMENSION_BUILD_SQL

# Each fact looks up the revision in force, then walks back while the code's values stay the same.
EXPORT_TARIFF_HISTORY_SQL = f"""
WITH RECURSIVE r AS (
  SELECT CASE WHEN length(trim(hs_code)) >= 11 THEN trim(hs_code) ELSE lpad(trim(hs_code), 11, '0') END AS code, revision, nullif(trim(description_th), '') AS th, nullif(trim(description_en), '') AS en,
    nullif(trim(unit_code), '') AS unit_code, nullif(trim(unit_name), '') AS unit_name
  FROM hs_structure WHERE level = 11
  QUALIFY row_number() OVER (PARTITION BY code, revision ORDER BY line_no DESC) = 1
),
n AS (SELECT revision, coalesce(lead(revision) OVER (ORDER BY revision), 9999) AS until FROM (SELECT DISTINCT revision FROM r)),
h AS (SELECT r.*, n.until FROM r JOIN n USING (revision)),
v AS (
  SELECT code, revision AS since, until, th, en, unit_code, unit_name FROM h
  UNION ALL
  SELECT v.code, v.since, h.until, v.th, v.en, v.unit_code, v.unit_name FROM v JOIN h ON h.code = v.code AND h.revision = v.until
    AND h.th IS NOT DISTINCT FROM v.th AND h.en IS NOT DISTINCT FROM v.en AND h.unit_code IS NOT DISTINCT FROM v.unit_code AND h.unit_name IS NOT DISTINCT FROM v.unit_name
),
w AS (SELECT code, min(since) AS since, until, any_value(th) AS th, any_value(en) AS en, any_value(unit_code) AS unit_code, any_value(unit_name) AS unit_name
  FROM (SELECT code, since, max(until) AS until, any_value(th) AS th, any_value(en) AS en, any_value(unit_code) AS unit_code, any_value(unit_name) AS unit_name FROM v GROUP BY code, since) GROUP BY code, until)
SELECT f.export_date, f.country_code, f.hs_11_code, w.th AS description_th, w.en AS description_en, w.unit_code, w.unit_name,
  make_date(w.since, 1, 1) AS valid_from, make_date(w.until, 1, 1) AS valid_to, f.quantity, f.value_thb
FROM ({EXPORT_WAREHOUSE_REFRESH_SQL}) f LEFT JOIN w ON w.code = f.hs_11_code AND year(f.export_date) >= w.since AND year(f.export_date) < w.until
"""

UNUSED_MEMBER_CLEANUP_SQL = f"""
WITH e AS ({EXPORT_WAREHOUSE_REFRESH_SQL}),
m AS (
  SELECT 'currency' AS dimension, currency_code AS member_code FROM ({DIM_CURRENCY_BUILD_SQL})
  UNION ALL SELECT 'country', country_code FROM ({COUNTRY_DIMENSION_SYNC_SQL})
  UNION ALL SELECT 'tariff', hs_11_code FROM ({HS11_DIMENSION_BUILD_SQL})
),
u AS (
  SELECT 'currency' AS dimension, currency_code AS code, rate_date AS d FROM ({FX_HISTORY_LOAD_SQL})
  UNION ALL SELECT 'country', country_code, export_date FROM e
  UNION ALL SELECT 'tariff', hs_11_code, export_date FROM e
)
SELECT m.dimension, member_code, count(u.code) AS blocking_rows, min(d) AS first_date, max(d) AS last_date, count(u.code) = 0 AS deleted
FROM m LEFT JOIN u ON u.dimension = m.dimension AND upper(u.code) = upper(m.member_code) GROUP BY m.dimension, member_code
"""

EXPORT_GROWTH_DRIVERS_SQL = f"""
WITH e AS (SELECT export_date AS d, hs_11_code AS code, sum(quantity) AS q, sum(value_usd) AS u, sum(value_thb) AS b FROM ({EXPORT_WAREHOUSE_REFRESH_SQL}) GROUP BY ALL),
months AS (SELECT DISTINCT d FROM e WHERE d - INTERVAL 1 YEAR IN (SELECT d FROM e)),
o AS (SELECT CAST(d + INTERVAL 1 YEAR AS DATE) AS d, code, q, u, b FROM e),
x AS (
  SELECT coalesce(n.d, o.d) AS d, coalesce(n.code, o.code)[1:2] AS chapter, coalesce(n.b, 0) AS b1, coalesce(o.b, 0) AS b0,
    coalesce(n.q > 0 AND n.u > 0 AND n.b > 0 AND o.q > 0 AND o.u > 0 AND o.b > 0, false) AS ok,
    CAST(n.q AS DOUBLE) / nullif(CAST(o.q AS DOUBLE), 0) AS q, CAST(n.u AS DOUBLE) / nullif(CAST(o.u AS DOUBLE), 0) AS u
  FROM e n FULL JOIN o ON o.d = n.d AND o.code = n.code
  WHERE coalesce(n.d, o.d) IN (SELECT d FROM months)
)
SELECT d AS export_date, chapter, CAST(sum(b1) AS DECIMAL(38,4)) AS value_thb, CAST(sum(b0) AS DECIMAL(38,4)) AS previous_value_thb,
  coalesce(sum(CAST(b0 AS DOUBLE) * (q - 1)) FILTER (WHERE ok), 0) AS volume_effect, coalesce(sum(CAST(b0 AS DOUBLE) * (u - q)) FILTER (WHERE ok), 0) AS price_effect,
  coalesce(sum(CAST(b1 AS DOUBLE) - CAST(b0 AS DOUBLE) * u) FILTER (WHERE ok), 0) AS currency_effect, coalesce(CAST(sum(b1 - b0) FILTER (WHERE NOT ok) AS DOUBLE), 0) AS other_effect
FROM x GROUP BY d, chapter
"""

PRICE_INFLATION_REPORT_SQL = f"""
WITH p AS (SELECT date_trunc('month', price_date) AS m, product_id, avg(CAST(price_avg AS DOUBLE)) AS price FROM ({PRICE_MONTHLY_SYNC_SQL}) WHERE price_avg > 0 GROUP BY ALL),
r AS (
  SELECT CAST(n.m AS DATE) AS month_start, coalesce(d.category_name, 'Other') AS category_name, coalesce(d.group_name, 'Other') AS group_name, n.price / o.price AS ratio
  FROM p n JOIN p o ON o.product_id = n.product_id AND o.m = n.m - INTERVAL 1 YEAR LEFT JOIN ({DIM_PRODUCT_BUILD_SQL}) d ON d.product_id = n.product_id
)
SELECT month_start, category_name, group_name, count(*) AS products, exp(avg(ln(ratio))) AS price_ratio
FROM r GROUP BY GROUPING SETS ((month_start, category_name, group_name), (month_start, category_name), (month_start))
"""
