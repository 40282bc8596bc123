"""Plain SQL of the country-dimension load for DuckDB over the raw tables, used by tests."""

from tidewater.plans.exports_sql import strip_sql


def _t(c: str) -> str:
    s = strip_sql(c)
    return f"CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null') THEN NULL ELSE {s} END"


COUNTRY_DIMENSION_LOAD_SQL = f"""
WITH r AS (
  SELECT upper({_t('alpha_2')}) AS country_code, line_no, {_t('alpha_3')} AS alpha_3,
    CAST(trunc(try_cast({_t('numeric_code')} AS DECIMAL(38,10))) AS INTEGER) AS numeric_code,
    {_t('iso_name')} AS iso_name, {_t('cia_name')} AS country_name_cia, {_t('cia_region_code')} AS region_cia,
    {_t('iso_region')} AS iso_region, {_t('iso_sub_region')} AS iso_sub_region,
    {_t('iso_intermediate_region')} AS iso_intermediate_region, {_t('iso_3166_2')} AS iso_3166_2
  FROM country_master
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY line_no) AS rn FROM r WHERE country_code IS NOT NULL) WHERE rn = 1
), d AS (
  SELECT country_code, alpha_3, numeric_code, coalesce(iso_name, country_name_cia, country_code) AS country_name,
         country_name_cia, region_cia, iso_region, iso_sub_region, iso_intermediate_region, iso_3166_2 FROM f
)
SELECT * FROM d
UNION ALL
SELECT 'UNKNOWN', NULL, NULL, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM d WHERE country_code = 'UNKNOWN')
"""

COUNTRY_DIM_ADD_COLUMNS_SQL = f"""
SELECT country_code, alpha_3, numeric_code, country_name, country_name_cia, region_cia, iso_region, iso_sub_region,
       CAST(NULL AS VARCHAR) AS iso_intermediate_region, CAST(NULL AS VARCHAR) AS iso_3166_2
FROM ({COUNTRY_DIMENSION_LOAD_SQL})
"""


def _inferred() -> str:
    from tidewater.plans.exports_sql import EXPORT_HISTORY_LOAD_SQL, TRADE_API_FACTS_SQL, TRADE_JSON_ROWS_SQL

    return f"""
WITH dim AS ({COUNTRY_DIMENSION_LOAD_SQL}),
h AS ({EXPORT_HISTORY_LOAD_SQL}),
a AS ({TRADE_API_FACTS_SQL}),
j AS ({TRADE_JSON_ROWS_SQL}),
winners AS (
  SELECT a.export_date, a.country_code, a.hs_11_code, arg_max((j.response_id, j.position), (j.response_id, j.position)) AS rp
  FROM a JOIN j ON make_date(j.request_year, j.request_month, 1) = a.export_date AND substr(regexp_replace(j.country_code, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), 1, 10) = a.country_code
     AND j.hs_code = a.hs_11_code
  JOIN landed_responses r ON r.response_id = j.response_id AND r.feed = 'export_api' AND r.http_status = 200
  GROUP BY ALL
),
named AS (
  SELECT a.country_code, arg_min((a.country_name_th, a.country_name_en), w.rp) AS names
  FROM a JOIN winners w USING (export_date, country_code, hs_11_code)
  WHERE a.country_name_en IS NOT NULL OR a.country_name_th IS NOT NULL GROUP BY a.country_code
),
used AS (SELECT country_code FROM h UNION SELECT country_code FROM a),
missing AS (SELECT country_code FROM used WHERE country_code NOT IN (SELECT country_code FROM dim))
SELECT m.country_code, coalesce(n.names[2], m.country_code) AS country_name, n.names[1] AS country_name_th,
       coalesce(n.names[2], m.country_code) AS country_name_en
FROM missing m LEFT JOIN named n USING (country_code)
"""


# Export-fact country codes the country dimension lacks, named from the service rows.
INFERRED_COUNTRY_MEMBERS_SQL = _inferred()

# The customs dimension copied into the export one (alpha_3 / numeric code insert-only).
COUNTRY_DIMENSION_SYNC_SQL = f"""
WITH s AS ({COUNTRY_DIMENSION_LOAD_SQL}), t AS ({INFERRED_COUNTRY_MEMBERS_SQL})
SELECT s.country_code, s.alpha_3, s.numeric_code, s.country_name, CAST(NULL AS VARCHAR) AS country_name_th, CAST(NULL AS VARCHAR) AS country_name_en,
       s.iso_region, s.iso_sub_region, s.region_cia FROM s WHERE s.country_code NOT IN (SELECT country_code FROM t)
UNION ALL
SELECT t.country_code, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), t.country_name, t.country_name_th, t.country_name_en,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM t
"""
