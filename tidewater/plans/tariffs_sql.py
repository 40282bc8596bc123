"""Plain SQL of the tariff-dimension jobs for DuckDB over the raw tables, used by tests."""

from tidewater.plans.exports_sql import strip_sql


def _text(c: str) -> str:
    return f"nullif({strip_sql(c)}, '')"


HS_LEVEL_DESCRIPTIONS_SQL = f"""
WITH r AS (
  SELECT CAST(level AS INTEGER) AS level,
    CASE WHEN length({strip_sql('hs_code')}) >= level THEN {strip_sql('hs_code')} ELSE lpad({strip_sql('hs_code')}, level, '0') END AS hs_code,
    {_text('description_th')} AS th, {_text('description_en')} AS en, revision, line_no
  FROM hs_structure WHERE level IN (2, 4, 8)
)
SELECT level, hs_code,
  arg_max(th, (revision, line_no)) FILTER (WHERE th IS NOT NULL) AS description_th,
  arg_max(en, (revision, line_no)) FILTER (WHERE en IS NOT NULL) AS description_en
FROM r GROUP BY level, hs_code
"""

HS_REVISION_CONSOLIDATE_SQL = f"""
WITH r AS (
  SELECT CASE WHEN length({strip_sql('hs_code')}) >= 11 THEN {strip_sql('hs_code')} ELSE lpad({strip_sql('hs_code')}, 11, '0') END AS hs_11_code,
    CAST(revision AS INTEGER) AS revision, line_no,
    {_text('description_th')} AS th, {_text('description_en')} AS en,
    {_text('unit_code')} AS unit_code, {_text('unit_name')} AS unit_name, {_text('parent_hs_code')} AS parent
  FROM hs_structure WHERE level = 11
), a AS (
  SELECT hs_11_code, min(revision) AS first_seen_revision, max(revision) AS latest_revision,
    max(CASE WHEN revision = 2022 THEN 1 ELSE 0 END) AS active,
    arg_max(th, (revision, line_no)) FILTER (WHERE th IS NOT NULL) AS hs_11_description_th,
    arg_max(en, (revision, line_no)) FILTER (WHERE en IS NOT NULL) AS hs_11_description_en,
    arg_max(unit_code, (revision, line_no)) FILTER (WHERE unit_code IS NOT NULL) AS unit_code,
    arg_max(unit_name, (revision, line_no)) FILTER (WHERE unit_name IS NOT NULL) AS unit_name,
    arg_max_null(parent, (revision, line_no)) AS newest_parent
  FROM r GROUP BY hs_11_code
)
SELECT hs_11_code, hs_11_description_th, hs_11_description_en,
  coalesce(substr(CASE WHEN length(newest_parent) >= 8 THEN newest_parent ELSE lpad(newest_parent, 8, '0') END, 1, 8), substr(hs_11_code, 1, 8)) AS hs_8_code,
  substr(hs_11_code, 1, 4) AS hs_4_code, substr(hs_11_code, 1, 2) AS hs_2_code, unit_code, unit_name,
  first_seen_revision, latest_revision, CAST(active AS TINYINT) AS is_active_2022
FROM a
"""

HS11_DIMENSION_BUILD_SQL = f"""
WITH b AS ({HS_REVISION_CONSOLIDATE_SQL}), t AS ({HS_LEVEL_DESCRIPTIONS_SQL})
SELECT b.hs_11_code, b.hs_11_description_th, b.hs_11_description_en,
  b.hs_8_code, t8.description_th AS hs_8_description_th, t8.description_en AS hs_8_description_en,
  b.hs_4_code, t4.description_th AS hs_4_description_th, t4.description_en AS hs_4_description_en,
  b.hs_2_code, t2.description_th AS hs_2_description_th, t2.description_en AS hs_2_description_en,
  b.unit_code, b.unit_name, b.first_seen_revision, b.latest_revision, b.is_active_2022
FROM b
LEFT JOIN t t8 ON t8.level = 8 AND t8.hs_code = b.hs_8_code
LEFT JOIN t t4 ON t4.level = 4 AND t4.hs_code = b.hs_4_code
LEFT JOIN t t2 ON t2.level = 2 AND t2.hs_code = b.hs_2_code
"""

HS_DIMENSION_PROFILE_SQL = f"""
WITH d AS ({HS_REVISION_CONSOLIDATE_SQL})
SELECT count(*) AS total, count(*) FILTER (WHERE is_active_2022 = 1) AS active, count(*) FILTER (WHERE is_active_2022 = 0) AS retired,
       count(DISTINCT hs_8_code) AS distinct_hs8, count(DISTINCT hs_4_code) AS distinct_hs4, count(DISTINCT hs_2_code) AS distinct_hs2
FROM d
"""

HS_CODES_VALID_FOR_YEAR_SQL = f"""
WITH d AS ({HS_REVISION_CONSOLIDATE_SQL}), y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2010, 2027))
SELECT y.year, d.hs_11_code FROM y JOIN d ON d.hs_2_code IN ('07','08','10','11','15','16','18','19','20','21','22','23','35')
 AND CASE WHEN y.year <= 2016 THEN d.first_seen_revision <= 2012
          WHEN y.year <= 2021 THEN d.first_seen_revision <= 2017 AND d.latest_revision >= 2017
          ELSE d.latest_revision >= 2022 END
"""

# Active food-chapter codes united with the active configured group codes.
ACTIVE_HS_SCOPE_SQL = f"""
WITH d AS ({HS_REVISION_CONSOLIDATE_SQL}),
cfg(hs_11_code, is_active) AS (VALUES
  ('35051010000', 1), ('35051090002', 1), ('35051090003', 1), ('35051090004', 1), ('35051090910', 1), ('35052000000', 1),
  ('07141011000', 1), ('07141019001', 1), ('07141099001', 1), ('11081400000', 1), ('11062010000', 1), ('19030000001', 1),
  ('19030000090', 1), ('23031010000', 1), ('20098920000', 1), ('20098930000', 1), ('22029930000', 1), ('21069093001', 1),
  ('21069093002', 1), ('21069093501', 1), ('21069093003', 1), ('21069093090', 1))
SELECT hs_11_code FROM d WHERE is_active_2022 = 1 AND hs_2_code IN ('07','08','10','11','15','16','18','19','20','21','22','23','35')
UNION
SELECT hs_11_code FROM cfg WHERE is_active = 1
ORDER BY hs_11_code
"""
