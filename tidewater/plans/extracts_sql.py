"""Plain SQL of the enriched export and import extracts for DuckDB over the raw tables,
used by tests (they join the country and tariff dimensions' statements)."""

from tidewater.plans.countries_sql import COUNTRY_DIMENSION_LOAD_SQL, COUNTRY_DIMENSION_SYNC_SQL
from tidewater.plans.exports_sql import EXPORT_HISTORY_LOAD_SQL, EXPORT_MONTHLY_INGEST_SQL
from tidewater.plans.tariffs_sql import HS11_DIMENSION_BUILD_SQL


def _extracts() -> tuple[str, str]:
    chapter = f"""
WITH f AS ({EXPORT_HISTORY_LOAD_SQL}), c AS ({COUNTRY_DIMENSION_SYNC_SQL}), h AS ({HS11_DIMENSION_BUILD_SQL})
SELECT f.export_date, f.country_code, c.country_name, c.country_name_th, c.country_name_en, c.iso_region, c.iso_sub_region,
  f.hs_11_code, h.hs_11_description_en, h.hs_8_code, h.hs_4_code, h.hs_2_code, h.unit_code, f.quantity, f.value_usd, f.value_thb
FROM f JOIN c USING (country_code) JOIN h USING (hs_11_code)
WHERE h.hs_2_code IN ('07', '08', '20') AND (f.quantity > 0 OR f.value_usd > 0 OR f.value_thb > 0)
ORDER BY f.export_date, f.country_code, f.hs_11_code
"""
    imports = (
        f"""
WITH m AS ({EXPORT_MONTHLY_INGEST_SQL.replace("WHERE feed = 'export_api'", "WHERE feed = 'import_api'")}),
h AS ({HS11_DIMENSION_BUILD_SQL}), c AS ({COUNTRY_DIMENSION_LOAD_SQL})
SELECT m.export_date AS import_date, m.country_code, CASE WHEN c.country_code IS NULL THEN '' ELSE c.country_name END AS country_name,
  CASE WHEN c.country_code IS NULL THEN '' ELSE c.iso_region END AS iso_region,
  m.hs_11_code, h.hs_11_description_en, h.hs_2_code, m.quantity, m.value_usd, m.value_thb
FROM m JOIN h USING (hs_11_code) LEFT JOIN c USING (country_code)
WHERE h.hs_2_code IN ('07', '08', '20')
"""
    )
    return chapter, imports


# Enriched export extract of chapters 07, 08, 20; monthly import extract of the same chapters.
CHAPTER_EXPORT_EXTRACT_SQL, IMPORT_MONTHLY_EXTRACT_SQL = _extracts()
