"""Plain SQL of the audit reports for DuckDB over the raw tables, used by tests."""

AUDIT_ROLLUP_SQL = """
SELECT dataset_name, trade_type, count(*) AS entries, count(*) FILTER (WHERE status = 'SUCCESS') AS success_entries,
       CAST(sum(total_rows) AS BIGINT) AS rows_all,
       CAST(sum(total_rows) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS rows_success,
       CAST(sum(total_value_thb) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(38,2)) AS value_success,
       max(ingested_at) AS last_ingested_at
FROM ingestion_log GROUP BY dataset_name, trade_type
"""

RECENT_INGESTIONS_SQL = """
SELECT log_id, dataset_name, file_or_source, status, total_rows, ingested_at FROM ingestion_log ORDER BY log_id DESC LIMIT 5
"""

FAILURE_BREAKDOWN_SQL = """
(SELECT 'message' AS kind, error_msg, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, count(*) AS failures
 FROM fetch_failures GROUP BY error_msg ORDER BY failures DESC, error_msg LIMIT 10)
UNION ALL
(SELECT 'period', CAST(NULL AS VARCHAR), year, month, count(*) FROM fetch_failures WHERE year IS NOT NULL GROUP BY year, month)
"""


def _quality() -> tuple[str, str, str]:
    from tidewater.plans.countries_sql import COUNTRY_DIMENSION_LOAD_SQL
    from tidewater.plans.customs_sql import CUSTOMS_COUNTRY_FACTS_SQL, CUSTOMS_HS_DIMENSION_SQL, CUSTOMS_SYNC_RESTATE_SQL
    from tidewater.plans.exports_sql import EXPORT_HISTORY_LOAD_SQL
    from tidewater.plans.fx_sql import DIM_CURRENCY_BUILD_SQL, FX_HISTORY_LOAD_SQL, FX_MONTHLY_INGEST_SQL
    from tidewater.plans.prices_sql import DIM_PRODUCT_BUILD_SQL, PRICE_HISTORY_BACKFILL_SQL
    from tidewater.plans.tariffs_sql import HS11_DIMENSION_BUILD_SQL

    sanity = f"""
WITH fx AS ({FX_MONTHLY_INGEST_SQL}), p AS ({PRICE_HISTORY_BACKFILL_SQL}), d AS ({DIM_PRODUCT_BUILD_SQL}),
v AS (
  SELECT 'fx_all_null' AS rule, (SELECT count(*) FROM fx WHERE buying_sight_bill IS NULL AND buying_transfer IS NULL AND selling IS NULL) AS violations
  UNION ALL SELECT 'price_inverted', (SELECT count(*) FROM p WHERE price_min > price_max)
  UNION ALL SELECT 'price_orphan', (SELECT count(*) FROM p WHERE product_id NOT IN (SELECT product_id FROM d))
)
SELECT rule, violations, violations = 0 AS passed FROM v
"""
    orphans = f"""
WITH p AS ({PRICE_HISTORY_BACKFILL_SQL}), d AS ({DIM_PRODUCT_BUILD_SQL}), c AS ({CUSTOMS_COUNTRY_FACTS_SQL}),
hs AS ({CUSTOMS_HS_DIMENSION_SQL}), e AS ({EXPORT_HISTORY_LOAD_SQL}), k AS ({COUNTRY_DIMENSION_LOAD_SQL}),
v AS (
  SELECT 'price_product' AS check_name, (SELECT count(*) FROM p WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.product_id = p.product_id)) AS orphans
  UNION ALL SELECT 'customs_hs', (SELECT count(*) FROM c WHERE NOT EXISTS (SELECT 1 FROM hs WHERE hs.hs_11_code = c.hs_code || c.stat_code))
  UNION ALL SELECT 'export_country', (SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.country_code = e.country_code))
)
SELECT check_name, orphans, orphans = 0 AS passed FROM v
"""
    counts = f"""
SELECT 'dim_currency' AS table_name, (SELECT count(*) FROM ({DIM_CURRENCY_BUILD_SQL})) AS row_count
UNION ALL SELECT 'fact_daily_exchange_rate', (SELECT count(*) FROM ({FX_HISTORY_LOAD_SQL}))
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({DIM_PRODUCT_BUILD_SQL}))
UNION ALL SELECT 'fact_daily_product_price', (SELECT count(*) FROM ({PRICE_HISTORY_BACKFILL_SQL}))
UNION ALL SELECT 'dim_hs11_code', (SELECT count(*) FROM ({HS11_DIMENSION_BUILD_SQL}))
UNION ALL SELECT 'fact_food_export', (SELECT count(*) FROM ({EXPORT_HISTORY_LOAD_SQL}))
UNION ALL SELECT 'dim_country', (SELECT count(*) FROM ({COUNTRY_DIMENSION_LOAD_SQL}))
UNION ALL SELECT 'fact_trade', (SELECT count(*) FROM ({CUSTOMS_SYNC_RESTATE_SQL}))
"""
    return sanity, orphans, counts


# Rule violations of the loaded facts, each with a pass flag.
# Orphan fact rows per fact and key.
# Row count per built table.
MEASURE_SANITY_CHECKS_SQL, ORPHAN_FACT_COUNT_SQL, WAREHOUSE_ROW_COUNTS_SQL = _quality()
