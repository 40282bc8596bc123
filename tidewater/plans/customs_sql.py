"""Plain SQL of the customs jobs for DuckDB over the raw tables, used by tests."""

from tidewater.plans.exports_sql import strip_sql


def _clean(c: str, n: int | None = None) -> str:
    s = strip_sql(c)
    body = f"CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'n/a') THEN NULL ELSE {s} END"
    return f"substr({body}, 1, {n})" if n else body


def _pad(c: str, n: int) -> str:
    return f"lpad(regexp_replace(split_part(coalesce({c}, ''), '.', 1), '[^0-9]', '', 'g'), {n}, '0')"


_YEAR = f"CAST(trunc(try_cast({_clean('year_text')} AS DECIMAL(38,10))) AS INTEGER)"
_MONTH_TXT = _clean("month_text")

# Every customs line conformed, with its fact name and reject reason.
CUSTOMS_MAPPED_SQL = f"""
WITH base AS (
  SELECT *, regexp_extract(dataset_id, '_(country|transport|port|office)$', 1) AS fact,
    CASE WHEN {_YEAR} > 2400 THEN {_YEAR} - 543 ELSE {_YEAR} END AS period_year,
    CASE WHEN {_MONTH_TXT} IS NULL THEN 1 ELSE CAST(trunc(try_cast({_MONTH_TXT} AS DECIMAL(38,10))) AS INTEGER) END AS period_month
  FROM customs_lines
)
SELECT dataset_id, source_file, line_no, file_md5, landed_at, trade_type, fact, period_year, period_month,
  CASE WHEN fact = '' THEN 'unknown_dataset' WHEN period_year IS NULL THEN 'bad_year'
       WHEN period_month IS NULL OR period_month NOT BETWEEN 1 AND 12 THEN 'bad_month' END AS reject_reason,
  {_pad('hs8_text', 8)} AS hs_code,
  {_pad('stat_code', 3)} AS stat_code,
  coalesce({_clean('unit_text', 10)}, '') AS unit_code,
  CAST(try_cast(replace({strip_sql('quantity_text')}, ',', '') AS DECIMAL(38,10)) AS DECIMAL(18,4)) AS quantity,
  coalesce(CAST(try_cast(replace({strip_sql('value_thb_text')}, ',', '') AS DECIMAL(38,10)) AS DECIMAL(20,2)), 0) AS value_thb,
  coalesce({_clean('country_code', 10)}, 'UNKNOWN') AS country_code,
  coalesce(CAST(trunc(try_cast({_clean('transport_code')} AS DECIMAL(38,10))) AS INTEGER), 0) AS transport_code,
  coalesce({_clean('transport_name')}, 'ไม่ระบุ') AS transport_name,
  coalesce({_clean('port_name')}, 'ไม่ระบุ') AS port_name,
  CASE WHEN fact = 'office' THEN coalesce({_clean('office_name')}, 'ไม่ระบุ') ELSE {_clean('office_name')} END AS office_name
FROM base
"""

CUSTOMS_COUNTRY_FACTS_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL})
SELECT source_file, line_no, make_date(period_year, period_month, 1) AS period_date, period_year, period_month, trade_type,
       country_code, hs_code, stat_code, unit_code, quantity, value_thb
FROM m WHERE reject_reason IS NULL AND fact = 'country'
"""

CUSTOMS_BATCH_SCOPE_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL}), a AS (SELECT * FROM m WHERE reject_reason IS NULL),
f AS (SELECT source_file, count(DISTINCT period_month) AS months, min(period_month) AS only_month FROM a GROUP BY ALL)
SELECT a.source_file, a.period_year, min(a.dataset_id) AS dataset_id, min(a.trade_type) AS trade_type,
       CASE WHEN any_value(f.months) = 1 THEN any_value(f.only_month) END AS scope_month
FROM a JOIN f USING (source_file) GROUP BY a.source_file, a.period_year
"""

# Replay of the restatement, file by file in landing order, as a correlated NOT EXISTS:
# a line survives unless a later file of the same fact covers its trade type and period.
CUSTOMS_SYNC_RESTATE_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL}), a AS (SELECT * FROM m WHERE reject_reason IS NULL),
files AS (SELECT source_file, min(fact) AS fact, min(trade_type) AS trade_type, min(landed_at) AS landed_at FROM m GROUP BY ALL),
scope AS ({CUSTOMS_BATCH_SCOPE_SQL})
SELECT a.fact, a.source_file, a.line_no, make_date(a.period_year, a.period_month, 1) AS period_date, a.trade_type,
  CASE WHEN a.fact = 'country' THEN a.country_code END AS country_code,
  CASE WHEN a.fact = 'transport' THEN a.transport_code END AS transport_code,
  CASE WHEN a.fact = 'port' THEN a.port_name END AS port_name,
  CASE WHEN a.fact IN ('port', 'office') THEN a.office_name END AS office_name,
  a.hs_code, a.stat_code, a.quantity, a.value_thb
FROM a JOIN files fa ON fa.source_file = a.source_file
WHERE NOT EXISTS (
  SELECT 1 FROM scope s JOIN files fb ON fb.source_file = s.source_file
  WHERE fb.fact = fa.fact AND fb.trade_type = fa.trade_type AND s.period_year = a.period_year
    AND (s.scope_month IS NULL OR s.scope_month = a.period_month)
    AND (fb.landed_at > fa.landed_at OR (fb.landed_at = fa.landed_at AND fb.source_file > fa.source_file))
)
"""

CUSTOMS_CHANGED_FILES_SQL = """
WITH landed AS (SELECT DISTINCT source_file, file_md5 FROM customs_lines),
last AS (
  SELECT file_or_source AS source_file, arg_max_null(file_hash, (ingested_at, log_id)) AS last_logged_hash
  FROM ingestion_log WHERE status = 'SUCCESS' AND total_rows > 0 GROUP BY ALL
)
SELECT l.source_file, l.file_md5, last.last_logged_hash,
  CASE WHEN last.source_file IS NULL THEN 'new'
       WHEN lower(last.last_logged_hash) IS NOT DISTINCT FROM lower(l.file_md5) THEN 'unchanged' ELSE 'restated' END AS status
FROM landed l LEFT JOIN last USING (source_file)
"""

_AXIS_BASE = "source_file, line_no, make_date(period_year, period_month, 1) AS period_date, trade_type"
_AXIS_TAIL = "hs_code, stat_code, unit_code, quantity, value_thb"

CUSTOMS_TRANSPORT_FACTS_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL})
SELECT {_AXIS_BASE}, transport_code, transport_name, {_AXIS_TAIL} FROM m WHERE reject_reason IS NULL AND fact = 'transport'
"""

CUSTOMS_PORT_FACTS_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL})
SELECT {_AXIS_BASE}, port_name, office_name, {_AXIS_TAIL} FROM m WHERE reject_reason IS NULL AND fact = 'port'
"""

CUSTOMS_OFFICE_FACTS_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL})
SELECT {_AXIS_BASE}, office_name, {_AXIS_TAIL} FROM m WHERE reject_reason IS NULL AND fact = 'office'
"""

CUSTOMS_TRADE_FLOW_TOTALS_SQL = f"""
WITH r AS ({CUSTOMS_SYNC_RESTATE_SQL}),
names AS (SELECT * FROM (VALUES ('country'), ('transport'), ('port'), ('office')) t(fact)),
a AS (
  SELECT fact, count(*) AS n, min(year(period_date)) AS y0, max(year(period_date)) AS y1,
         sum(value_thb) FILTER (WHERE trade_type = 'IMPORT') AS imp, sum(value_thb) FILTER (WHERE trade_type = 'EXPORT') AS exp
  FROM r GROUP BY fact
)
SELECT names.fact, CAST(coalesce(n, 0) AS BIGINT) AS row_count, CAST(y0 AS INTEGER) AS first_year, CAST(y1 AS INTEGER) AS last_year,
       CAST(coalesce(imp, 0) AS DECIMAL(38,2)) AS import_value_thb, CAST(coalesce(exp, 0) AS DECIMAL(38,2)) AS export_value_thb
FROM names LEFT JOIN a USING (fact)
"""

CUSTOMS_CHAPTER_BALANCE_SQL = f"""
WITH r AS ({CUSTOMS_SYNC_RESTATE_SQL}),
a AS (
  SELECT substr(hs_code, 1, 2) AS chapter, CAST(year(period_date) AS INTEGER) AS year,
         CAST(coalesce(sum(value_thb) FILTER (WHERE trade_type = 'IMPORT'), 0) AS DECIMAL(38,2)) AS import_value_thb,
         CAST(coalesce(sum(value_thb) FILTER (WHERE trade_type = 'EXPORT'), 0) AS DECIMAL(38,2)) AS export_value_thb
  FROM r WHERE fact = 'country' GROUP BY ALL
)
SELECT chapter, year, import_value_thb, export_value_thb, CAST(export_value_thb - import_value_thb AS DECIMAL(38,2)) AS balance_thb FROM a
"""

CUSTOMS_AXIS_DIMS_SQL = f"""
WITH m AS (SELECT * FROM ({CUSTOMS_MAPPED_SQL}) WHERE reject_reason IS NULL)
SELECT 'transport' AS dim, transport_code, arg_min(transport_name, (source_file, line_no)) AS transport_name,
       CAST(NULL AS VARCHAR) AS port_name, CAST(NULL AS VARCHAR) AS office_name
FROM m WHERE fact = 'transport' AND transport_code > 0 GROUP BY transport_code
UNION ALL
SELECT DISTINCT 'port', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), port_name, office_name FROM m WHERE fact = 'port'
UNION ALL
SELECT DISTINCT 'office', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), office_name FROM m WHERE fact = 'office'
"""

CUSTOMS_HS_FROM_FACTS_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL.replace("FROM base", ", " + _clean("desc_th", 500) + " AS desc_th, " + _clean("desc_en", 500) + " AS desc_en FROM base")}),
c AS (SELECT * FROM m WHERE reject_reason IS NULL AND fact = 'country' AND (desc_th IS NOT NULL OR desc_en IS NOT NULL))
SELECT hs_code || stat_code AS hs_11_code,
  arg_min_null(hs_code, (desc_th IS NULL, source_file, line_no)) AS hs_8_code,
  arg_min_null(stat_code, (desc_th IS NULL, source_file, line_no)) AS stat_code,
  arg_min_null(desc_th, (desc_th IS NULL, source_file, line_no)) AS desc_11_th,
  arg_min_null(desc_en, (desc_th IS NULL, source_file, line_no)) AS desc_11_en,
  arg_min_null(unit_code, (desc_th IS NULL, source_file, line_no)) AS unit_code
FROM c GROUP BY hs_code || stat_code
"""


def _mtext(c: str) -> str:
    return _clean(c, 500)


_MASTER = f"""
SELECT {_pad('hs_11_digit', 11)} AS hs_11_code, {_pad('hs_8_digit', 8)} AS hs_8_code, {_pad('hs_4_digit', 4)} AS hs_4_code,
  {_pad('hs_2_digit', 2)} AS hs_2_code, {_mtext('desc_11_th')} AS desc_11_th, {_mtext('desc_11_en')} AS desc_11_en,
  {_mtext('desc_8_th')} AS desc_8_th, {_mtext('desc_8_en')} AS desc_8_en, {_mtext('desc_4_en')} AS desc_4_en,
  {_mtext('desc_2_en')} AS desc_2_en, line_no
FROM hs_master
"""

# Master members, then fact codes inheriting from their 8-digit (else 4/2-digit) prefix.
CUSTOMS_HS_DIMENSION_SQL = f"""
WITH m AS ({_MASTER}),
members AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hs_11_code ORDER BY line_no) AS rn FROM m) WHERE rn = 1
),
by8 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hs_8_code ORDER BY line_no) AS rn FROM m) WHERE rn = 1),
by4 AS (SELECT hs_4_code, arg_min_null(desc_4_en, line_no) AS desc_4_en FROM m GROUP BY hs_4_code),
by2 AS (SELECT hs_2_code, arg_min_null(desc_2_en, line_no) AS desc_2_en FROM m GROUP BY hs_2_code),
facts AS (SELECT DISTINCT hs_code || stat_code AS hs_11_code FROM ({CUSTOMS_MAPPED_SQL}) WHERE reject_reason IS NULL AND fact = 'country'),
new AS (SELECT hs_11_code FROM facts WHERE hs_11_code NOT IN (SELECT hs_11_code FROM members))
SELECT hs_11_code, hs_8_code, substr(hs_11_code, 9, 3) AS stat_code, hs_4_code, hs_2_code, desc_11_th, desc_11_en, desc_8_th, desc_8_en, desc_4_en, desc_2_en
FROM members
UNION ALL
SELECT n.hs_11_code, b.hs_8_code, substr(n.hs_11_code, 9, 3), b.hs_4_code, b.hs_2_code, b.desc_8_th, b.desc_8_en, b.desc_8_th, b.desc_8_en, b.desc_4_en, b.desc_2_en
FROM new n JOIN by8 b ON b.hs_8_code = substr(n.hs_11_code, 1, 8)
UNION ALL
SELECT n.hs_11_code, substr(n.hs_11_code, 1, 8), substr(n.hs_11_code, 9, 3), substr(n.hs_11_code, 1, 4), substr(n.hs_11_code, 1, 2),
  NULL, NULL, NULL, NULL, b4.desc_4_en, b2.desc_2_en
FROM new n LEFT JOIN by4 b4 ON b4.hs_4_code = substr(n.hs_11_code, 1, 4) LEFT JOIN by2 b2 ON b2.hs_2_code = substr(n.hs_11_code, 1, 2)
WHERE substr(n.hs_11_code, 1, 8) NOT IN (SELECT hs_8_code FROM by8)
"""

TOP_EXPORT_COMMODITIES_SQL = f"""
WITH r AS ({CUSTOMS_SYNC_RESTATE_SQL}), d AS ({CUSTOMS_HS_DIMENSION_SQL}),
t AS (SELECT hs_code, CAST(sum(value_thb) AS DECIMAL(38,2)) AS export_value_thb FROM r WHERE fact = 'country' AND trade_type = 'EXPORT' GROUP BY hs_code),
x AS (SELECT hs_8_code, arg_min_null(desc_8_th, hs_11_code) AS desc_8_th FROM d GROUP BY hs_8_code)
SELECT CAST(row_number() OVER (ORDER BY export_value_thb DESC, hs_code) AS INTEGER) AS rank, hs_code, x.desc_8_th, export_value_thb
FROM t LEFT JOIN x ON x.hs_8_code = t.hs_code ORDER BY export_value_thb DESC, hs_code LIMIT 5
"""

CUSTOMS_PORT_OFFICE_KEYS_SQL = f"""
WITH d AS ({CUSTOMS_AXIS_DIMS_SQL}),
ports AS (SELECT port_name, office_name FROM d WHERE dim = 'port'),
offices AS (SELECT office_name FROM d WHERE dim = 'office' UNION SELECT office_name FROM ports WHERE office_name IS NOT NULL),
oid AS (SELECT office_name, CAST(row_number() OVER (ORDER BY office_name) AS BIGINT) AS office_id FROM offices),
pid AS (SELECT *, CAST(row_number() OVER (ORDER BY port_name, office_name NULLS FIRST) AS BIGINT) AS port_id FROM ports)
SELECT port_id, port_name, pid.office_name, oid.office_id FROM pid LEFT JOIN oid ON oid.office_name = pid.office_name
"""

CUSTOMS_LINE_REJECTS_SQL = f"""
SELECT dataset_id, source_file, line_no, reject_reason FROM ({CUSTOMS_MAPPED_SQL}) WHERE reject_reason IS NOT NULL
"""

# The stream's final rows: the restatement over every landed file.
CUSTOMS_NEW_FILE_STREAM_SQL = f"""
SELECT fact, source_file, line_no, period_date, trade_type, hs_code, value_thb FROM ({CUSTOMS_SYNC_RESTATE_SQL})
"""

CUSTOMS_AUDIT_ENTRIES_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL}), ch AS ({CUSTOMS_CHANGED_FILES_SQL}), sc AS ({CUSTOMS_BATCH_SCOPE_SQL}),
files AS (SELECT source_file, min(dataset_id) AS dataset_id, min(file_md5) AS file_hash, min(trade_type) AS trade_type FROM m GROUP BY ALL),
acc AS (SELECT source_file, count(*) AS n, CAST(sum(value_thb) AS DECIMAL(20,2)) AS v FROM m WHERE reject_reason IS NULL GROUP BY ALL),
s AS (SELECT source_file, arg_min(period_year, period_year) AS y, arg_min_null(scope_month, period_year) AS mo FROM sc GROUP BY ALL)
SELECT f.dataset_id, f.source_file, f.file_hash, f.trade_type, CAST(s.y AS INTEGER) AS period_year, CAST(s.mo AS INTEGER) AS period_month,
  CAST(coalesce(acc.n, 0) AS BIGINT) AS rows_loaded, coalesce(acc.v, 0) AS total_value_thb,
  CASE WHEN coalesce(acc.n, 0) > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
  CASE WHEN coalesce(acc.n, 0) = 0 THEN 'no accepted lines in file' END AS message
FROM files f JOIN ch USING (source_file) LEFT JOIN acc USING (source_file) LEFT JOIN s USING (source_file)
WHERE ch.status IN ('new', 'restated')
"""

# Landed files whose name carries a Buddhist year within two years before to one after
# the newest landing's year (as yyyy, or yy followed by a month).
CUSTOMS_ROLLING_WINDOW_FILES_SQL = """
WITH f AS (SELECT DISTINCT source_file FROM customs_lines),
b AS (SELECT year(max(landed_at)) + 543 AS y FROM customs_lines),
t AS (
  SELECT source_file, unnest(regexp_extract_all(regexp_extract(source_file, '([^/]*)$', 1), '(\\d+)')) AS tok FROM f
),
c AS (
  SELECT source_file,
    greatest(
      CASE WHEN CAST(tok AS INTEGER) BETWEEN b.y - 2 AND b.y + 1 THEN CAST(tok AS INTEGER) END,
      CASE WHEN CAST(substr(tok, 3, 2) AS INTEGER) BETWEEN 1 AND 12
            AND (b.y - 2) + ((CAST(substr(tok, 1, 2) AS INTEGER) - (b.y - 2) % 100 + 100) % 100) <= b.y + 1
           THEN (b.y - 2) + ((CAST(substr(tok, 1, 2) AS INTEGER) - (b.y - 2) % 100 + 100) % 100) END
    ) AS cand
  FROM t, b WHERE length(tok) = 4
)
SELECT source_file, CAST(max(cand) AS INTEGER) AS matched_year_be FROM c GROUP BY source_file HAVING max(cand) IS NOT NULL
"""

CUSTOMS_SUPERSEDED_LINES_SQL = f"""
WITH m AS ({CUSTOMS_MAPPED_SQL}), a AS (SELECT * FROM m WHERE reject_reason IS NULL),
p AS (SELECT source_file, fact, trade_type, period_year, period_month, min(landed_at) AS landed_at, count(*) AS lines FROM a GROUP BY ALL),
sc AS ({CUSTOMS_BATCH_SCOPE_SQL}),
cov AS (
  SELECT f.fact, sc.trade_type, sc.period_year, mo.m AS period_month, f.landed_at, sc.source_file
  FROM sc JOIN (SELECT DISTINCT source_file, fact, landed_at FROM p) f USING (source_file)
  JOIN (SELECT unnest(range(1, 13)) AS m) mo ON sc.scope_month IS NULL OR sc.scope_month = mo.m
),
w AS (SELECT fact, trade_type, period_year, period_month, arg_max(source_file, (landed_at, source_file)) AS winner FROM cov GROUP BY ALL)
SELECT p.source_file, p.fact, CAST(p.period_year AS INTEGER) AS period_year, CAST(p.period_month AS INTEGER) AS period_month,
       CAST(p.lines AS BIGINT) AS lines, w.winner AS superseded_by
FROM p JOIN w USING (fact, trade_type, period_year, period_month) WHERE w.winner <> p.source_file
"""
