"""Plain SQL of the price jobs for DuckDB over the raw tables, used by tests."""

from tidewater.plans.exports_sql import strip_sql

_DATE = f"split_part(split_part({strip_sql('price_date')}, 'T', 1), ' ', 1)"
_PID = f"""CASE WHEN {strip_sql('product_id')} = '' OR lower({strip_sql('product_id')}) IN ('nan', 'none', 'null', 'n/a') THEN NULL
          ELSE substr(upper({strip_sql('product_id')}), 1, 20) END"""

# Lines conformed by the backfill's cleaning rules.
PRICE_LINES_CONFORMED_SQL = f"""
SELECT source_file, line_no, price_date AS raw_price_date, product_id AS raw_product_id,
  CAST(coalesce(try_strptime({_DATE}, '%Y-%m-%d'), try_strptime({_DATE}, '%d/%m/%Y'),
                try_strptime({_DATE}, '%Y/%m/%d'), try_strptime({_DATE}, '%d-%m-%Y')) AS DATE) AS price_date,
  {_PID} AS product_id,
  CAST(try_cast({strip_sql('price_min')} AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS price_min,
  CAST(try_cast({strip_sql('price_max')} AS DECIMAL(38,10)) AS DECIMAL(10,2)) AS price_max
FROM price_lines
"""

PRICE_HISTORY_BACKFILL_SQL = f"""
WITH c AS ({PRICE_LINES_CONFORMED_SQL}),
last AS (
  SELECT price_date, product_id, arg_max((price_min, price_max), (source_file, line_no)) AS band
  FROM c WHERE price_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
b AS (SELECT price_date, product_id, band[1] AS lo, band[2] AS hi FROM last),
s AS (
  SELECT price_date, product_id,
    CASE WHEN lo > hi THEN hi ELSE lo END AS price_min,
    CASE WHEN lo > hi THEN lo ELSE hi END AS price_max
  FROM b
)
SELECT price_date, product_id, price_min, price_max,
  CAST(CASE WHEN price_min IS NOT NULL AND price_max IS NOT NULL THEN round_even((price_min + price_max) * CAST(0.5 AS DECIMAL(2,1)), 2)
       ELSE coalesce(price_min, price_max) END AS DECIMAL(10,2)) AS price_avg
FROM s
"""

PRICE_ROW_REJECTS_SQL = f"""
WITH c AS ({PRICE_LINES_CONFORMED_SQL})
SELECT source_file, line_no, raw_price_date AS price_date, raw_product_id AS product_id,
  CASE WHEN price_date IS NULL AND product_id IS NULL THEN 'both' WHEN price_date IS NULL THEN 'bad_date' ELSE 'no_product' END AS reason
FROM c WHERE price_date IS NULL OR product_id IS NULL
"""

PRICE_FACT_COVERAGE_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL})
SELECT count(*) AS row_count, min(price_date) AS first_date, max(price_date) AS last_date,
       count(DISTINCT price_date) AS distinct_dates, count(DISTINCT product_id) AS distinct_products FROM f
"""

PRICE_MONTHLY_STATS_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL})
SELECT product_id, CAST(date_trunc('month', price_date) AS DATE) AS month_start, count(*) AS days,
       count(price_avg) AS priced_days, avg(CAST(price_avg AS DOUBLE)) AS mean_avg, min(price_avg) AS min_avg, max(price_avg) AS max_avg
FROM f GROUP BY ALL
"""


def _txt(c: str, n: int) -> str:
    s = strip_sql(c)
    return f"substr(CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'n/a') THEN NULL ELSE {s} END, 1, {n})"


_PRODUCT_FIELDS = f"""{_PID} AS product_id, {_txt('product_name', 255)} AS product_name, {_txt('category_name', 100)} AS category_name,
  {_txt('group_name', 100)} AS group_name, {_txt('unit', 50)} AS unit"""

DIM_PRODUCT_BUILD_SQL = f"""
WITH m AS (SELECT {_PRODUCT_FIELDS}, line_no FROM product_master),
mf AS (SELECT product_id, arg_min((product_name, category_name, group_name, unit), line_no) AS v FROM m
       WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id),
p AS (SELECT {_PRODUCT_FIELDS}, source_file, line_no FROM price_lines),
pf AS (SELECT product_id, arg_min((product_name, category_name, group_name, unit), (source_file, line_no)) AS v FROM p
       WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id)
SELECT product_id, v[1] AS product_name, v[2] AS category_name, v[3] AS group_name, v[4] AS unit FROM mf
UNION ALL
SELECT product_id, v[1], v[2], v[3], v[4] FROM pf WHERE product_id NOT IN (SELECT product_id FROM mf)
"""

PRODUCT_GROUP_TOP_SQL = f"""
WITH d AS ({DIM_PRODUCT_BUILD_SQL}),
c AS (SELECT category_name, group_name, count(*) AS products FROM d GROUP BY ALL)
SELECT coalesce(category_name, 'Other') AS category_name, coalesce(group_name, 'Other') AS group_name, products
FROM c ORDER BY products DESC, 1, 2 LIMIT 10
"""

PRICE_DATE_RANGE_SELECT_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL})
SELECT price_date, product_id, price_avg, strftime(price_date, '%d %b %Y') AS date_label
FROM f WHERE price_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
"""

PRICE_NEXT_PERIOD_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL}),
s AS (SELECT coalesce(CAST(date_trunc('month', max(price_date)) + INTERVAL 1 MONTH AS DATE), DATE '2026-07-01') AS period_start FROM f)
SELECT period_start, CAST(last_day(period_start) AS DATE) AS period_end FROM s
"""

PRODUCT_FETCH_ROUTES_SQL = f"""
SELECT product_id, CASE WHEN starts_with(product_id, 'P') THEN 1 ELSE 2 END AS product_type, substr(product_id, 1, 3) || '000' AS group_id
FROM ({DIM_PRODUCT_BUILD_SQL})
"""

LATEST_PRODUCT_PRICES_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL}), d AS ({DIM_PRODUCT_BUILD_SQL})
SELECT f.price_date, f.product_id, d.product_name, f.price_min, f.price_max, f.price_avg
FROM f JOIN (SELECT * FROM d ORDER BY product_id LIMIT 5) d USING (product_id) ORDER BY f.price_date DESC, f.product_id LIMIT 10
"""

# One row per price_list item of the API's JSON objects.
PRICE_JSON_ROWS_SQL = """
WITH r AS (SELECT response_id, product_id AS req_pid, trim(body) AS b FROM landed_responses WHERE feed = 'price_api' AND http_status = 200),
o AS (SELECT * FROM r WHERE CASE WHEN starts_with(b, '{') AND json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END),
i AS (
  SELECT response_id, req_pid, b, unnest(range(CAST(coalesce(json_array_length(b, '$.price_list'), 0) AS BIGINT))) AS position FROM o
),
x AS (SELECT *, json_extract(b, '$.price_list[' || position || ']') AS item FROM i)
SELECT response_id, CAST(position AS INTEGER) AS position,
  coalesce(json_extract_string(b, '$.product_id'), req_pid) AS product_id,
  json_extract_string(b, '$.product_name') AS product_name,
  json_extract_string(b, '$.category_name') AS category_name,
  json_extract_string(b, '$.group_name') AS group_name,
  coalesce(json_extract_string(b, '$.unit'), '') AS unit,
  CAST(try_strptime(split_part(trim(json_extract_string(item, '$.date')), 'T', 1), '%Y-%m-%d') AS DATE) AS price_date,
  CAST(round_even(try_cast(trim(json_extract_string(item, '$.price_min')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price_min,
  CAST(round_even(try_cast(trim(json_extract_string(item, '$.price_max')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price_max
FROM x
"""

_CELL = r"""replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(
  regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'),
  '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '')"""


def _money(i: int) -> str:
    return f"CASE WHEN cells[{i}] IN ('', '-') THEN NULL ELSE CAST(round_even(try_cast(cells[{i}] AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END"


# Data rows of the portal's HTML tables: Thai dates, band, filled average.
PRICE_HTML_ROWS_SQL = f"""
WITH p AS (
  SELECT response_id, product_id, regexp_extract_all(body, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs FROM landed_responses
  WHERE feed = 'price_portal' AND http_status = 200 AND octet_length(encode(body)) >= 100
),
t AS (SELECT response_id, product_id, unnest(trs) AS tr, unnest(range(len(trs))) AS row_index FROM p),
c AS (
  SELECT response_id, product_id, row_index,
    list_transform(regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1), lambda c: {_CELL}) AS cells
  FROM t WHERE row_index > 0
),
d AS (
  SELECT *, string_split_regex(regexp_replace(cells[1], '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '[\\s\\p{{Z}}]+') AS dp FROM c WHERE len(cells) >= 7
),
v AS (
  SELECT response_id, CAST(row_index AS INTEGER) AS row_index, product_id,
    CASE WHEN len(dp) = 3 THEN CAST(try_strptime(printf('%04d-%02d-%02d', try_cast(dp[3] AS INTEGER) - 543,
      list_position(['ม.ค.', 'ก.พ.', 'มี.ค.', 'เม.ย.', 'พ.ค.', 'มิ.ย.', 'ก.ค.', 'ส.ค.', 'ก.ย.', 'ต.ค.', 'พ.ย.', 'ธ.ค.'], dp[2]),
      try_cast(dp[1] AS INTEGER)), '%Y-%m-%d') AS DATE) END AS price_date,
    cells[2] AS category_name, cells[3] AS product_name, cells[4] AS unit,
    {_money(5)} AS price_min, {_money(6)} AS price_max, {_money(7)} AS avg_cell
  FROM d
)
SELECT response_id, row_index, product_id, price_date, category_name, product_name, unit, price_min, price_max,
  coalesce(avg_cell, CAST(CASE WHEN price_min IS NOT NULL AND price_max IS NOT NULL THEN round_even((price_min + price_max) * CAST(0.5 AS DECIMAL(2,1)), 2)
                               ELSE coalesce(price_min, price_max) END AS DECIMAL(10,2))) AS price_avg
FROM v WHERE price_date IS NOT NULL
"""

PRICE_SOURCE_FALLBACK_SQL = f"""
WITH r AS (
  SELECT *, http_status = 200 AND CASE WHEN feed = 'price_portal' THEN octet_length(encode(body)) >= 100
       ELSE CASE WHEN starts_with(trim(body), '{{') AND json_valid(trim(body)) THEN json_type(trim(body)) = 'OBJECT' ELSE false END END AS ok
  FROM landed_responses WHERE feed IN ('price_portal', 'price_api')
),
req AS (SELECT DISTINCT product_id, from_date, to_date FROM r),
ch AS (
  SELECT product_id, from_date, to_date,
    arg_min(response_id, (attempt, CASE WHEN feed = 'price_portal' THEN 0 ELSE 1 END, response_id)) AS chosen_response_id,
    arg_min(feed, (attempt, CASE WHEN feed = 'price_portal' THEN 0 ELSE 1 END, response_id)) AS chosen_feed
  FROM r WHERE ok GROUP BY ALL
),
n AS (SELECT response_id, count(*) AS n FROM (SELECT response_id FROM ({PRICE_HTML_ROWS_SQL}) UNION ALL SELECT response_id FROM ({PRICE_JSON_ROWS_SQL})) GROUP BY ALL)
SELECT req.product_id, req.from_date, req.to_date, ch.chosen_response_id, ch.chosen_feed,
  CASE WHEN ch.chosen_response_id IS NULL THEN 'error' WHEN coalesce(n.n, 0) > 0 THEN 'rows' ELSE 'empty' END AS outcome
FROM req LEFT JOIN ch ON ch.product_id IS NOT DISTINCT FROM req.product_id AND ch.from_date IS NOT DISTINCT FROM req.from_date AND ch.to_date IS NOT DISTINCT FROM req.to_date
LEFT JOIN n ON n.response_id = ch.chosen_response_id
"""

PRICE_API_UPSERT_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL}),
j AS (SELECT * FROM ({PRICE_JSON_ROWS_SQL})),
c AS (
  SELECT response_id, position, price_date,
    CASE WHEN {strip_sql('product_id')} = '' OR lower({strip_sql('product_id')}) IN ('nan', 'none', 'null', 'n/a') THEN NULL
         ELSE substr(upper({strip_sql('product_id')}), 1, 20) END AS product_id, price_min AS lo, price_max AS hi
  FROM j
),
w AS (
  SELECT price_date, product_id, arg_max((lo, hi), (response_id, position)) AS band FROM c
  WHERE price_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT price_date, product_id,
    CASE WHEN band[1] > band[2] THEN band[2] ELSE band[1] END AS price_min,
    CASE WHEN band[1] > band[2] THEN band[1] ELSE band[2] END AS price_max
  FROM w
),
inc AS (
  SELECT price_date, product_id, price_min, price_max,
    CAST(CASE WHEN price_min IS NOT NULL AND price_max IS NOT NULL THEN round_even((price_min + price_max) * CAST(0.5 AS DECIMAL(2,1)), 2)
         ELSE coalesce(price_min, price_max) END AS DECIMAL(10,2)) AS price_avg FROM s
)
SELECT * FROM inc
UNION ALL
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.price_date = f.price_date AND inc.product_id = f.product_id)
"""

# Chosen answers' rows upserted over the backfill; the latest chosen answer per key wins.
PRICE_MONTHLY_SYNC_SQL = f"""
WITH f AS ({PRICE_HISTORY_BACKFILL_SQL}), ch AS ({PRICE_SOURCE_FALLBACK_SQL}),
rows AS (
  SELECT response_id, row_index AS position, product_id, price_date, price_min, price_max FROM ({PRICE_HTML_ROWS_SQL})
  UNION ALL SELECT response_id, position, product_id, price_date, price_min, price_max FROM ({PRICE_JSON_ROWS_SQL})
),
chosen AS (
  SELECT r.response_id, r.position, substr(upper({strip_sql('r.product_id')}), 1, 20) AS product_id, r.price_date, r.price_min, r.price_max, lr.received_at
  FROM rows r JOIN ch ON ch.chosen_response_id = r.response_id JOIN landed_responses lr ON lr.response_id = r.response_id
  WHERE r.price_date IS NOT NULL
),
dedup AS (SELECT response_id, received_at, product_id, price_date, price_min, price_max, min(position) AS position FROM chosen GROUP BY ALL),
w AS (SELECT price_date, product_id, arg_max((price_min, price_max), (received_at, response_id, position)) AS band FROM dedup GROUP BY ALL),
s AS (
  SELECT price_date, product_id, CASE WHEN band[1] > band[2] THEN band[2] ELSE band[1] END AS price_min,
         CASE WHEN band[1] > band[2] THEN band[1] ELSE band[2] END AS price_max FROM w
),
inc AS (
  SELECT price_date, product_id, price_min, price_max,
    CAST(CASE WHEN price_min IS NOT NULL AND price_max IS NOT NULL THEN round_even((price_min + price_max) * CAST(0.5 AS DECIMAL(2,1)), 2)
         ELSE coalesce(price_min, price_max) END AS DECIMAL(10,2)) AS price_avg FROM s
)
SELECT * FROM inc
UNION ALL
SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.price_date = f.price_date AND inc.product_id = f.product_id)
"""

_OBJ = "CASE WHEN starts_with(trim(body), '{') AND json_valid(trim(body)) THEN json_type(trim(body)) = 'OBJECT' ELSE false END"


def _refresh_text(field: str) -> str:
    v = f"json_extract_string(b, '$.{field}')"
    s = strip_sql(v)
    return f"CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'n/a') THEN NULL ELSE {s} END"


PRODUCT_DIMENSION_REFRESH_SQL = f"""
WITH d AS ({DIM_PRODUCT_BUILD_SQL}),
o AS (
  SELECT response_id, product_id, CASE WHEN {_OBJ} THEN trim(body) END AS b
  FROM landed_responses WHERE feed = 'price_api' AND http_status = 200
),
i AS (
  SELECT response_id, substr(upper({strip_sql("coalesce(json_extract_string(b, '$.product_id'), product_id)")}), 1, 20) AS product_id,
    {_refresh_text('product_name')} AS product_name, {_refresh_text('category_name')} AS category_name,
    {_refresh_text('group_name')} AS group_name, {_refresh_text('unit')} AS unit
  FROM o WHERE b IS NOT NULL
),
n AS (
  SELECT product_id, arg_max(product_name, response_id) FILTER (WHERE product_name IS NOT NULL) AS product_name,
    arg_max(category_name, response_id) FILTER (WHERE category_name IS NOT NULL) AS category_name,
    arg_max(group_name, response_id) FILTER (WHERE group_name IS NOT NULL) AS group_name,
    arg_max(unit, response_id) FILTER (WHERE unit IS NOT NULL) AS unit
  FROM i WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT d.product_id, coalesce(n.product_name, d.product_name) AS product_name, coalesce(n.category_name, d.category_name) AS category_name,
  coalesce(n.group_name, d.group_name) AS group_name, coalesce(n.unit, d.unit) AS unit
FROM d LEFT JOIN n USING (product_id)
UNION ALL
SELECT product_id, product_name, category_name, group_name, unit FROM n
WHERE product_name IS NOT NULL AND product_id NOT IN (SELECT product_id FROM d)
"""
