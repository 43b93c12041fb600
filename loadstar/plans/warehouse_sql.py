"""Reference SQL for the warehouse jobs, in DuckDB's dialect.

Each constant states what a job's written table holds afterwards, computed
directly from the source tables registered as views.
"""

SNAPSHOT_LOAD_SQL = """
SELECT *, '20241110' AS etl_date FROM order_master
WHERE modified_time IS NOT NULL AND modified_time < '20241110'
"""

SNAPSHOT_LOAD_TABLES_SQL = """
SELECT 'order_master' AS table_name, count(*) AS n_rows, min(modified_time) AS min_time, max(modified_time) AS max_time
FROM order_master WHERE modified_time < '20241110'
UNION ALL
SELECT 'order_detail', count(*), min(modified_time), max(modified_time)
FROM order_detail WHERE modified_time < '20241110'
"""

SNAPSHOT_LOAD_COLUMNS_SQL = """
SELECT *, '20241110' AS etl_date FROM coupon_use
WHERE get_time < '20241110' AND used_time < '20241110' AND pay_time < '20241110'
"""

CREATE_INSERT_SQL = "SELECT CAST(name_id AS INTEGER) AS id, name FROM name_pool"

DYNAMIC_PARTITION_SQL = "SELECT *, modified_time AS part_day FROM order_master"

# Landing lines split on tabs: a lenient 32-bit id, '\N' as NULL, missing fields
# NULL, an empty line all NULL; day and hour from the path.
_LANDING = r"""
WITH s AS (
  SELECT file_path, line, string_split(line, chr(9)) AS f FROM visit_lines),
p AS (
  SELECT
    CASE WHEN line <> '' AND regexp_full_match(NULLIF(f[1], '\N'), '[+-]?[0-9]+')
         THEN TRY_CAST(f[1] AS INTEGER) END AS id,
    CASE WHEN line <> '' THEN NULLIF(f[2], '\N') END AS name,
    CASE WHEN line <> '' THEN NULLIF(f[3], '\N') END AS location,
    NULLIF(regexp_extract(file_path, '(?:^|/)day=([^/]*)', 1), '') AS day,
    NULLIF(regexp_extract(file_path, '(?:^|/)hour=([^/]*)', 1), '') AS hour
  FROM s)
"""

LOAD_PARTITION_SQL = _LANDING + "SELECT id, name, location, day, hour FROM p"

PARTITION_MAINTENANCE_SQL = _LANDING + """
SELECT id, name, location, day FROM p WHERE day IS DISTINCT FROM '20241107'
UNION ALL
SELECT id, name, location, '20241107' FROM p WHERE day = '20241106'
"""

OVERWRITE_TWO_LEVEL_SQL = _LANDING + """
SELECT id, name, location, day, hour FROM p WHERE NOT (day = '20241106' AND hour = '01')
  OR day IS NULL OR hour IS NULL
UNION ALL
SELECT id, name, location, '20241106', '01' FROM p WHERE day = '20241106'
"""

VISIT_LINES_VALIDATE_SQL = r"""
WITH s AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM visit_lines),
c AS (
  SELECT *,
    CASE WHEN line = '' THEN 'empty'
         WHEN len(f) <> 3 THEN 'field_count'
         WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_id'
         ELSE 'ok' END AS status
  FROM s)
SELECT file_path, line_no, status,
       CASE WHEN status = 'ok' THEN TRY_CAST(f[1] AS INTEGER) END AS id,
       CASE WHEN status = 'ok' THEN NULLIF(f[2], '\N') END AS name,
       CASE WHEN status = 'ok' THEN NULLIF(f[3], '\N') END AS location,
       NULLIF(regexp_extract(file_path, '(?:^|/)day=([^/]*)', 1), '') AS day,
       NULLIF(regexp_extract(file_path, '(?:^|/)hour=([^/]*)', 1), '') AS hour
FROM c
"""

# Day k loads rows after the cursor and up to day k; the cursor before day k is
# the greatest change day up to day k - 1 (before the snapshot cutoff for day 1).
DAILY_INCREMENT_REPLAY_SQL = """
WITH o AS (SELECT modified_time AS mt FROM order_master WHERE modified_time IS NOT NULL),
d AS (SELECT k AS step, '202411' || lpad(CAST(greatest(k, 1) AS VARCHAR), 2, '0') AS day FROM range(0, 19) t(k)),
s AS (
  SELECT step, day,
         CASE WHEN step = 0 THEN NULL
              WHEN step = 1 THEN (SELECT max(mt) FROM o WHERE mt < '20241101')
              ELSE (SELECT max(mt) FROM o WHERE mt <= '202411' || lpad(CAST(step - 1 AS VARCHAR), 2, '0')) END
           AS cursor_before
  FROM d)
SELECT CAST(step AS INTEGER) AS step, day AS etl_date, cursor_before,
       CASE WHEN step = 0 THEN (SELECT count(*) FROM o WHERE mt < '20241101')
            ELSE (SELECT count(*) FROM o WHERE (s.cursor_before IS NULL OR mt > s.cursor_before) AND mt <= s.day)
       END AS n_rows
FROM s
"""

_SMALLEST_ORDER = """id, order_sn NULLS FIRST, customer_id NULLS FIRST, name NULLS FIRST, city NULLS FIRST,
    order_status NULLS FIRST, order_money NULLS FIRST, shipping_fee NULLS FIRST, create_time NULLS FIRST"""

ORDER_HISTORY_SQL = f"""
WITH c AS (
  SELECT * FROM ods_order_master
  UNION ALL
  SELECT *, '20241118' AS etl_date FROM order_master WHERE modified_time IS NOT NULL),
v AS (
  SELECT *, row_number() OVER (PARTITION BY id, modified_time
                               ORDER BY etl_date DESC NULLS LAST, {_SMALLEST_ORDER}) AS rn FROM c)
SELECT * EXCLUDE (rn), lead(modified_time) OVER (PARTITION BY id ORDER BY modified_time NULLS FIRST) AS valid_to
FROM v WHERE rn = 1
"""

ORDER_WIDE_TABLE_SQL = f"""
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_time DESC NULLS LAST, etl_date DESC NULLS LAST,
                                 {_SMALLEST_ORDER}) AS rn FROM ods_order_master) WHERE rn = 1),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_time DESC NULLS LAST, etl_date DESC NULLS LAST,
        order_sn NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST, product_cnt NULLS FIRST,
        product_price NULLS FIRST) AS rn FROM ods_order_detail) WHERE rn = 1)
SELECT l.id AS line_id, l.order_sn, l.product_id, l.product_name, l.product_cnt, l.product_price,
       l.product_cnt * l.product_price AS line_amount, o.id AS order_id, o.customer_id, o.city, o.order_status,
       o.create_time
FROM l LEFT JOIN o ON o.order_sn = l.order_sn
  AND o.id = (SELECT min(id) FROM o AS same WHERE same.order_sn = l.order_sn)
"""
