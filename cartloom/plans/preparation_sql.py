"""DuckDB SQL equivalents of the plans in :mod:`cartloom.plans.preparation`."""

from cartloom.plans.shared_sql import CATALOG, CLEAN_LINES, MASTER_LINES, TIME_FEATURES

MASTER_PRIOR = f"""
WITH {MASTER_LINES}, {CATALOG}
SELECT * FROM master_lines LEFT JOIN catalog USING (product_id)
"""

MASTER_TRAIN = f"""
WITH {CATALOG}
SELECT * FROM basket_orders JOIN order_products_train USING (order_id)
LEFT JOIN catalog USING (product_id) WHERE eval_set = 'train'
"""

CLEAN_ORDER_LINES = f"""
WITH {CLEAN_LINES}, {CATALOG}
SELECT *, {TIME_FEATURES} FROM clean_lines LEFT JOIN catalog USING (product_id)
"""

CLEANING_AUDIT = f"""
WITH {CLEAN_LINES},
stages(step, stage, n_lines, n_orders) AS (
    SELECT 1, 'master', count(*), count(DISTINCT order_id) FROM master_lines
    UNION ALL SELECT 2, 'deduplicated', count(*), count(DISTINCT order_id) FROM unique_lines
    UNION ALL SELECT 3, 'clean', count(*), count(DISTINCT order_id) FROM clean_lines
)
SELECT stage, n_lines, coalesce(lag(n_lines) OVER steps - n_lines, 0) AS lines_removed,
       100 * n_lines / nullif(first(n_lines) OVER steps, 0) AS lines_kept_pct, n_orders,
       100 * n_orders / nullif(first(n_orders) OVER steps, 0) AS orders_kept_pct
FROM stages WINDOW steps AS (ORDER BY step)
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_PARSED_LINES = f"""
fields AS (
    SELECT file_name, line_no, '^{",".join([_FIELD] * 7)}$' AS grammar,
           regexp_full_match(line, grammar) AS well_formed,
           list_transform(
               [{", ".join(f"regexp_extract(line, grammar, {i})" for i in range(1, 8))}],
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM order_file_lines WHERE line_no <> 1 AND line <> ''
),
checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') FOR x IN f[1:2] || f[4:6]])
          OR list_bool_or([x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL FOR x IN f[1:2]])
          OR list_bool_or([x IS NOT NULL AND try_cast(x AS INT) IS NULL FOR x IN f[4:6]])
          OR NOT regexp_full_match(f[7], '-?[0-9]+([.][0-9]+)?')
          OR (f[7] IS NOT NULL AND isfinite(try_cast(f[7] AS FLOAT)) IS NOT TRUE) THEN 'bad_value'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_id'
        ELSE 'ok' END AS status,
        if(status = 'ok', f, NULL) AS v
    FROM fields
),
parsed AS (
    SELECT file_name, line_no, status, v[1]::BIGINT AS order_id, v[2]::BIGINT AS user_id,
           v[3] AS eval_set, v[4]::INT AS order_number, v[5]::INT AS order_dow,
           v[6]::INT AS order_hour_of_day, v[7]::FLOAT AS days_since_prior_order
    FROM checked
)"""

INGEST_ORDER_FILES = f"WITH {_PARSED_LINES} SELECT * FROM parsed"

MERGE_ORDER_FILES = f"""
WITH {_PARSED_LINES},
winners AS (
    SELECT * EXCLUDE (file_name, line_no, status), file_name AS source_file
    FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL SELECT *, NULL FROM basket_orders ANTI JOIN winners USING (order_id)
"""

UPDATE_MODEL_TABLES = f"""
WITH merged AS MATERIALIZED (SELECT * EXCLUDE (source_file) FROM ({MERGE_ORDER_FILES})),
held AS (WITH {CLEAN_LINES} SELECT order_id, true AS was_held FROM clean_sizes),
lines AS (
    WITH basket_orders AS (FROM merged), {CLEAN_LINES} SELECT *, {TIME_FEATURES} FROM clean_lines
),
orders AS (
    SELECT order_id, user_id, time_of_day,
           if(days_since_prior_order IS NULL, 'primera_orden', days_bucket) AS days_bucket,
           count(*) AS n_products
    FROM lines GROUP BY ALL
),
users AS (
    SELECT user_id, count(DISTINCT product_id) AS user_products, count(reordered) AS user_purchases
    FROM lines GROUP BY ALL
)
SELECT order_id,
       CASE WHEN n_products IS NULL THEN 'removed' WHEN was_held IS NULL THEN 'added'
            WHEN order_id IN (SELECT order_id FROM (FROM merged EXCEPT FROM basket_orders))
            THEN 'corrected' ELSE 'kept' END AS change,
       user_id, time_of_day, days_bucket, n_products, user_products, user_purchases
FROM orders JOIN users USING (user_id) FULL JOIN held USING (order_id)
"""

TEMPORAL_SPLIT = """
WITH sizes AS (
    SELECT order_id, count(DISTINCT product_id) AS n_products
    FROM (FROM order_products_prior UNION ALL FROM order_products_train) GROUP BY ALL
)
SELECT order_id, user_id, order_number,
       if(row_number() OVER newest = 1, 'train', 'prior') AS split, n_products
FROM basket_orders JOIN sizes USING (order_id)
WINDOW newest AS (PARTITION BY user_id ORDER BY order_number DESC NULLS LAST, order_id DESC)
"""
