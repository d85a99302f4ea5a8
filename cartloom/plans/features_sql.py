"""DuckDB SQL equivalents of the plans in :mod:`cartloom.plans.features`."""

from cartloom.plans.shared_sql import CLEAN_LINES

PURCHASE_FREQUENCY = f"""
WITH {CLEAN_LINES}
SELECT user_id, product_id, count(reordered) AS purchase_count,
       coalesce(sum(reordered), 0)::BIGINT AS reorder_count, avg(reordered) AS reorder_rate
FROM clean_lines GROUP BY ALL
"""

BASKET_TRANSACTIONS = f"""
WITH {CLEAN_LINES}
SELECT order_id, list(product_id ORDER BY product_id) AS product_ids, count(*)::INT AS n_products,
       list(place::INT ORDER BY product_id) AS column_indexes,
       (SELECT count(DISTINCT product_id) FROM pairs)::INT AS n_columns
FROM (SELECT *, dense_rank() OVER (ORDER BY product_id) - 1 AS place FROM clean_lines)
GROUP BY order_id
"""

USER_ITEM_MATRIX = f"""
WITH {CLEAN_LINES}
SELECT user_id, product_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY product_id) - 1 AS product_index,
       frequency, (1 + 40 * frequency)::DOUBLE AS confidence
FROM pairs
"""

MATRIX_INDEX_MAPS = f"""
WITH cells AS ({USER_ITEM_MATRIX})
SELECT 'user' AS side, user_index AS matrix_index, user_id AS id, count(*) AS n_pairs
FROM cells GROUP BY ALL
UNION ALL SELECT 'product', product_index, product_id, count(*) FROM cells GROUP BY ALL
"""

MATRIX_SPARSITY = f"""
WITH {CLEAN_LINES},
reorders AS (SELECT user_id, product_id, sum(reordered) AS total FROM clean_lines GROUP BY ALL),
shapes(matrix, n_rows, n_columns, n_filled) AS (
    SELECT 'order_product', count(DISTINCT order_id), count(DISTINCT product_id), count(*)
    FROM clean_lines
    UNION ALL
    SELECT 'user_product', count(DISTINCT user_id), count(DISTINCT product_id), count(*) FROM pairs
    UNION ALL
    SELECT 'user_product_reordered', count(DISTINCT user_id), count(DISTINCT product_id),
           count(*) FILTER (total > 0)
    FROM reorders
)
SELECT *, 100 * (1 - n_filled / nullif(n_rows * n_columns, 0)) AS sparsity_pct,
       n_filled / nullif(n_rows, 0) AS filled_per_row
FROM shapes
"""
