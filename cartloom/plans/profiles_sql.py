"""DuckDB SQL equivalents of the plans in :mod:`cartloom.plans.profiles`."""

from cartloom.plans.shared_sql import CATALOG, MASTER_LINES

_TABLE_KEYS = {
    "basket_orders": "order_id",
    "order_products_prior": "(order_id, product_id)",
    "products": "product_id",
    "aisles": "aisle_id",
    "departments": "department_id",
}
_MASTER_CTES = f"""{MASTER_LINES}, {CATALOG},
master AS (SELECT * FROM master_lines LEFT JOIN catalog USING (product_id))"""
_NULL_PROFILE_TEMPLATE = """
SELECT '{table}' AS table_name, column_name, n_rows, n_rows - filled AS n_null,
       100 * n_null / nullif(n_rows, 0) AS null_pct
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
"""

EXPLORE_DATASET = """
WITH sizes AS (
    SELECT count(DISTINCT product_id) AS size FROM order_products_prior GROUP BY order_id
),
sales AS (
    SELECT count(*) AS n, avg(reordered) AS rate,
           row_number() OVER (ORDER BY count(*) DESC) <= count(*) OVER () // 100 AS leads
    FROM order_products_prior GROUP BY product_id
)
SELECT (SELECT count(DISTINCT user_id) FROM basket_orders) AS n_users,
       (SELECT count(*) FROM basket_orders WHERE eval_set = 'prior') AS n_prior_orders,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM aisles) AS n_aisles,
       (SELECT count(*) FROM departments) AS n_departments,
       count(*) AS n_lines,
       100 * avg(reordered) AS reorder_pct,
       (SELECT avg(size) FROM sizes) AS basket_mean,
       (SELECT median(size) FROM sizes) AS basket_median,
       (SELECT 100 * avg((size >= 2)::INT) FROM sizes) AS multi_product_pct,
       (SELECT 100 * sum(n * leads::INT) / sum(n) FROM sales) AS top_share_pct,
       (SELECT count(*) FROM sales WHERE rate > 0.8) AS n_high_reorder
FROM order_products_prior
"""

SOURCE_NULL_PROFILE = " UNION ALL ".join(
    _NULL_PROFILE_TEMPLATE.format(table=table) for table in _TABLE_KEYS
)

MASTER_NULL_PROFILE = f"""
WITH {_MASTER_CTES} SELECT * EXCLUDE (table_name) FROM ({_NULL_PROFILE_TEMPLATE.format(table="master")})
"""

NULL_RATE_MATRIX = f"""
SELECT column_name,
       {", ".join(f"max(null_pct) FILTER (table_name = '{t}') AS {t}_pct" for t in _TABLE_KEYS)}
FROM ({SOURCE_NULL_PROFILE}) GROUP BY ALL
"""

DUPLICATE_PROFILE = f"WITH {_MASTER_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {n_columns} AS n_columns,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
           count(*) - count(DISTINCT {_TABLE_KEYS.get(table, "(order_id, product_id)")})
               AS n_repeated_keys
    FROM {table}"""
    for table, n_columns in zip([*_TABLE_KEYS, "master"], [7, 4, 4, 2, 2, 15])
)

RANGE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, min({column})::DOUBLE AS min_value,
           max({column})::DOUBLE AS max_value, count(DISTINCT {column}) AS n_distinct,
           {domain}::INT[] AS domain
    FROM {table} WHERE {column} IS NOT NULL"""
    for table, column, domain in [
        ("basket_orders", "user_id", "NULL"),
        ("basket_orders", "order_number", "NULL"),
        ("basket_orders", "order_dow", "NULL"),
        ("basket_orders", "order_hour_of_day", "NULL"),
        ("basket_orders", "days_since_prior_order", "NULL"),
        (
            "order_products_prior",
            "reordered",
            "coalesce(list_sort(list(DISTINCT reordered)), [])",
        ),
        ("products", "product_id", "NULL"),
        ("aisles", "aisle_id", "NULL"),
        ("departments", "department_id", "NULL"),
    ]
)

FIRST_ORDER_GAP_CHECK = """
SELECT count(*) AS n_orders, count(*) FILTER (is_first) AS n_first,
       count(*) FILTER (NOT has_gap) AS n_null_gap,
       100 * n_null_gap / nullif(n_orders, 0) AS null_gap_pct,
       count(*) FILTER (is_first AND has_gap) AS n_first_with_gap,
       count(*) FILTER (NOT is_first AND NOT has_gap) AS n_later_without_gap,
       n_first_with_gap + n_later_without_gap = 0 AS consistent
FROM (SELECT (order_number = 1) IS TRUE AS is_first, days_since_prior_order IS NOT NULL AS has_gap
      FROM basket_orders)
"""

RANGE_VALIDITY = f"WITH {MASTER_LINES}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS n_lines,
           count(*) FILTER ({column} {rule}) AS n_valid,
           100 * n_valid / nullif(n_lines, 0) AS valid_pct, n_valid = n_lines AS all_valid
    FROM master_lines"""
    for column, rule in {
        "order_dow": "BETWEEN 0 AND 6",
        "order_hour_of_day": "BETWEEN 0 AND 23",
        "reordered": "IN (0, 1)",
        "add_to_cart_order": "> 0",
    }.items()
)

MASTER_SUMMARY = f"""
WITH {MASTER_LINES}
SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products,
       100 * avg(reordered) AS reorder_pct
FROM master_lines
"""

REORDER_CLASS_BALANCE = f"""
WITH {MASTER_LINES}
SELECT reordered, count(*) AS n_lines, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM master_lines WHERE reordered IS NOT NULL GROUP BY reordered
"""
