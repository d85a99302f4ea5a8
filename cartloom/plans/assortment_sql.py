"""DuckDB SQL reference queries for :mod:`cartloom.plans.assortment`."""

from cartloom.plans.shared_sql import CATALOG, CLEAN_LINES

PRODUCT_POPULARITY_CURVE = """
SELECT product_id, product_name, n_lines, row_number() OVER best AS pos,
       100 * sum(n_lines) OVER best / sum(n_lines) OVER () AS cumulative_pct,
       log10(pos) AS log_pos, log10(n_lines) AS log_lines,
       pos <= count(*) OVER () // 100 AS in_leading_percent
FROM (SELECT product_id, count(*) AS n_lines FROM order_products_prior GROUP BY ALL)
LEFT JOIN products USING (product_id)
WINDOW best AS (ORDER BY n_lines DESC, product_id)
"""

BEST_SELLING_PRODUCTS = f"""
SELECT pos::INT AS pos, product_id, product_name, left(product_name, 35) AS label, n_lines
FROM ({PRODUCT_POPULARITY_CURVE}) WHERE pos <= 20
"""

REORDER_BY_PRODUCT = """
SELECT product_id, count(reordered) AS total_purchases,
       coalesce(sum(reordered), 0)::BIGINT AS reorders, avg(reordered) AS reorder_rate,
       5 * reorders > 4 * total_purchases AS high_reorder, product_name, department_id
FROM order_products_prior LEFT JOIN products USING (product_id)
GROUP BY product_id, product_name, department_id
"""

REORDER_RATE_HISTOGRAM = """
WITH rates AS (
    SELECT avg(reordered) AS rate,
           least(39, greatest(0, 40 * sum(reordered) // count(reordered))) AS bin
    FROM order_products_prior WHERE reordered IS NOT NULL GROUP BY product_id
)
SELECT bin::INT AS bin, bin / 40 AS bin_low, (bin + 1) / 40 AS bin_high, count(rate) AS n_products,
       (SELECT avg(rate) FROM rates) AS mean_rate
FROM range(40) AS bins(bin) LEFT JOIN rates USING (bin) GROUP BY bins.bin
"""

PRODUCT_FEATURES = f"""
WITH {CLEAN_LINES}, {CATALOG}
SELECT product_id, count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users,
       avg(reordered) AS reorder_rate, avg(add_to_cart_order) AS avg_cart_position,
       product_name, aisle, department
FROM clean_lines LEFT JOIN catalog USING (product_id) GROUP BY ALL
"""

_COOCCURRENCE_CTES = f"""{CLEAN_LINES},
shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_orders
    FROM clean_lines a JOIN clean_lines b USING (order_id)
    WHERE a.product_id <> b.product_id GROUP BY ALL
)"""

COOCCURRENCE_MATRIX = f"""
WITH {_COOCCURRENCE_CTES},
leaders AS (
    SELECT product_id FROM clean_lines GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 50
),
cells AS (
    SELECT product_id, other_product_id, coalesce(n_orders, 0) AS n_orders
    FROM (SELECT a.product_id, b.product_id AS other_product_id FROM leaders a, leaders b)
    LEFT JOIN shared USING (product_id, other_product_id)
)
SELECT *, row_number() OVER (ORDER BY n_orders DESC, product_id, other_product_id) = 1
          AS is_leading_pair
FROM cells
"""

BOUGHT_TOGETHER = f"""
WITH {_COOCCURRENCE_CTES}
SELECT shared.product_id, (row_number() OVER best)::INT AS pos, other_product_id,
       product_name AS other_product_name, n_orders
FROM shared LEFT JOIN products ON products.product_id = other_product_id
WINDOW best AS (PARTITION BY shared.product_id ORDER BY n_orders DESC, other_product_id)
QUALIFY pos <= 10
"""

DEPARTMENT_PURCHASES = f"""
WITH {CATALOG}
SELECT department, count(*) AS n_lines FROM order_products_prior JOIN catalog USING (product_id)
WHERE department IS NOT NULL GROUP BY ALL
"""

DEPARTMENT_WEEKDAY_REORDER = f"""
WITH {CATALOG}
SELECT department,
       coalesce(avg(reordered) FILTER (order_dow = 0), 0) AS sabado,
       coalesce(avg(reordered) FILTER (order_dow = 1), 0) AS domingo,
       coalesce(avg(reordered) FILTER (order_dow = 2), 0) AS lunes,
       coalesce(avg(reordered) FILTER (order_dow = 3), 0) AS martes,
       coalesce(avg(reordered) FILTER (order_dow = 4), 0) AS miercoles,
       coalesce(avg(reordered) FILTER (order_dow = 5), 0) AS jueves,
       coalesce(avg(reordered) FILTER (order_dow = 6), 0) AS viernes
FROM order_products_prior JOIN basket_orders USING (order_id) JOIN catalog USING (product_id)
WHERE department IS NOT NULL AND order_dow BETWEEN 0 AND 6 GROUP BY ALL
"""

CART_POSITION_REORDER = """
SELECT add_to_cart_order, count(reordered) AS n_lines, avg(reordered) AS mean_reorder
FROM order_products_prior WHERE add_to_cart_order BETWEEN 1 AND 20 GROUP BY ALL
"""
