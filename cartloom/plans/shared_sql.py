"""Shared CTEs for the DuckDB reference queries that the tests use to verify Spark results.

They are written for readability rather than speed and share no code with the Spark implementation.
"""

MASTER_LINES = """
master_lines AS (
    SELECT * FROM basket_orders JOIN order_products_prior USING (order_id) WHERE eval_set = 'prior'
)"""

CLEAN_LINES = f"""{MASTER_LINES},
unique_lines AS (
    SELECT * FROM master_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY add_to_cart_order NULLS LAST, reordered NULLS LAST) = 1
),
clean_lines AS (SELECT * FROM unique_lines QUALIFY count(*) OVER (PARTITION BY order_id) >= 2),
master_sizes AS (SELECT order_id, count(*) AS size FROM unique_lines GROUP BY ALL),
clean_sizes AS (SELECT * FROM master_sizes WHERE size >= 2),
pairs AS (SELECT user_id, product_id, count(*) AS frequency FROM clean_lines GROUP BY ALL)"""

LIVE_LINES = """
live_lines AS (
    SELECT * FROM (SELECT DISTINCT order_id, product_id FROM live_order_lines)
    QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
)"""

CATALOG = """
catalog AS (
    SELECT product_id, product_name, aisle_id, aisle, department_id, department
    FROM products LEFT JOIN aisles USING (aisle_id) LEFT JOIN departments USING (department_id)
)"""

TRUTH = """
truth_lines AS (
    SELECT user_id, product_id
    FROM order_products_train JOIN basket_orders USING (order_id) WHERE eval_set = 'train'
),
truth AS (SELECT DISTINCT * FROM truth_lines),
truth_sizes AS (SELECT user_id, count(*) AS n_truth FROM truth GROUP BY ALL)"""

TIME_FEATURES = """
    CASE WHEN order_dow IN (0, 1) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN order_hour_of_day BETWEEN 0 AND 5 THEN 'madrugada'
         WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'mañana'
         WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'tarde'
         WHEN order_hour_of_day BETWEEN 18 AND 23 THEN 'noche' END AS time_of_day,
    CASE WHEN days_since_prior_order > 30 THEN 'más_de_un_mes'
         WHEN days_since_prior_order > 14 THEN 'mensual'
         WHEN days_since_prior_order > 7 THEN 'quincenal'
         WHEN days_since_prior_order > 0 THEN 'semana'
         WHEN days_since_prior_order > -1 THEN 'mismo_día' END AS days_bucket"""

# Expects an observations(measure, bins, num, den) CTE, where each value is the fraction num / den.
HISTOGRAM = """
spans AS (
    SELECT measure, bins,
           arg_min([num, den]::HUGEINT[], num / den) AS lo,
           arg_max([num, den]::HUGEINT[], num / den) AS hi
    FROM observations GROUP BY ALL
),
widened AS (
    SELECT measure, bins, (lo[1] * hi[2] = hi[1] * lo[2])::INT AS pad,
           2 * lo[1] - pad * lo[2] AS lo_num, 2 * lo[2] AS lo_den,
           2 * hi[1] + pad * hi[2] AS hi_num, 2 * hi[2] AS hi_den,
           lo_num / lo_den AS low, (hi_num / hi_den - low) / bins AS width
    FROM spans
),
binned AS (
    SELECT measure,
           least(bins - 1, bins * (num * lo_den - lo_num * den) * hi_den
                           // (den * (hi_num * lo_den - lo_num * hi_den))) AS bin,
           count(*) AS n
    FROM observations JOIN widened USING (measure, bins) GROUP BY ALL
),
histogram AS (
    SELECT measure, bin::INT AS bin, low + bin * width AS bin_low,
           low + (bin + 1) * width AS bin_high, coalesce(n, 0) AS n, width
    FROM (SELECT *, unnest(range(bins)) AS bin FROM widened) LEFT JOIN binned USING (measure, bin)
)"""

# Summary statistics over a column named value.
SUMMARY = """
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75"""
