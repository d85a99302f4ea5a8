"""DuckDB reference queries for :mod:`cartloom.plans.shopping`."""

from cartloom.plans.shared_sql import CLEAN_LINES, HISTOGRAM, SUMMARY, TIME_FEATURES

# Order gaps are binary floating-point values, so scaling by this power of two makes them integers.
_GAP_SCALE = 2**24

BASKET_SIZE_STATS = f"""
WITH {CLEAN_LINES},
sizes(stage, size) AS (
    SELECT 'source', count(DISTINCT product_id) FROM order_products_prior GROUP BY order_id
    UNION ALL SELECT 'master', size FROM master_sizes
    UNION ALL SELECT 'clean', size FROM clean_sizes
    UNION ALL SELECT unnest(['source', 'master', 'clean']), NULL
)
SELECT stage, count(size) AS n_orders, avg(size) AS mean_size, stddev_samp(size) AS std_size,
       min(size) AS min_size,
       {", ".join(f"quantile_cont(size, 0.{p}) AS p{p}" for p in (25, 50, 75, 90, 95, 99))},
       max(size) AS max_size
FROM sizes GROUP BY stage
"""

BASKET_SIZE_OUTLIERS = f"""
WITH {CLEAN_LINES},
spread AS (
    SELECT count(*) AS n_orders, quantile_cont(size, 0.25) AS q1, median(size) AS median_size,
           quantile_cont(size, 0.75) AS q3, max(size) AS max_size, q3 + 3 * (q3 - q1) AS fence
    FROM master_sizes
)
SELECT *, 100 * n_outliers / nullif(n_orders, 0) AS outlier_pct
FROM (SELECT *, (SELECT count(*) FROM master_sizes WHERE size > fence) AS n_outliers FROM spread)
"""

BASKET_SIZE_HISTOGRAM = f"""
WITH {CLEAN_LINES},
observations(measure, bins, num, den) AS (
    SELECT 'master', 30, least(size, 50), 1 FROM master_sizes
    UNION ALL SELECT 'clean', 30, least(size, 50), 1 FROM clean_sizes
), {HISTOGRAM}
SELECT measure AS stage, bin, bin_low, bin_high, n AS n_orders,
       n / (sum(n) OVER (PARTITION BY measure) * width) AS density
FROM histogram
"""

ORDERS_BY_TIME = """
WITH history AS (SELECT * FROM basket_orders WHERE eval_set = 'prior'),
names(order_dow, day_name) AS (
    VALUES (0, 'Sábado'), (1, 'Domingo'), (2, 'Lunes'), (3, 'Martes'), (4, 'Miércoles'),
           (5, 'Jueves'), (6, 'Viernes')
)
SELECT 'dow' AS dimension, order_dow AS slot, day_name, count(*) AS n_orders
FROM history LEFT JOIN names USING (order_dow) WHERE order_dow IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hour', order_hour_of_day, NULL, count(*)
FROM history WHERE order_hour_of_day IS NOT NULL GROUP BY ALL
"""

TEMPORAL_FEATURE_COUNTS = f"""
WITH {CLEAN_LINES},
featured AS (SELECT {TIME_FEATURES} FROM clean_lines),
cells(feature, label, n) AS (
    SELECT 'is_weekend', is_weekend::VARCHAR, 1 FROM featured
    UNION ALL SELECT 'time_of_day', time_of_day, 1 FROM featured WHERE time_of_day IS NOT NULL
    UNION ALL SELECT 'days_bucket', coalesce(days_bucket, 'missing'), 1 FROM featured
    UNION ALL SELECT 'is_weekend', unnest(['0', '1']), 0
    UNION ALL SELECT 'time_of_day', unnest(['madrugada', 'mañana', 'tarde', 'noche']), 0
    UNION ALL SELECT 'days_bucket',
        unnest(['mismo_día', 'semana', 'quincenal', 'mensual', 'más_de_un_mes', 'missing']), 0
)
SELECT feature, label, sum(n)::BIGINT AS n_lines FROM cells GROUP BY ALL
"""

ORDER_GAP_HISTOGRAM = f"""
WITH gaps AS (
    SELECT days_since_prior_order::DOUBLE AS gap FROM basket_orders WHERE gap IS NOT NULL
),
observations(measure, bins, num, den) AS (
    SELECT 'gap', 32, (gap * {_GAP_SCALE})::HUGEINT, {_GAP_SCALE} FROM gaps
), {HISTOGRAM}
SELECT bin, bin_low, bin_high, n AS n_orders, (SELECT median(gap) FROM gaps) AS median_days
FROM histogram
"""

USER_ACTIVITY = """
SELECT user_id, count(*) AS n_orders, avg(days_since_prior_order::DOUBLE) AS avg_days_between
FROM basket_orders WHERE eval_set = 'prior' GROUP BY ALL
"""

USER_ACTIVITY_STATS = f"""
WITH activity AS ({USER_ACTIVITY}),
measures(measure, value) AS (
    SELECT 'n_orders', n_orders::DOUBLE FROM activity
    UNION ALL SELECT 'avg_days_between', avg_days_between FROM activity
    UNION ALL SELECT unnest(['n_orders', 'avg_days_between']), NULL
)
SELECT measure, {SUMMARY}, quantile_cont(value, 0.95) AS p95, max(value) AS max_value
FROM measures GROUP BY measure
"""

USER_PURCHASE_PROFILE = f"""
WITH {CLEAN_LINES}
SELECT user_id, n_baskets, count(*) AS n_products,
       first(product_id ORDER BY frequency DESC, product_id) AS favourite_product_id,
       max(frequency) AS favourite_count
FROM pairs
JOIN (SELECT user_id, count(DISTINCT order_id) AS n_baskets FROM clean_lines GROUP BY ALL)
USING (user_id) GROUP BY ALL
"""

INTERACTION_STATS = f"""
WITH {CLEAN_LINES},
measures(measure, value) AS (
    SELECT 'purchase_count', count(reordered)::DOUBLE FROM clean_lines GROUP BY user_id, product_id
    UNION ALL SELECT 'reorder_rate', avg(reordered) FROM clean_lines GROUP BY user_id, product_id
    UNION ALL SELECT 'products_per_user', count(*) FROM pairs GROUP BY user_id
    UNION ALL SELECT unnest(['purchase_count', 'reorder_rate', 'products_per_user']), NULL
)
SELECT measure, {SUMMARY}, max(value) AS max_value FROM measures GROUP BY measure
"""

USER_HISTOGRAMS = f"""
WITH {CLEAN_LINES},
users AS (
    SELECT count(*) AS n_orders, count(days_since_prior_order) * {_GAP_SCALE} AS den,
           (sum(days_since_prior_order::DOUBLE) * {_GAP_SCALE})::HUGEINT AS num
    FROM basket_orders WHERE eval_set = 'prior' GROUP BY user_id
),
observations(measure, bins, num, den) AS (
    SELECT 'n_orders', 30, least(n_orders, 30), 1 FROM users
    UNION ALL SELECT 'avg_days_between', 30, least(num, 30 * den), den FROM users WHERE den > 0
    UNION ALL SELECT 'n_products', 50, count(*), 1 FROM pairs GROUP BY user_id
), {HISTOGRAM}
SELECT measure, bin, bin_low, bin_high, n AS n_users FROM histogram
"""
