"""DuckDB SQL equivalents of the final results of the plans in :mod:`cartloom.plans.live`."""

from cartloom.plans.monitoring_sql import BASKET_SIZE_DRIFT_CTES
from cartloom.plans.rules_sql import RULE_LISTS
from cartloom.plans.shared_sql import CATALOG, CLEAN_LINES, TIME_FEATURES

STREAM_ENRICH_LINES = f"""
WITH {CATALOG}
SELECT DISTINCT line_id, order_id, user_id, product_id, reordered, ordered_at,
       product_name, aisle, department, {TIME_FEATURES}
FROM live_order_lines LEFT JOIN catalog USING (product_id)
"""

STREAM_USER_ITEM_COUNTS = f"""
WITH {CLEAN_LINES},
live AS (
    SELECT user_id, product_id, count(*) AS n
    FROM (SELECT * FROM (SELECT DISTINCT order_id, user_id, product_id FROM live_order_lines)
          QUALIFY count(*) OVER (PARTITION BY order_id, user_id) >= 2)
    GROUP BY ALL
)
SELECT user_id, product_id, coalesce(pairs.frequency, 0) AS history_count,
       coalesce(n, 0) AS live_count, history_count + live_count AS frequency,
       (1 + 40 * (history_count + live_count))::DOUBLE AS confidence
FROM pairs FULL JOIN live USING (user_id, product_id)
"""

STREAM_CART_RECS = f"""
WITH RECURSIVE {RULE_LISTS},
carts AS (SELECT DISTINCT order_id, product_id FROM live_order_lines),
offers AS (
    SELECT order_id, recommended_id AS product_id, lift, confidence, support
    FROM carts JOIN candidates USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, recommended_id
                               ORDER BY lift DESC, confidence DESC, support DESC) = 1
)
SELECT order_id, (row_number() OVER best)::INT AS pos, product_id, lift
FROM offers ANTI JOIN carts USING (order_id, product_id)
WINDOW best AS (PARTITION BY order_id ORDER BY lift DESC, confidence DESC, support DESC, product_id)
QUALIFY pos <= 10
"""

STREAM_DAILY_QUALITY = """
SELECT coalesce(strftime(ordered_at, '%Y-%m-%d'), 'unknown') AS order_day, count(*) AS n_lines,
       count(*) FILTER (order_hour_of_day NOT BETWEEN 0 AND 23) AS n_bad_hour,
       count(*) FILTER (order_dow NOT BETWEEN 0 AND 6) AS n_bad_dow,
       count(*) FILTER (reordered NOT IN (0, 1)) AS n_bad_reordered,
       count(*) FILTER (order_hour_of_day IS NULL OR order_dow IS NULL OR reordered IS NULL)
           AS n_incomplete,
       if(n_bad_hour + n_bad_dow + n_bad_reordered > 0, 'error', 'ok') AS status
FROM (SELECT DISTINCT * FROM live_order_lines) GROUP BY order_day
"""

STREAM_DAILY_DRIFT = f"""
WITH {CLEAN_LINES},
current_sizes AS (
    SELECT ordered_at::DATE AS period, count(DISTINCT product_id) AS size
    FROM live_order_lines WHERE ordered_at IS NOT NULL GROUP BY period, order_id HAVING size >= 2
),
periods AS (SELECT DISTINCT period FROM current_sizes),
{BASKET_SIZE_DRIFT_CTES}
SELECT period AS order_date, n_current, current_mean, ks_statistic, p_value, drift_detected
FROM size_tests
"""
