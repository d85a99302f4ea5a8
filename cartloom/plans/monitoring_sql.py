"""DuckDB SQL equivalents of the plans in :mod:`cartloom.plans.monitoring`."""

from cartloom.plans.evaluation_sql import SERVED_SCORES
from cartloom.plans.profiles_sql import SOURCE_NULL_PROFILE
from cartloom.plans.shared_sql import CLEAN_LINES, LIVE_LINES

# KS test per period against clean_sizes. Requires periods(period) and current_sizes(period, size).
BASKET_SIZE_DRIFT_CTES = """
samples AS (
    SELECT period, size, 1 AS old, 0 AS new FROM periods, clean_sizes
    UNION ALL SELECT period, size, 0, 1 FROM current_sizes
    UNION ALL SELECT period, NULL, 0, 0 FROM periods
),
gaps AS (
    SELECT *, abs(sum(old) OVER upto / nullif(sum(old) OVER whole, 0)
                  - sum(new) OVER upto / nullif(sum(new) OVER whole, 0)) AS gap
    FROM samples WINDOW whole AS (PARTITION BY period), upto AS (PARTITION BY period ORDER BY size)
),
statistics AS (
    SELECT period, sum(old)::BIGINT AS n_baseline, sum(new)::BIGINT AS n_current,
           avg(size) FILTER (old = 1) AS baseline_mean, avg(size) FILTER (new = 1) AS current_mean,
           current_mean - baseline_mean AS delta_mean, max(gap) AS ks_statistic
    FROM gaps GROUP BY period
),
series AS (
    SELECT period, 2 * fsum(pow(-1, j - 1) * exp(
        -2 * j * j * ks_statistic ** 2 * n_baseline * n_current / (n_baseline + n_current))) AS p
    FROM statistics, range(1, 20001) terms(j) GROUP BY period
),
size_tests AS (
    SELECT * EXCLUDE (p),
           CASE WHEN ks_statistic = 0 THEN 1 WHEN p < 1e-12 THEN 0 ELSE p END AS p_value,
           p_value < 0.05 AS drift_detected
    FROM statistics JOIN series USING (period)
)"""

DATA_QUALITY_CHECKS = f"""
WITH nulls AS ({SOURCE_NULL_PROFILE}),
checks(table_name, check_name, n_bad, names) AS (
    SELECT DISTINCT table_name, 'columns', 0, [] FROM nulls
    UNION ALL SELECT table_name, 'null_rate', count(*) FILTER (2 * n_null > n_rows),
                     list_sort(list(column_name) FILTER (2 * n_null > n_rows))
    FROM nulls GROUP BY table_name
    UNION ALL SELECT 'basket_orders', 'hour_range', count(*), ['order_hour_of_day']
    FROM basket_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
    UNION ALL SELECT 'basket_orders', 'dow_range', count(*), ['order_dow']
    FROM basket_orders WHERE order_dow NOT BETWEEN 0 AND 6
    UNION ALL SELECT 'order_products_prior', 'reordered_domain', count(*), ['reordered']
    FROM order_products_prior WHERE reordered NOT IN (0, 1)
)
SELECT * EXCLUDE (names), n_bad = 0 AS passed,
       if(max(n_bad) OVER (PARTITION BY table_name) > 0, 'error', 'ok') AS table_status,
       if(max(n_bad) OVER () > 0, 'warning', 'ok') AS section_status,
       if(passed, [], names) AS bad_columns
FROM checks
"""

ARTIFACT_AUDIT = """
SELECT deployment, artifact, count(path) AS n_files, sum(size_bytes) / 1024 AS size_kb,
       max(modified_at) AS last_modified,
       floor((epoch_us(TIMESTAMP '2025-03-15') - epoch_us(last_modified)) / 86400e6)::INT
           AS age_days,
       if(n_files = 0, 1, (size_kb < min_kb)::INT + (age_days > 90)::INT) AS n_issues,
       CASE WHEN n_files = 0 THEN 'error' WHEN n_issues > 0 THEN 'warning' ELSE 'ok' END AS status
FROM (SELECT DISTINCT deployment FROM model_files)
CROSS JOIN (VALUES ('fpgrowth_rules', 1), ('als_model', 50)) needed(artifact, min_kb)
LEFT JOIN model_files USING (deployment, artifact)
GROUP BY deployment, artifact, min_kb
"""

DRIFT_BASKET_SIZE = f"""
WITH {CLEAN_LINES}, {LIVE_LINES},
periods AS (SELECT 0 AS period),
current_sizes AS (SELECT 0 AS period, count(*) AS size FROM live_lines GROUP BY order_id),
{BASKET_SIZE_DRIFT_CTES}
SELECT * EXCLUDE (period) FROM size_tests
"""

DRIFT_PRODUCT_FREQUENCY = f"""
WITH {CLEAN_LINES}, {LIVE_LINES},
shares AS (
    SELECT side, product_id, count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
    FROM (SELECT 1 AS side, product_id FROM clean_lines
          UNION ALL SELECT -1, product_id FROM live_lines)
    GROUP BY side, product_id
    QUALIFY row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, product_id) <= 100
),
common AS (SELECT * FROM shares QUALIFY count(*) OVER (PARTITION BY product_id) = 2),
walk AS (
    SELECT count(*) // 2 AS n, if(n >= 10, max(lead)::BIGINT, NULL) AS h
    FROM (SELECT abs(sum(side) OVER (ORDER BY share)) AS lead FROM common)
)
SELECT n::INT AS common_products, h / n AS ks_statistic,
       if(h = 0, 1, 2 * list_sum([
           pow(-1, j - 1) * exp(2 * lgamma(n + 1) - lgamma(n - j * h + 1) - lgamma(n + j * h + 1))
           FOR j IN range(1, n // nullif(h, 0) + 1)])) AS p_value,
       p_value < 0.05 AS drift_detected, if(NOT drift_detected, 'ok', 'warning') AS status
FROM walk
"""

DRIFT_SIZE_HISTOGRAM = f"""
WITH {CLEAN_LINES}, {LIVE_LINES},
sizes(side, size) AS (
    SELECT 'baseline', size FROM clean_sizes
    UNION ALL SELECT 'current', count(*) FROM live_lines GROUP BY order_id
)
SELECT side, basket_size, count(*) FILTER (size = basket_size) AS n_orders,
       n_orders / nullif(count(size), 0) AS share, avg(size) AS mean_size,
       median(size) AS median_size
FROM (SELECT DISTINCT unnest(['baseline', 'current']) AS side, size AS basket_size FROM sizes)
LEFT JOIN sizes USING (side) GROUP BY side, basket_size
"""

DRIFT_STABILITY_INDEX = f"""
WITH {CLEAN_LINES}, {LIVE_LINES},
observations(measure, old, value) AS (
    SELECT 'basket_size', true, size FROM clean_sizes
    UNION ALL SELECT 'basket_size', false, count(*) FROM live_lines GROUP BY order_id
    UNION ALL SELECT 'product', true, product_id FROM clean_lines
    UNION ALL SELECT 'product', false, product_id FROM live_lines
),
smoothed AS (
    SELECT measure, value, count(*) FILTER (old) + 0.5e0 AS b,
           count(*) FILTER (NOT old) + 0.5e0 AS c
    FROM observations GROUP BY ALL
),
terms AS (
    SELECT measure, value, b / sum(b) OVER own AS p, c / sum(c) OVER own AS q,
           (q - p) * (ln(q) - ln(p)) AS term
    FROM smoothed WINDOW own AS (PARTITION BY measure)
),
indexes AS (
    SELECT measure, fsum(term) AS psi, list(value ORDER BY term DESC, value)[:10] AS leaders
    FROM terms GROUP BY measure
)
SELECT measure, count(*) FILTER (old) AS n_baseline, count(*) FILTER (NOT old) AS n_current,
       count(DISTINCT value) AS n_values,
       if(n_baseline * n_current > 0, any_value(psi), NULL) AS psi,
       if(n_baseline * n_current > 0, any_value(leaders), NULL) AS leading_values,
       avg(value) FILTER (sized AND old) AS baseline_mean,
       median(value) FILTER (sized AND old) AS baseline_median,
       avg(value) FILTER (sized AND NOT old) AS current_mean,
       median(value) FILTER (sized AND NOT old) AS current_median
FROM (VALUES ('basket_size', true), ('product', false)) measures(measure, sized)
LEFT JOIN observations USING (measure) LEFT JOIN indexes USING (measure) GROUP BY measure
"""

_METRIC_CHECK = f"""
WITH {SERVED_SCORES}
SELECT *, CASE WHEN value IS NULL THEN 'missing' WHEN round(value, 14) < threshold THEN 'below'
               ELSE 'ok' END AS status
FROM (SELECT model, unnest(['Precision@K', 'Recall@K', 'NDCG@K', 'HitRate@K']) AS metric,
             unnest([precision_at_k, recall_at_k, ndcg_at_k, hit_rate_at_k]) AS value,
             unnest({{thresholds}}::DOUBLE[]) AS threshold
      FROM (SELECT DISTINCT model, {{k}} AS k FROM lists) LEFT JOIN model_scores USING (model, k))
"""

METRIC_THRESHOLD_ALERTS = _METRIC_CHECK.format(
    k=10, thresholds=[0.01, 0.01, 0.01, 0.05]
)

METRIC_GOAL_CHECK = _METRIC_CHECK.format(k=5, thresholds=[0.15, 0.10, 0.15, 0.30])
