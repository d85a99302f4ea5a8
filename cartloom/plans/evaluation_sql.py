"""DuckDB SQL equivalents of the plans in :mod:`cartloom.plans.evaluation`."""

from cartloom.plans.rules_sql import POPULAR_LISTS, RULE_LISTS
from cartloom.plans.shared_sql import TRUTH

# Requires a CTE lists(model, user_id, pos, product_id).
_SCORE_CTES = """
user_scores AS (
    SELECT model, user_id, k, n_truth, count(*) FILTER (hit AND pos BETWEEN 1 AND k) AS hits,
           hits / k AS precision_at_k, hits / n_truth AS recall_at_k,
           sum(if(hit AND pos BETWEEN 1 AND k, 1 / log2(pos + 1), 0))
               / list_sum([1 / log2(i + 2) FOR i IN range(least(k, n_truth))]) AS ndcg_at_k
    FROM lists JOIN truth_sizes USING (user_id)
    LEFT JOIN (SELECT *, true AS hit FROM truth) USING (user_id, product_id)
    CROSS JOIN (VALUES (5), (10)) cutoffs(k)
    GROUP BY model, user_id, k, n_truth
),
model_scores AS (
    SELECT model, k, count(*) AS n_users, avg(precision_at_k) AS precision_at_k,
           avg(recall_at_k) AS recall_at_k, avg(ndcg_at_k) AS ndcg_at_k,
           avg((hits > 0)::INT) AS hit_rate_at_k,
           coalesce((SELECT count(DISTINCT product_id) FROM lists WHERE model = user_scores.model)
                    / nullif((SELECT count(*) FROM products), 0), 0) AS coverage
    FROM user_scores GROUP BY model, k
)"""

SERVED_SCORES = f"{TRUTH}, lists AS (SELECT * FROM served_lists), {_SCORE_CTES}"

GROUND_TRUTH = f"""
WITH {TRUTH}
SELECT user_id, list_sort(list(DISTINCT product_id)) AS product_ids,
       count(DISTINCT product_id) AS n_products, count(*) AS n_lines
FROM truth_lines GROUP BY ALL
"""

RANKING_METRICS_BY_USER = f"WITH {SERVED_SCORES} SELECT * FROM user_scores"

RANKING_METRICS_BY_MODEL = f"WITH {SERVED_SCORES} SELECT * FROM model_scores"

RULES_VERSUS_BASELINE = f"""
WITH RECURSIVE {RULE_LISTS}, {POPULAR_LISTS}, {TRUTH},
lists AS (
    SELECT * FROM (
        SELECT 'FP-Growth' AS model, user_id, pos, product_id FROM user_lists
        UNION ALL SELECT 'Popular', user_id, pos, product_id FROM popular_lists)
    SEMI JOIN truth USING (user_id)
), {_SCORE_CTES}
SELECT * FROM model_scores
"""

BASKET_SIZE_UPLIFT = f"""
WITH {SERVED_SCORES},
baseline AS (
    SELECT count(*) AS n_truth_users, avg(size) AS baseline_size, median(size) AS median_size
    FROM (SELECT count(*) AS size FROM truth_lines GROUP BY user_id)
)
SELECT model, baseline.*, coalesce(hit_rate_at_k, 0) AS hit_rate_at_10,
       0.1 * hit_rate_at_10 AS uplift, baseline_size + uplift AS projected_size
FROM (SELECT DISTINCT model, 10 AS k FROM lists) LEFT JOIN model_scores USING (model, k), baseline
"""

ORDER_VALUE_LIFT = """
WITH invoices AS (
    SELECT coalesce(sum(revenue), 0) AS value FROM invoice_lines
    WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
prices AS (SELECT product_id, avg(unit_price) AS price FROM invoice_lines GROUP BY ALL),
models AS (
    SELECT model, (SELECT avg(value) FROM invoices) AS aov_baseline, avg(price) AS avg_price
    FROM served_lists LEFT JOIN prices USING (product_id) GROUP BY model
)
SELECT *, aov_baseline + 0.1 * avg_price AS aov_projected,
       100 * (aov_projected / nullif(aov_baseline, 0) - 1) AS lift_pct
FROM models
"""

LIVE_MODEL_COMPARISON = """
WITH bought AS (SELECT DISTINCT user_id, product_id, true AS bought FROM live_order_lines),
outcomes AS (
    SELECT model, user_id, bool_or(pos BETWEEN 1 AND 10 AND bought IS NOT NULL) AS hit
    FROM served_lists LEFT JOIN bought USING (user_id, product_id)
    WHERE user_id IN (SELECT user_id FROM bought) GROUP BY ALL
),
duels AS (
    SELECT a.model AS model_a, b.model AS model_b, a.hit AS hit_a, b.hit AS hit_b
    FROM outcomes a JOIN outcomes b USING (user_id)
),
models AS (SELECT DISTINCT model FROM served_lists)
SELECT model_a, model_b, count(hit_a) AS n_users, avg(hit_a::INT) AS hit_rate_a,
       avg(hit_b::INT) AS hit_rate_b, count(*) FILTER (hit_a AND NOT hit_b) AS only_a,
       count(*) FILTER (hit_b AND NOT hit_a) AS only_b,
       (only_a - only_b) / sqrt(nullif(only_a + only_b, 0)) AS z,
       CASE WHEN z > 1.96 THEN model_a WHEN z < -1.96 THEN model_b END AS winner
FROM models a(model_a) JOIN models b(model_b) ON model_a < model_b
LEFT JOIN duels USING (model_a, model_b) GROUP BY model_a, model_b
"""

# Covers only the rows of evaluate_product_pages that do not depend on trained ALS factors.
COUNTED_PRODUCT_PAGE_SCORES = f"""
WITH RECURSIVE {RULE_LISTS}, {POPULAR_LISTS},
carts AS (
    SELECT order_id AS user_id, list(DISTINCT product_id) AS held,
           first(product_id ORDER BY add_to_cart_order NULLS LAST, product_id) AS anchor
    FROM order_products_train JOIN basket_orders USING (order_id)
    WHERE eval_set = 'train' GROUP BY order_id HAVING len(held) > 1
),
truth AS (
    SELECT user_id, product_id FROM carts, unnest(held) h(product_id) WHERE product_id <> anchor
),
truth_sizes AS (SELECT user_id, len(held) - 1 AS n_truth FROM carts),
pages(model, anchor, pos, product_id) AS (
    SELECT 'rules', product_id, pos, recommended_id FROM product_lists
    UNION ALL
    SELECT 'together', a.product_id, row_number() OVER (
        PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS place, b.product_id
    FROM clean_lines a JOIN clean_lines b USING (order_id)
    WHERE a.product_id <> b.product_id GROUP BY a.product_id, b.product_id QUALIFY place <= 10
    UNION ALL
    SELECT 'popular', anchor, row_number() OVER (PARTITION BY anchor ORDER BY pos), product_id
    FROM (SELECT DISTINCT anchor FROM carts), popular WHERE product_id <> anchor
),
lists AS (SELECT model, user_id, pos, product_id FROM carts JOIN pages USING (anchor)), {_SCORE_CTES}
SELECT model, k, n_carts, n_users AS n_served, columns('_at_k') * n_users / n_carts
FROM model_scores, (SELECT count(*) AS n_carts FROM carts)
"""
