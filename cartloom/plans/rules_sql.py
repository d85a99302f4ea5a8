"""DuckDB reference queries for :mod:`cartloom.plans.rules`."""

from cartloom.plans.shared_sql import CLEAN_LINES, HISTOGRAM, LIVE_LINES

# Expects a held(order_id, item) CTE. Each frequent itemset tracks the baskets that contain it.
_RULE_MINING_TEMPLATE = """
baskets AS (SELECT count(*) AS n_all FROM clean_sizes),
common AS MATERIALIZED (
    SELECT * FROM held
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT n_all FROM baskets)
),
grown(items, holders) AS (
    SELECT [item], list(order_id) FROM common GROUP BY item
    UNION ALL
    SELECT list_append(items, item), list(order_id)
    FROM (SELECT items, unnest(holders) AS order_id FROM grown WHERE len(items) < {max_length})
    JOIN common USING (order_id) WHERE item > items[-1]
    GROUP BY items, item HAVING 100 * count(*) >= (SELECT n_all FROM baskets)
),
itemsets AS MATERIALIZED (SELECT items, len(holders) AS n, n_all FROM grown, baskets),
rules AS MATERIALIZED (
    SELECT a.items AS antecedents, c.items AS consequents, whole.n / whole.n_all AS support,
           whole.n / a.n AS confidence, (whole.n * whole.n_all) / (a.n * c.n) AS lift,
           whole.n AS n_both, a.n AS n_left, c.n AS n_right, whole.n_all
    FROM itemsets whole
    JOIN itemsets a ON list_has_all(whole.items, a.items)
    JOIN itemsets c ON c.items = [x FOR x IN whole.items IF NOT list_contains(a.items, x)]
    WHERE 10 * whole.n >= 3 * a.n AND 5 * whole.n * whole.n_all >= 6 * a.n * c.n
)"""
_BASKET_ITEM_CTES = (
    f"{CLEAN_LINES}, held AS (SELECT order_id, product_id AS item FROM clean_lines)"
)
_RULE_CTES = f"{_BASKET_ITEM_CTES}, {_RULE_MINING_TEMPLATE.format(max_length=3)}"
_PRODUCT_NAME_CTES = """
names AS (
    SELECT item AS product_id, coalesce(product_name, item::VARCHAR) AS name
    FROM (SELECT DISTINCT item FROM common) LEFT JOIN products ON product_id = item
)"""

RULE_LISTS = f"""{_RULE_CTES},
candidates AS (
    SELECT product_id, recommended_id, confidence, lift, support
    FROM rules, unnest(antecedents) a(product_id), unnest(consequents) c(recommended_id)
    QUALIFY row_number() OVER (PARTITION BY product_id, recommended_id
                               ORDER BY lift DESC, confidence DESC, support DESC) = 1
),
product_lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY lift DESC, confidence DESC, support DESC, recommended_id)::INT AS pos
    FROM candidates QUALIFY pos <= 10
),
user_lists AS (
    SELECT user_id, pos, anchor_id, recommended_id AS product_id, lift
    FROM (SELECT user_id, first(product_id ORDER BY frequency DESC, product_id) AS anchor_id
          FROM pairs GROUP BY ALL)
    JOIN product_lists ON product_lists.product_id = anchor_id
)"""

POPULAR_LISTS = """
popular AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS pos, product_id,
           count(*) AS n_baskets
    FROM clean_lines GROUP BY product_id QUALIFY pos <= 10
),
popular_lists AS (SELECT * FROM (SELECT DISTINCT user_id FROM basket_orders), popular)"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_RULE_CTES}
SELECT items AS product_ids, len(items)::INT AS n_products, n AS n_baskets, n / n_all AS support
FROM itemsets
"""

TRAIN_ASSOCIATION_RULES = f"""
WITH RECURSIVE {_RULE_CTES}
SELECT antecedents, consequents, support, confidence, lift,
       support - (n_left / n_all) * (n_right / n_all) AS leverage,
       if(confidence = 1, 'infinity'::DOUBLE, (1 - n_right / n_all) / (1 - confidence))
           AS conviction,
       len(antecedents)::INT AS n_antecedents, len(consequents)::INT AS n_consequents
FROM rules
"""

ASSOCIATION_RULES_ANY_LENGTH = f"""
WITH RECURSIVE {_BASKET_ITEM_CTES}, {_RULE_MINING_TEMPLATE.format(max_length="'infinity'::DOUBLE")}
SELECT antecedents, consequents, len(antecedents || consequents)::INT AS n_products,
       support, confidence, lift
FROM rules
"""

AISLE_ASSOCIATION_RULES = f"""
WITH RECURSIVE {CLEAN_LINES},
held AS (
    SELECT DISTINCT order_id, aisle_id AS item
    FROM clean_lines JOIN products USING (product_id) WHERE aisle_id IS NOT NULL
), {_RULE_MINING_TEMPLATE.format(max_length=3)}
SELECT antecedents, consequents, support, confidence, lift FROM rules
"""

RULE_RECS_BY_PRODUCT = f"""
WITH RECURSIVE {RULE_LISTS}
SELECT product_lists.product_id, pos, recommended_id, product_name AS recommended_name,
       confidence, lift, support
FROM product_lists LEFT JOIN products ON products.product_id = recommended_id
"""

RULE_RECS_BY_USER = f"WITH RECURSIVE {RULE_LISTS} SELECT * FROM user_lists"

POPULAR_BASELINE_RECS = f"""
WITH {CLEAN_LINES}, {POPULAR_LISTS}
SELECT popular_lists.*, frequency IS NOT NULL AS already_bought
FROM popular_lists LEFT JOIN pairs USING (user_id, product_id)
"""

STRONGEST_RULES = f"""
WITH RECURSIVE {_RULE_CTES}, {_PRODUCT_NAME_CTES}
SELECT row_number() OVER (
           ORDER BY lift DESC, confidence DESC, support DESC, antecedents, consequents)::INT AS pos,
       antecedents, consequents,
       array_to_string([name_of[x] FOR x IN antecedents], ' + ') || '  →  '
           || array_to_string([name_of[x] FOR x IN consequents], ' + ') AS label,
       support, confidence, lift
FROM rules, (SELECT map(list(product_id), list(name)) AS name_of FROM names)
QUALIFY pos <= 20
"""

RULE_SUMMARY = f"""
WITH RECURSIVE {_RULE_CTES},
reach AS (
    SELECT count(DISTINCT item) AS n_rule_products,
           100 * n_rule_products / nullif((SELECT count(*) FROM products), 0) AS catalog_pct
    FROM (SELECT unnest(antecedents || consequents) AS item FROM rules)
)
SELECT * FROM (
    SELECT count(*) AS n_rules, avg(support) AS mean_support, avg(confidence) AS mean_confidence,
           avg(lift) AS mean_lift, max(lift) AS max_lift, median(support) AS median_support,
           median(confidence) AS median_confidence, median(lift) AS median_lift,
           count(*) FILTER (lift > 2) AS n_lift_over_2, count(*) FILTER (lift > 5) AS n_lift_over_5
    FROM rules), reach
"""

RULE_METRIC_HISTOGRAMS = f"""
WITH RECURSIVE {_RULE_CTES},
observations(measure, bins, num, den) AS (
    SELECT 'support', 40, n_both, n_all FROM rules
    UNION ALL SELECT 'confidence', 40, n_both, n_left FROM rules
    UNION ALL SELECT 'lift', 40, n_both * n_all, n_left * n_right FROM rules
), {HISTOGRAM}
SELECT measure AS metric, bin, bin_low, bin_high, n AS n_rules FROM histogram
"""

LEADING_ANTECEDENTS = f"""
WITH RECURSIVE {_RULE_CTES}, {_PRODUCT_NAME_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS pos, product_id,
       name AS product_name, count(*) AS n_rules
FROM (SELECT unnest(antecedents) AS product_id FROM rules) JOIN names USING (product_id)
GROUP BY product_id, name QUALIFY pos <= 10
"""

_RULE_METRICS_TEMPLATE = """(
    SELECT count(*) FILTER (has_left AND has_right) / nullif(count(*), 0) AS {side}_support,
           count(*) FILTER (has_left AND has_right) / nullif(count(*) FILTER (has_left), 0)
               AS {side}_confidence,
           {side}_confidence * count(*) / nullif(count(*) FILTER (has_right), 0) AS {side}_lift
    FROM (SELECT list_has_all(items, antecedents) AS has_left,
                 list_has_all(items, consequents) AS has_right
          FROM (SELECT list(product_id) AS items FROM {lines} GROUP BY order_id))
)"""

RULE_DRIFT = f"""
WITH {CLEAN_LINES}, {LIVE_LINES},
origins AS (
    (WITH RECURSIVE {_RULE_CTES} SELECT antecedents, consequents, 'lapsed' AS origin FROM rules)
    UNION ALL
    (WITH RECURSIVE held AS (SELECT order_id, product_id AS item FROM live_lines),
     clean_sizes AS (SELECT DISTINCT order_id FROM live_lines), {_RULE_MINING_TEMPLATE.format(max_length=3)}
     SELECT antecedents, consequents, 'new' FROM rules)
),
compared AS MATERIALIZED (
    SELECT antecedents, consequents, if(count(*) = 2, 'holds', max(origin)) AS status
    FROM origins GROUP BY ALL
)
SELECT * FROM compared,
    LATERAL {_RULE_METRICS_TEMPLATE.format(side="baseline", lines="clean_lines")},
    LATERAL {_RULE_METRICS_TEMPLATE.format(side="current", lines="live_lines")}
"""
