"""DuckDB statements stating what the basket analyses return (used by the tests).

The itemset statement enumerates sets of up to four products level by level (each level
only from frequent smaller sets); the tests also check that no larger set is frequent.
"""

from __future__ import annotations

from shopstar.plans.model_sql import CURRENT_LINES_DETAIL_SQL

_ITEMS = f"""
i AS (SELECT DISTINCT order_id, product_id FROM ({CURRENT_LINES_DETAIL_SQL})
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM i),
p AS (SELECT product_id, count(*) AS k FROM i GROUP BY product_id)
"""

BASKET_PAIRS_SQL = f"""
WITH {_ITEMS},
pr AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
       FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / n.n AS support, orders / pa.k AS confidence_ab,
       (orders / n.n) / ((pa.k / n.n) * (pb.k / n.n)) AS lift
FROM pr JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b CROSS JOIN n
"""

_FREQUENT = f"""
{_ITEMS},
f1 AS (SELECT product_id AS a FROM p WHERE k * 100 >= (SELECT n FROM n)),
j AS (SELECT * FROM i WHERE product_id IN (SELECT a FROM f1)),
s1 AS (SELECT [product_id] AS itemset, count(*) AS orders FROM j GROUP BY product_id HAVING count(*) * 100 >= (SELECT n FROM n)),
s2 AS (SELECT [a.product_id, b.product_id] AS itemset, count(*) AS orders FROM j a
       JOIN j b ON a.order_id = b.order_id AND a.product_id < b.product_id
       GROUP BY 1 HAVING count(*) * 100 >= (SELECT n FROM n)),
s3 AS (SELECT [a.product_id, b.product_id, c.product_id] AS itemset, count(*) AS orders FROM j a
       JOIN j b ON a.order_id = b.order_id AND a.product_id < b.product_id
       JOIN j c ON a.order_id = c.order_id AND b.product_id < c.product_id
       WHERE [a.product_id, b.product_id] IN (SELECT itemset FROM s2)
       GROUP BY 1 HAVING count(*) * 100 >= (SELECT n FROM n)),
s4 AS (SELECT [a.product_id, b.product_id, c.product_id, d.product_id] AS itemset, count(*) AS orders FROM j a
       JOIN j b ON a.order_id = b.order_id AND a.product_id < b.product_id
       JOIN j c ON a.order_id = c.order_id AND b.product_id < c.product_id
       JOIN j d ON a.order_id = d.order_id AND c.product_id < d.product_id
       WHERE [a.product_id, b.product_id, c.product_id] IN (SELECT itemset FROM s3)
       GROUP BY 1 HAVING count(*) * 100 >= (SELECT n FROM n)),
f AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s4)
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH {_FREQUENT}
SELECT itemset, CAST(len(itemset) AS BIGINT) AS size, orders, orders / (SELECT n FROM n) AS support FROM f
"""

ASSOCIATION_RULES_SQL = f"""
WITH {_FREQUENT},
r AS (SELECT itemset, orders, unnest(itemset) AS consequent FROM f WHERE len(itemset) >= 2),
ra AS (SELECT list_filter(itemset, lambda x: x <> consequent) AS antecedent, consequent, orders FROM r)
SELECT ra.antecedent, ra.consequent, ra.orders / (SELECT n FROM n) AS support, ra.orders / fa.orders AS confidence,
       (ra.orders / fa.orders) / (fc.orders / (SELECT n FROM n)) AS lift
FROM ra JOIN f fa ON fa.itemset = ra.antecedent JOIN f fc ON fc.itemset = [ra.consequent]
WHERE ra.orders / fa.orders >= 0.1
"""
