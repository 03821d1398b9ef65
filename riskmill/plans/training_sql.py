"""DuckDB SQL equivalents of the ``training`` queries that have exact, deterministic results."""

from riskmill.plans.shared_sql import unpivot_sql
from riskmill.schema import MODEL_FEATURES

CLASS_WEIGHTS = """
SELECT customer_id, is_high_risk,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_high_risk)) AS balanced_weight,
    if(is_high_risk = 0, 1, sum(1 - is_high_risk) OVER () / sum(is_high_risk) OVER ())
        AS ratio_weight
FROM labelled_customers WHERE is_high_risk IN (0, 1)"""

LABEL_DISTRIBUTION = """
WITH classes AS (
    SELECT is_high_risk, count(customer_id) AS m, nullif(sum(m) OVER (), 0)::BIGINT AS n,
        (n + 4) // 5 AS t
    FROM (VALUES (0), (1)) c(is_high_risk) LEFT JOIN labelled_customers USING (is_high_risk)
    GROUP BY is_high_risk),
quotas AS (
    SELECT is_high_risk, m, coalesce(t * m // n + (
        row_number() OVER (ORDER BY t * m % n DESC, is_high_risk) <= t - sum(t * m // n) OVER ()
    )::INT, 0) AS quota
    FROM classes),
sides AS (
    SELECT unnest(['all', 'train', 'test']) AS split, is_high_risk,
        unnest([m, m - quota, quota]) AS customer_count
    FROM quotas)
SELECT *, customer_count / nullif(sum(customer_count) OVER (PARTITION BY split), 0) AS share
FROM sides"""

FEATURE_WOE_BINS = f"""
WITH labelled AS (FROM labelled_customers WHERE is_high_risk IN (0, 1)),
cells AS ({unpivot_sql("labelled", MODEL_FEATURES, "is_high_risk,")}),
sorted AS (SELECT name, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY name),
cuts AS (
    SELECT name, list_sort(list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]))
        AS edges
    FROM sorted),
binned AS (
    SELECT name, is_high_risk, if(x ISNULL, -1, len([e FOR e IN edges IF e < x]))::INT AS bin_no,
        if(x ISNULL, NULL, edges[bin_no + 1]) AS upper_edge
    FROM cells LEFT JOIN cuts USING (name)),
bins AS (
    SELECT name AS feature, bin_no, upper_edge, count(*) FILTER (is_high_risk = 0) AS good_count,
        count(*) FILTER (is_high_risk = 1) AS bad_count
    FROM binned GROUP BY ALL),
shares AS (
    SELECT *, (good_count + 5e-1) / sum(good_count + 5e-1) OVER (PARTITION BY feature) AS g,
        (bad_count + 5e-1) / sum(bad_count + 5e-1) OVER (PARTITION BY feature) AS b
    FROM bins)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe,
    sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares"""
