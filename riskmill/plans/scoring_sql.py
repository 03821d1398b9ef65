"""DuckDB definitions of the queries in ``scoring``."""

from riskmill.plans.customers_sql import (
    BEHAVIOUR_AGGREGATES,
    CUSTOMER_MODEL_FEATURES,
    rfm_aggregates,
)
from riskmill.plans.evaluation_sql import metrics_sql
from riskmill.plans.shared_sql import TRANSACTIONS, round_half_even, unpivot_sql
from riskmill.schema import MODEL_FEATURES, camel_case

_PRODUCTION_MODEL_FILTER = "model_version = 'LogisticRegression_v1'"
_INTEGER_FEATURES = [
    name
    for name in MODEL_FEATURES
    if name.startswith("unique_")
    or name.endswith(("_count", "_days", "recency", "frequency"))
]

_RULES = f"""(
    SELECT name, field,
        name IN {_INTEGER_FEATURES} AS is_whole,
        name IN ('std_amount', 'fraud_count', 'fraud_rate') AS is_optional,
        CASE WHEN name LIKE 'unique%' OR name = 'frequency' THEN 1
             WHEN name NOT LIKE '%amount' OR name = 'std_amount' THEN 0 END AS lowest,
        if(name IN ('fraud_rate', 'positive_amount_ratio'), 1, NULL) AS highest
    FROM (
        SELECT unnest({list(MODEL_FEATURES)}) AS name,
            unnest({list(map(camel_case, MODEL_FEATURES))}) AS field))"""

# Parse each distinct request into fields with a numeric value (x) and any violated rule,
# then filter to the valid requests.
_VALIDATION_CTES = rf"""
bodies AS (
    SELECT DISTINCT request_id,
        if(json_valid(request_body) AND regexp_matches(request_body, '^\s*\{{'), request_body, NULL)
            AS body
    FROM score_requests),
given AS (
    SELECT request_id, e.key AS field, last(e.value ->> '$' ORDER BY e.id) AS spelled
    FROM bodies, json_each(body) e GROUP BY request_id, e.key),
fields AS (
    SELECT request_id, name, wanted.field,
        CASE WHEN given.field IS NULL AND is_optional THEN 0
             WHEN regexp_full_match(spelled, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN try_cast(spelled AS DOUBLE) END AS x,
        CASE WHEN given.field IS NULL AND NOT is_optional THEN 'missing'
             WHEN x IS NULL OR NOT isfinite(x) THEN 'type'
             WHEN is_whole AND (x != floor(x) OR try_cast(coalesce(spelled, '0') AS BIGINT) ISNULL)
                THEN 'type'
             WHEN x < lowest THEN 'minimum'
             WHEN x > highest THEN 'maximum' END AS broken
    FROM (SELECT request_id, r.* FROM bodies, {_RULES} r WHERE body IS NOT NULL) wanted
    LEFT JOIN given USING (request_id, field)),
accepted AS (FROM fields QUALIFY count(broken) OVER (PARTITION BY request_id) = 0)"""

_CONTRIBUTION = (
    "weight * (coalesce(x, fill_value) - centre) / if(spread = 0, 1, spread)"
)


def _score_sql(source: str, keys: str) -> str:
    """Build SQL for ``z``, ``probability`` and ``label`` per record and model from ``name, x`` rows."""
    return f"""(
    SELECT {keys}, model_version, sum({_CONTRIBUTION} ORDER BY feature_no) AS z,
        1 / (1 + exp(least(-z, 700))) AS probability,
        if(probability >= 0.5, 'HIGH RISK', 'LOW RISK') AS label
    FROM (SELECT *, feature AS name FROM (SELECT DISTINCT {keys} FROM {source}), model_terms)
    LEFT JOIN {source} USING ({keys}, name)
    GROUP BY {keys}, model_version)"""


_DECISION = f"""
    {round_half_even("probability", 4)} AS risk_probability, probability >= 0.5 AS is_high_risk,
    label AS risk_label, 'LogisticRegression_v1' AS model_version"""

RESPONSES = f"""(
    WITH {_VALIDATION_CTES}
    SELECT request_id, customer_id, make_timestamp(epoch_us(requested_at)) AS requested_at,
        {_DECISION}
    FROM score_requests
    LEFT JOIN (FROM {_score_sql("accepted", "request_id")} WHERE {_PRODUCTION_MODEL_FILTER}) USING (request_id))"""

REQUEST_VIOLATIONS = f"""
WITH {_VALIDATION_CTES}
SELECT request_id, field, broken AS "rule"
FROM score_requests JOIN (
    SELECT request_id, field, broken FROM fields WHERE broken IS NOT NULL
    UNION ALL SELECT request_id, 'body', 'malformed' FROM bodies WHERE body IS NULL
) USING (request_id)"""

_TYPED_FEATURES = ", ".join(
    f"(max(x) FILTER (name = '{name}'))::{'BIGINT' if name in _INTEGER_FEATURES else 'DOUBLE'} AS {name}"
    for name in MODEL_FEATURES
)

REQUEST_FEATURES = f"""
WITH {_VALIDATION_CTES}
FROM (SELECT request_id, customer_id FROM score_requests)
JOIN (SELECT request_id, {_TYPED_FEATURES} FROM accepted GROUP BY request_id) USING (request_id)"""

SCORE_REQUESTS_JOB = (
    f"SELECT * EXCLUDE (requested_at) FROM {RESPONSES} WHERE risk_label IS NOT NULL"
)

SCORE_REASONS = f"""
WITH {_VALIDATION_CTES},
contributions AS (
    SELECT *, {_CONTRIBUTION} AS contribution FROM accepted JOIN model_terms ON name = feature
    WHERE {_PRODUCTION_MODEL_FILTER} AND request_id IN (SELECT request_id FROM {RESPONSES} WHERE is_high_risk))
SELECT request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY contribution DESC, feature_no, feature))::INT AS reason_no,
    feature, x AS feature_value, contribution
FROM contributions WHERE contribution > 0 QUALIFY reason_no <= 3"""

MODEL_VERSION_COMPARISON = f"""
WITH {_VALIDATION_CTES}, scored AS {_score_sql("accepted", "request_id")},
changes AS (
    SELECT a.label AS label_v1, b.label AS label_v2, a.probability AS p1, b.probability AS p2
    FROM scored a JOIN scored b USING (request_id)
    WHERE a.model_version = 'LogisticRegression_v1' AND b.model_version = 'LogisticRegression_v2'),
labels AS (SELECT unnest(['HIGH RISK', 'LOW RISK']))
SELECT label_v1, label_v2, count(p1) AS request_count,
    avg(p1) AS avg_probability_v1, avg(p2) AS avg_probability_v2
FROM (FROM labels a(label_v1), labels b(label_v2)) LEFT JOIN changes USING (label_v1, label_v2)
GROUP BY label_v1, label_v2"""

_CUSTOMER_VALUES = f"""
customer_values AS ({unpivot_sql("labelled_customers", MODEL_FEATURES, "customer_id,")})"""

REQUEST_FEATURE_DRIFT = f"""
WITH {_VALIDATION_CTES}, {_CUSTOMER_VALUES},
edges AS (
    SELECT name, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (
        SELECT name, list(x ORDER BY x) AS sorted
        FROM customer_values WHERE x IS NOT NULL GROUP BY name)),
bins AS (
    SELECT name, len([e FOR e IN edges IF e < x]) AS bin,
        count(x) FILTER (side = 'baseline') AS in_baseline,
        count(x) FILTER (side = 'request') AS in_requests
    FROM (
        SELECT name, x, 'baseline' AS side FROM customer_values
        UNION ALL SELECT name, x, 'request' FROM accepted
        UNION ALL SELECT name, NULL, NULL FROM {_RULES}
    ) LEFT JOIN edges USING (name) GROUP BY name, bin),
shares AS (
    SELECT *,
        greatest(in_baseline / nullif(sum(in_baseline) OVER (PARTITION BY name), 0), 0.0001) AS b,
        greatest(in_requests / nullif(sum(in_requests) OVER (PARTITION BY name), 0), 0.0001) AS r
    FROM bins)
SELECT name AS feature, sum(in_baseline)::BIGINT AS baseline_count,
    sum(in_requests)::BIGINT AS request_count,
    if(baseline_count > 0 AND request_count > 0, sum((r - b) * ln(r / b)), NULL) AS stability_index
FROM shares GROUP BY name"""

SAVED_MODEL_SCORES = f"""
WITH {_CUSTOMER_VALUES}
SELECT customer_id, {_DECISION} FROM {_score_sql("customer_values", "customer_id")} WHERE {_PRODUCTION_MODEL_FILTER}
"""

SAVED_MODEL_REVALIDATION = f"""
WITH {_CUSTOMER_VALUES},
scores AS (
    FROM {_score_sql("customer_values", "customer_id")} JOIN labelled_customers USING (customer_id)
    WHERE is_high_risk IN (0, 1))
SELECT model_version, coalesce(positives + negatives, 0) AS customer_count,
    coalesce(accuracy, 0) AS accuracy, coalesce("precision", 0) AS "precision",
    coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1, roc_auc
FROM (SELECT DISTINCT model_version FROM model_terms)
LEFT JOIN {metrics_sql("scores", "model_version", "z")} USING (model_version)"""

CUSTOMER_SCORES_FROM_TRANSACTIONS = f"""
WITH customers AS ({CUSTOMER_MODEL_FEATURES}),
fields AS (
    SELECT * REPLACE (if(is_optional, coalesce(x, 0), x) AS x)
    FROM ({unpivot_sql("customers", MODEL_FEATURES, "customer_id,")}) JOIN {_RULES} USING (name)),
verdicts AS (
    SELECT customer_id,
        (count(*) FILTER (x IS NULL OR isinf(x) OR x < lowest OR x > highest))::INT
            AS violation_count
    FROM fields GROUP BY customer_id)
SELECT verdicts.customer_id, violation_count, {_DECISION}
FROM verdicts LEFT JOIN {_score_sql("fields", "customer_id")} scores
    ON verdicts.customer_id = scores.customer_id AND violation_count = 0 AND {_PRODUCTION_MODEL_FILTER}"""

RISK_LABEL_MIGRATION = f"""
WITH customers AS (
    SELECT customer_id, cutoff, {BEHAVIOUR_AGGREGATES}, {rfm_aggregates("cutoff")}
    FROM {TRANSACTIONS}
    JOIN (VALUES (TIMESTAMP '2024-03-01'), (TIMESTAMP '2024-04-01')) c(cutoff)
        ON transaction_start_time < cutoff
    WHERE customer_id IS NOT NULL GROUP BY customer_id, cutoff),
fields AS ({unpivot_sql("customers", MODEL_FEATURES, "customer_id, cutoff,")})
SELECT label_before, label_after, count(*) AS customer_count
FROM (
    SELECT coalesce(max(label) FILTER (month(cutoff) = 3), 'NEW') AS label_before,
        max(label) FILTER (month(cutoff) = 4) AS label_after
    FROM {_score_sql("fields", "customer_id, cutoff")} WHERE {_PRODUCTION_MODEL_FILTER} GROUP BY customer_id)
GROUP BY label_before, label_after"""
