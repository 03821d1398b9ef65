"""DuckDB definitions of the ``streams`` query results after all available data is processed."""

from riskmill.plans.customers_sql import CUSTOMER_BEHAVIOR, CUSTOMER_RFM
from riskmill.plans.preparation_sql import IN_HISTORY, VALIDATED_LINES, preprocess_sql
from riskmill.plans.scoring_sql import RESPONSES
from riskmill.plans.shared_sql import TRANSACTIONS

CSV_INGEST_STREAM = f"""
SELECT file_id,
    count(*) FILTER (outcome != 'header') AS line_count,
    count(*) FILTER (outcome = 'empty') AS empty_count,
    count(*) FILTER (outcome = 'quarantined') AS quarantined_count,
    count(*) FILTER (outcome = 'accepted') AS accepted_count,
    count(*) FILTER (outcome = 'accepted' AND start_time IS NULL) AS untimed_count,
    coalesce(sum(amount) FILTER (outcome = 'accepted'), 0) AS total_amount
FROM {VALIDATED_LINES} GROUP BY file_id"""

CUSTOMER_RFM_STREAM = f"""
SELECT customer_id, last_transaction, recency, frequency, monetary
FROM ({CUSTOMER_RFM}) JOIN ({CUSTOMER_BEHAVIOR}) USING (customer_id)"""

DAILY_FRAUD_STREAM = f"""
SELECT transaction_start_time::DATE AS txn_date, product_category, count(*) AS row_count,
    count(*) FILTER (received_at > transaction_start_time + INTERVAL 24 HOURS) AS late_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS purchase_total,
    coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count,
    fraud_count / nullif(count(fraud_result), 0) AS fraud_rate
FROM {TRANSACTIONS}
WHERE transaction_start_time IS NOT NULL AND product_category IS NOT NULL
GROUP BY txn_date, product_category"""

PREPROCESS_STREAM = preprocess_sql(IN_HISTORY, "min(x)", "max(x) - min(x)")

SCORE_REQUESTS_STREAM = f"SELECT * FROM {RESPONSES} WHERE risk_label IS NOT NULL"

LATEST_CUSTOMER_SCORE_STREAM = f"""
SELECT customer_id, * EXCLUDE (customer_id) FROM ({SCORE_REQUESTS_STREAM}) WHERE customer_id != ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

SCORING_MONITOR_STREAM = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
    count(*) - count(risk_label) AS rejected_count, count(risk_label) AS scored_count,
    count(*) FILTER (is_high_risk) AS high_risk_count, avg(risk_probability) AS avg_probability
FROM (SELECT DISTINCT * FROM {RESPONSES}) GROUP BY hour_start"""
