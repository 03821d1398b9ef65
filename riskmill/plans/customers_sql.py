"""DuckDB reference SQL for the queries in ``customers``."""

from riskmill.plans.shared_sql import (
    TRANSACTIONS,
    days_between,
    unpivot_sql,
    padded,
    summary_stats_sql,
)
from riskmill.schema import RFM_FEATURES

_LAST_TRANSACTION = "max(transaction_start_time)"
_TENURE = days_between("min(transaction_start_time)", _LAST_TRANSACTION)
_SNAPSHOT = f"(SELECT {_LAST_TRANSACTION} + INTERVAL 24 HOURS FROM {TRANSACTIONS})"
_PER_CUSTOMER = (
    f"FROM {TRANSACTIONS} WHERE customer_id IS NOT NULL GROUP BY customer_id"
)

BEHAVIOUR_AGGREGATES = f"""
    count(transaction_id) AS total_transactions,
    count(DISTINCT batch_id) AS unique_batches,
    coalesce(sum(amount), 0) AS total_amount,
    avg(amount) AS avg_amount,
    coalesce(stddev_samp(amount), 0) AS std_amount,
    max(amount) AS max_amount,
    min(amount) AS min_amount,
    quantile_cont(amount, 0.5) AS median_amount,
    coalesce(sum(txn_value), 0)::BIGINT AS total_value,
    avg(txn_value) AS avg_value,
    max(txn_value) AS max_value,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT product_category) AS unique_categories,
    count(DISTINCT provider_id) AS unique_providers,
    count(DISTINCT channel_id) AS unique_channels,
    coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count,
    count(*) FILTER (amount > 0) AS positive_count,
    count(*) FILTER (amount < 0) AS negative_count,
    fraud_count / nullif(total_transactions, 0) AS fraud_rate,
    positive_count / nullif(total_transactions, 0) AS positive_amount_ratio,
    {_TENURE} AS tenure_days,
    total_transactions / if(tenure_days = 0, 1, tenure_days) AS transaction_velocity"""


def rfm_aggregates(snapshot: str) -> str:
    """Build the SQL aggregates for recency, frequency and monetary value."""
    return f"""
    {days_between(_LAST_TRANSACTION, snapshot)} AS recency,
    count(*) AS frequency,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS monetary"""


CUSTOMER_FEATURES = f"SELECT customer_id, {BEHAVIOUR_AGGREGATES} {_PER_CUSTOMER}"

CUSTOMER_MODEL_FEATURES = f"""
SELECT customer_id, {BEHAVIOUR_AGGREGATES}, {rfm_aggregates(_SNAPSHOT)} {_PER_CUSTOMER}"""

CUSTOMER_FEATURES_INCREMENTAL = f"""
SELECT customer_id, {BEHAVIOUR_AGGREGATES},
    date_trunc('month', max(received_at))::DATE AS last_delivery
{_PER_CUSTOMER}"""

CUSTOMER_BEHAVIOR = f"""
SELECT customer_id,
    count(transaction_id) AS transaction_count,
    coalesce(sum(amount), 0) AS total_amount,
    avg(amount) AS avg_amount,
    {_LAST_TRANSACTION} AS last_transaction,
    min(transaction_start_time) AS first_transaction,
    count(DISTINCT product_category) AS unique_products,
    coalesce(sum(fraud_result), 0)::BIGINT AS fraud_count,
    {_TENURE} AS tenure_days
{_PER_CUSTOMER}"""

CUSTOMER_TIME_PATTERNS = f"""
WITH times AS (
    SELECT customer_id, transaction_start_time AS t, hour(t) AS h, isodow(t) - 1 AS d,
        count(t) OVER (PARTITION BY customer_id, hour(t)) AS in_hour,
        count(t) OVER (PARTITION BY customer_id, isodow(t)) AS on_day
    FROM {TRANSACTIONS} WHERE customer_id IS NOT NULL)
SELECT customer_id,
    count(t) AS timed_count,
    count(DISTINCT t::DATE) AS active_days,
    first(h ORDER BY in_hour DESC, h)::INT AS usual_hour,
    first(d ORDER BY on_day DESC, d)::INT AS usual_day_of_week,
    avg((d >= 5)::INT) AS weekend_share
FROM times GROUP BY customer_id"""

CUSTOMER_RFM = f"""
SELECT customer_id, {_SNAPSHOT} AS snapshot_time, {rfm_aggregates(_SNAPSHOT)} {_PER_CUSTOMER}"""

CUSTOMER_RFM_AT_SNAPSHOT = f"""
SELECT customer_id, {rfm_aggregates("TIMESTAMP '2024-03-15'")} {_PER_CUSTOMER}"""

RFM_MONTHLY_BACKFILL = f"""
SELECT moment::DATE AS snapshot_date, customer_id, {rfm_aggregates("moment")}
FROM {TRANSACTIONS}
JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) s(moment)
    ON transaction_start_time < moment
WHERE customer_id IS NOT NULL GROUP BY moment, customer_id"""

RFM_SUMMARY = f"""
WITH rfm AS ({CUSTOMER_RFM})
SELECT name AS measure, {summary_stats_sql(2)}
FROM ({unpivot_sql(padded("rfm"), RFM_FEATURES)}) GROUP BY name"""
