"""DuckDB definitions of the deterministic queries in ``segments``."""

from riskmill.plans.customers_sql import CUSTOMER_RFM
from riskmill.plans.shared_sql import round_half_even, number


def _robust_scale_sql(column: str) -> str:
    iqr = (
        f"quantile_cont({column}, 0.75) OVER () - quantile_cont({column}, 0.25) OVER ()"
    )
    return (
        f"({column} - quantile_cont({column}, 0.5) OVER ()) / if({iqr} = 0, 1, {iqr})"
    )


RFM_ROBUST_SCALED = f"""
SELECT customer_id, log_frequency, log_monetary,
    {_robust_scale_sql("recency")} AS recency_scaled,
    {_robust_scale_sql("log_frequency")} AS frequency_scaled,
    {_robust_scale_sql("log_monetary")} AS monetary_scaled
FROM (
    SELECT *, ln(1 + frequency) AS log_frequency, ln(1 + monetary) AS log_monetary
    FROM ({CUSTOMER_RFM}))"""

SEGMENT_RISK_PROFILE = f"""
SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, cluster_no) = 1 AS is_riskiest
FROM (
    SELECT cluster_no, count(*) AS customer_count,
        {round_half_even("avg(recency)", 2)} AS avg_recency,
        {round_half_even("avg(frequency)", 2)} AS avg_frequency,
        {round_half_even("avg(spend)", 2)} AS avg_monetary,
        avg(ln(if(frequency > -1, 1 + frequency, NULL))) AS avg_log_frequency,
        avg(ln(if(spend > -1, 1 + spend, NULL))) AS avg_log_monetary,
        avg_recency - 10 * avg_log_frequency - 5 * avg_log_monetary AS risk_score
    FROM (SELECT *, {number("monetary")} AS spend FROM labelled_customers)
    WHERE cluster_no IS NOT NULL GROUP BY cluster_no)"""
