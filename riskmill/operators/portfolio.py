"""Portfolio-level transaction reports: summary statistics, spending and fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc_nulls_last

from riskmill.functions.numbers import divide_or_null, total
from riskmill.functions.sql import aggregate, with_columns, project, quoted
from riskmill.functions.times import add_one_day, utc_date
from riskmill.operators.distributions import FENCES, IS_OUTLIER, histograms, with_fences
from riskmill.operators.features import summarise_customer_behavior
from riskmill.operators.profiling import time_span_aggregates
from riskmill.operators.quantiles import exact_quantiles
from riskmill.operators.ranking import with_rank
from riskmill.schema import CUSTOMER_ID, RECEIVED_AT, START_TIME
from riskmill.sources.scratch import checkpoint_df, checkpoint_with_stats

AMOUNT_BINS = 60
CUSTOMER_BINS = 50
ACTIVITY_MEASURES = ("transaction_count", "total_amount", "avg_amount", "tenure_days")
BINNED_ACTIVITY = ("transaction_count", "total_amount")


def portfolio_facts(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary of time span, customers, transactions, fraud, debits and credits."""
    row_count = "count(1)"
    customer_count = f"count(DISTINCT {CUSTOMER_ID})"
    debit_count = "count_if(amount > 0)"
    credit_count = "count_if(amount < 0)"
    return aggregate(
        transactions,
        row_count=row_count,
        **time_span_aggregates(START_TIME),
        customer_count=customer_count,
        transaction_count="count(DISTINCT transaction_id)",
        rows_per_customer=divide_or_null(row_count, customer_count),
        fraud_count=total("fraud_result"),
        fraud_rate="avg(fraud_result)",
        debit_count=debit_count,
        debit_share=divide_or_null(debit_count, row_count),
        credit_count=credit_count,
        credit_share=divide_or_null(credit_count, row_count),
    )


def select_amount_series(transactions: DataFrame) -> DataFrame:
    """Select the amount, transaction value, purchase amount and log-transformed purchase amount."""
    purchase = "IF(amount > 0, amount, NULL)"
    return project(
        transactions,
        "amount",
        "txn_value",
        purchase=purchase,
        log_purchase=f"ln(1 + {purchase})",
    )


def amount_histograms(
    transactions: DataFrame, bins: int = AMOUNT_BINS, moments: DataFrame | None = None
) -> DataFrame:
    """Compute a histogram for each column of ``select_amount_series``.

    Pass ``moments`` to reuse precomputed ``numeric_moments`` of those columns.
    """
    series_df = select_amount_series(transactions)
    return histograms(series_df, series_df.columns, bins, moments)


def compute_customer_activity(
    transactions: DataFrame, measures: Sequence[str] = ACTIVITY_MEASURES
) -> DataFrame:
    """Compute per-customer activity measures and checkpoint them for reuse across aggregations."""
    return checkpoint_df(project(summarise_customer_behavior(transactions), *measures))


def customer_histograms(
    activity_df: DataFrame, medians_df: DataFrame, bins: int = CUSTOMER_BINS
) -> DataFrame:
    """Compute histograms of per-customer transaction count and total amount, with their medians.

    ``medians_df`` has one row of ``column_name`` and ``median`` per measure.
    """
    series_medians_df = project(
        medians_df, series="column_name", series_median="median"
    )
    histograms_df = histograms(activity_df, BINNED_ACTIVITY, bins)
    customer_counts_df = histograms_df.withColumnRenamed("row_count", "customer_count")
    return customer_counts_df.join(broadcast(series_medians_df), "series")


def fraud_comparison(transactions: DataFrame) -> DataFrame:
    """Compute the average amount, average value and transaction count per fraud flag."""
    return aggregate(
        transactions.filter("fraud_result IS NOT NULL"),
        "fraud_result",
        avg_amount="avg(amount)",
        avg_value="avg(txn_value)",
        transaction_count="count(transaction_id)",
        fraud_label="CASE fraud_result WHEN 0 THEN 'Not Fraud' WHEN 1 THEN 'Fraud' END",
    )


def fraud_rate_by(
    transactions: DataFrame, column: str = "product_category"
) -> DataFrame:
    """Rank the non-null values of ``column`` by descending fraud rate."""
    rates_df = aggregate(
        transactions.filter(f"{quoted(column)} IS NOT NULL"),
        column,
        flag_count="count(fraud_result)",
        fraud_count=total("fraud_result"),
        fraud_rate="avg(fraud_result)",
    )
    return with_rank(rates_df, [], [desc_nulls_last("fraud_rate"), asc(quoted(column))])


def outlier_fraud_by(
    transactions: DataFrame, column: str = "product_category"
) -> DataFrame:
    """Compare fraud rates inside and outside the ``txn_value`` IQR fences, per ``column`` value."""
    non_null_df = transactions.filter(
        f"{quoted(column)} IS NOT NULL AND txn_value IS NOT NULL"
    )
    values_df = project(non_null_df, column, "fraud_result", value="double(txn_value)")
    quartiles_df = exact_quantiles(values_df, [column], {"q1": 0.25, "q3": 0.75})
    fences = checkpoint_with_stats(project(with_fences(quartiles_df), column, *FENCES))
    return aggregate(
        fences.looked_up_by(values_df, [column]),
        column,
        **{name: f"max({name})" for name in FENCES},
        outlier_count=f"count_if({IS_OUTLIER})",
        inlier_count=f"count_if(NOT {IS_OUTLIER})",
        outlier_fraud_rate=f"avg(IF({IS_OUTLIER}, fraud_result, NULL))",
        inlier_fraud_rate=f"avg(IF({IS_OUTLIER}, NULL, fraud_result))",
    )


def aggregate_daily_fraud(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases and fraud by UTC date and category, for batch or streaming input.

    A row is late if it was received more than 24 hours after its start time. Rows without a start
    time are grouped under a null date, because a filter here would be pushed down below the
    timestamp parsing and cause it to run twice.
    """
    categorised_df = transactions.filter("product_category IS NOT NULL")
    return aggregate(
        with_columns(categorised_df, txn_date=utc_date(START_TIME)),
        "txn_date",
        "product_category",
        row_count="count(1)",
        late_count=f"count_if({RECEIVED_AT} > {add_one_day(START_TIME)})",
        purchase_total=total("IF(amount > 0, amount, NULL)"),
        fraud_count=total("fraud_result"),
        fraud_rate="avg(fraud_result)",
    )
