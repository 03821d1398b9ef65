"""Profiling queries for transactions and labelled customers."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.jobs.unknown_exports import profile_export_lines
from riskmill.operators import correlation, distributions, portfolio, profiling
from riskmill.operators.distributions import describe, numeric_summary
from riskmill.operators.splitting import CLASSES
from riskmill.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_ID,
    LABEL,
    MODEL_FEATURES,
    MONEY_COLUMNS,
    RECEIVED_AT,
    START_TIME,
)
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import (
    replace_blanks_with_null,
    read_table,
    read_transaction_table,
)

PREVIEW_ORDER = (
    RECEIVED_AT,
    "transaction_id",
    CUSTOMER_ID,
    "product_category",
    "amount",
    START_TIME,
)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction column's type, missing count, and distinct count or range."""
    return profiling.profile_table(read_transaction_table(spark, data_dir))


def inferred_csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV export column's inferred type, missing count, range and fraud correlation."""
    lines = read_table(spark, data_dir, "export_lines")
    report_dir = new_scratch_path(spark, "profile")
    return profile_export_lines(
        lines, report_dir, {"amount": "double"}, missing=("?", "tbc")
    )


def first_arrivals_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five transactions received, ordered independently of file layout."""
    raw = project(read_table(spark, data_dir, "raw_transactions"), *PREVIEW_ORDER)
    return profiling.preview(replace_blanks_with_null(raw), PREVIEW_ORDER)


def portfolio_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time span and the customer, transaction, fraud, debit and credit counts."""
    return portfolio.portfolio_facts(read_transaction_table(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per transaction column, counting unparseable timestamps as missing."""
    return profiling.missing_report(
        profiling.profile_columns(read_transaction_table(spark, data_dir))
    )


def describe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of the monetary columns."""
    return describe(
        numeric_summary(read_transaction_table(spark, data_dir), MONEY_COLUMNS)
    )


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of the monetary columns to identify which need a log transform."""
    summary = numeric_summary(read_transaction_table(spark, data_dir), MONEY_COLUMNS)
    return distributions.skew_profile(summary)


def box_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and IQR outlier counts for the monetary columns."""
    return distributions.box_summary(
        read_transaction_table(spark, data_dir), MONEY_COLUMNS
    )


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60-bin histograms of amount, purchase amount, log purchase amount and value."""
    return portfolio.amount_histograms(read_transaction_table(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked transaction counts per category, channel, provider and pricing strategy."""
    return profiling.value_counts(
        read_transaction_table(spark, data_dir), CATEGORY_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of numeric transaction columns."""
    transactions = read_transaction_table(spark, data_dir)
    numeric_columns = profiling.get_columns_of_kind(transactions, "number")
    return correlation.correlation_matrix(transactions, numeric_columns)


def fraud_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric transaction columns by their correlation with the fraud flag."""
    transactions = read_transaction_table(spark, data_dir)
    numeric_columns = profiling.get_columns_of_kind(transactions, "number")
    return correlation.target_correlations(
        transactions, numeric_columns, "fraud_result"
    )


def fraud_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average amount and value of fraudulent and non-fraudulent transactions."""
    return portfolio.fraud_comparison(read_transaction_table(spark, data_dir))


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by fraud rate."""
    return portfolio.fraud_rate_by(
        read_transaction_table(spark, data_dir), "product_category"
    )


def outlier_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rates of transaction value outliers and inliers within each category."""
    return portfolio.outlier_fraud_by(
        read_transaction_table(spark, data_dir), "product_category"
    )


def customer_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for customer activity, spend and tenure."""
    activity = portfolio.compute_customer_activity(
        read_transaction_table(spark, data_dir)
    )
    summary = numeric_summary(activity, activity.columns)
    return describe(summary).withColumnRenamed("column_name", "measure")


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-bin histograms of transaction count and total amount per customer, with medians."""
    transactions = read_transaction_table(spark, data_dir)
    activity = portfolio.compute_customer_activity(
        transactions, portfolio.BINNED_ACTIVITY
    )
    medians = distributions.column_quantiles(
        activity, activity.columns, {"median": 0.5}
    )
    return portfolio.customer_histograms(activity, medians)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the model features and label to detect target leakage."""
    customers = read_table(spark, data_dir, "labelled_customers")
    return correlation.pairwise_correlations(customers, (*MODEL_FEATURES, LABEL))


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each model feature, grouped by risk label."""
    customers = read_table(spark, data_dir, "labelled_customers")
    summary = numeric_summary(customers, MODEL_FEATURES, {LABEL: CLASSES})
    return describe(summary, places=None).withColumnRenamed("column_name", "feature")
