"""Queries that aggregate transactions into customer-level features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.times import TimestampLike
from riskmill.jobs.incremental import FeatureTable
from riskmill.operators import features, rfm
from riskmill.operators.distributions import describe, numeric_summary
from riskmill.schema import RFM_FEATURES
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import read_transaction_table

REPORTING_DATE = "2024-03-15"
MONTH_ENDS = ("2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 22 behavioural features for each customer."""
    return features.customer_features(read_transaction_table(spark, data_dir))


def customer_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25 risk model features (behavioural and RFM) for each customer."""
    return features.build_model_features(read_transaction_table(spark, data_dir)).drop(
        "snapshot_time"
    )


def customer_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table incrementally, merging one batch per month of receipt."""
    table = FeatureTable(spark, new_scratch_path(spark, "feature-table"))
    table.apply_monthly(read_transaction_table(spark, data_dir))
    return table.read()


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's activity, spend, first and last transaction, categories and fraud."""
    return features.summarise_customer_behavior(read_transaction_table(spark, data_dir))


def customer_time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's hour-of-day and day-of-week transaction patterns."""
    return features.summarise_customer_time_patterns(
        read_transaction_table(spark, data_dir)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM as of one day after the latest transaction."""
    return rfm.rfm(read_transaction_table(spark, data_dir))


def customer_rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: TimestampLike = REPORTING_DATE
) -> DataFrame:
    """Compute RFM relative to ``snapshot``. Later transactions are still included."""
    return rfm.rfm(read_transaction_table(spark, data_dir), snapshot).drop(
        "snapshot_time"
    )


def rfm_monthly_backfill(
    spark: SparkSession, data_dir: str, snapshots: Sequence[TimestampLike] = MONTH_ENDS
) -> DataFrame:
    """Compute point-in-time RFM at each month end, for backtesting."""
    return rfm.compute_rfm_history(read_transaction_table(spark, data_dir), snapshots)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for recency, frequency and monetary value across customers."""
    summary_df = numeric_summary(customer_rfm(spark, data_dir), RFM_FEATURES)
    return describe(summary_df).withColumnRenamed("column_name", "measure")
