"""Approximate queries that trade a small, known error for fewer passes or smaller shuffles."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import evaluation, sketches
from riskmill.operators.profiling import get_columns_of_kind
from riskmill.schema import MODEL_FEATURES, MONEY_COLUMNS
from riskmill.sources.tables import read_table, read_transaction_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of transaction amounts and values, including the tails."""
    return sketches.approx_percentiles(
        read_transaction_table(spark, data_dir), MONEY_COLUMNS, PERCENTS
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the transactions."""
    transactions_df = read_transaction_table(spark, data_dir)
    return sketches.approx_cardinality(
        transactions_df, get_columns_of_kind(transactions_df, "text")
    )


def approx_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's median amount and distinct batch and product counts."""
    return sketches.approx_customer_features(read_transaction_table(spark, data_dir))


def approx_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in all 25 model features using approximate quartiles."""
    customers_df = read_table(spark, data_dir, "labelled_customers")
    outliers_df = sketches.approx_outliers(customers_df, MODEL_FEATURES)
    return outliers_df.withColumnRenamed("column_name", "feature")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training run's ROC AUC to within 0.005."""
    scores_df = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores")
    )
    return evaluation.approx_roc_auc(scores_df, ["run_id"])
