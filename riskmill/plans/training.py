"""Queries that split the labelled customers and train models on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.functions.times import TimestampLike
from riskmill.jobs import audits
from riskmill.jobs.end_to_end import RiskScoringPipeline
from riskmill.jobs.explaining import build_scorecard, explain_boosted_model
from riskmill.jobs.training import train_model
from riskmill.operators import splitting
from riskmill.operators.scorecard import WoeBinner
from riskmill.operators.splitting import SEED, TEST_SHARE
from riskmill.operators.training import (
    GBTTrainer,
    RandomForestTrainer,
    LogisticTrainer,
    TrainingSet,
)
from riskmill.schema import CUSTOMER_ID, LABEL, MODEL_FEATURES, RFM_FEATURES
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import read_table, table_path, read_transaction_table

# Two months on either side, so that counts and totals of both periods are comparable.
VALIDATION_CUTOFF = "2024-02-01"


def _read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_customers")


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split labelled customers into train and test sets, preserving exact class proportions."""
    labels = project(_read_labelled_customers(spark, data_dir), CUSTOMER_ID, LABEL)
    return splitting.stratified_split(labels, test_share, seed)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution overall and in the train and test sets."""
    return splitting.compute_label_distribution(stratified_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row weights that balance the minority high-risk class against the majority class."""
    return splitting.with_class_weights(
        project(_read_labelled_customers(spark, data_dir), CUSTOMER_ID, LABEL)
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return train and test predictions."""
    return train_model(
        _read_labelled_customers(spark, data_dir),
        LogisticTrainer(),
        new_scratch_path(spark, "logistic"),
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and return train and test predictions."""
    return train_model(
        _read_labelled_customers(spark, data_dir),
        RandomForestTrainer(),
        new_scratch_path(spark, "forest"),
    )


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return train and test predictions."""
    return train_model(
        _read_labelled_customers(spark, data_dir),
        GBTTrainer(),
        new_scratch_path(spark, "boosted"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic model on all labelled customers and return its coefficients for audit."""
    model = LogisticTrainer().fit(
        TrainingSet.of(_read_labelled_customers(spark, data_dir), MODEL_FEATURES)
    )
    return (
        model.covering(MODEL_FEATURES)
        .term_table(spark)
        .drop("model_version", "feature_no")
    )


def feature_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weight of evidence per decile bin and its information value."""
    return (
        WoeBinner(MODEL_FEATURES)
        .fit(_read_labelled_customers(spark, data_dir))
        .table(spark)
    )


def woe_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable logistic scorecard on binned features and return its predictions."""
    return build_scorecard(
        _read_labelled_customers(spark, data_dir), new_scratch_path(spark, "scorecard")
    )


def boosted_explanations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the boosted model's score for each customer."""
    return explain_boosted_model(
        _read_labelled_customers(spark, data_dir),
        new_scratch_path(spark, "explanations"),
    )


def train_without_rfm(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] = RFM_FEATURES
) -> DataFrame:
    """Compare logistic probabilities with and without the features used to derive the label."""
    metrics_path = new_scratch_path(spark, "leakage-metrics")
    return audits.leakage_check(
        _read_labelled_customers(spark, data_dir), metrics_path, exclude
    )


def cross_validated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's out-of-fold probability from five-fold cross-validation."""
    metrics_path = new_scratch_path(spark, "fold-metrics")
    return audits.cross_validate(
        _read_labelled_customers(spark, data_dir), LogisticTrainer(), metrics_path
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = VALIDATION_CUTOFF
) -> DataFrame:
    """Evaluate the best pre-cutoff model against labels rebuilt from post-cutoff data."""
    return audits.out_of_time_validation(
        read_transaction_table(spark, data_dir), cutoff
    )


def transactions_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling, training and scoring pipeline and return each customer's risk score."""
    source_path = table_path(data_dir, "raw_transactions")
    return RiskScoringPipeline(
        spark, source_path, new_scratch_path(spark, "scores"), "parquet"
    ).run()
