"""Queries for request validation, scoring with saved models, and model monitoring."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.jobs.scoring import score_customer_book, score_requests, score_table
from riskmill.operators import monitoring
from riskmill.operators.models import (
    LogisticModel,
    get_logistic_model,
    collect_logistic_models,
)
from riskmill.operators.scoring import get_top_reasons
from riskmill.operators.validation import (
    accepted,
    validate_requests,
    explode_violations,
)
from riskmill.schema import CUSTOMER_ID, MODEL_FEATURES
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import read_table, table_path, read_transaction_table

IN_SERVICE = "LogisticRegression_v1"
SUCCESSOR = "LogisticRegression_v2"
MIGRATION_CUTOFFS = ("2024-03-01", "2024-04-01")


def _read_model(
    spark: SparkSession, data_dir: str, version: str = IN_SERVICE
) -> LogisticModel:
    return get_logistic_model(read_table(spark, data_dir, "model_terms"), version)


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_table(spark, data_dir, "score_requests"))


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field validation failure for each scoring request."""
    return explode_violations(_read_validated_requests(spark, data_dir), "request_id")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 typed feature columns for valid requests, with defaults applied."""
    valid_requests = accepted(_read_validated_requests(spark, data_dir))
    return project(valid_requests, "request_id", CUSTOMER_ID, *MODEL_FEATURES)


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with the production model."""
    requests_path = table_path(data_dir, "score_requests")
    terms_path = table_path(data_dir, "model_terms")
    return score_requests(
        spark, requests_path, terms_path, new_scratch_path(spark, "answers"), IN_SERVICE
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each high-risk decision."""
    requests = request_features(spark, data_dir)
    return get_top_reasons(
        requests, _read_model(spark, data_dir), ["request_id"]
    ).distinct()


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the production model, then score the labelled customers with it."""
    model_path = new_scratch_path(spark, "model")
    _read_model(spark, data_dir).write().overwrite().save(model_path)
    return score_table(read_table(spark, data_dir, "labelled_customers"), model_path)


def customer_scores_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all customers, rejecting records that fail the scoring service's validation rules."""
    source_path = table_path(data_dir, "raw_transactions")
    terms_path = table_path(data_dir, "model_terms")
    output_dir = new_scratch_path(spark, "customer-book")
    return score_customer_book(
        spark, source_path, terms_path, output_dir, IN_SERVICE, "parquet"
    )


def saved_model_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on labelled customers outside its training data."""
    models = collect_logistic_models(read_table(spark, data_dir, "model_terms"))
    customers = read_table(spark, data_dir, "labelled_customers")
    return monitoring.revalidate(customers, list(models.values()))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production and candidate models' decisions on logged requests."""
    production = _read_model(spark, data_dir)
    candidate = _read_model(spark, data_dir, SUCCESSOR)
    return monitoring.compare_versions(
        request_features(spark, data_dir), production, candidate
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training population and scoring requests."""
    baseline = read_table(spark, data_dir, "labelled_customers")
    return monitoring.feature_drift(
        baseline, request_features(spark, data_dir), MODEL_FEATURES
    )


def risk_label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by risk label transition between two consecutive month ends."""
    transactions = read_transaction_table(spark, data_dir)
    return monitoring.label_migration(
        transactions, _read_model(spark, data_dir), *MIGRATION_CUTOFFS
    )
