"""Streaming queries that process all available data in a stored table and return the result."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators.preprocessing import Preprocessor
from riskmill.plans.preparation import ROW_KEYS, SCALED_NAMES, history
from riskmill.plans.scoring import IN_SERVICE
from riskmill.schema import CATEGORY_COLUMNS, MONEY_COLUMNS
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import table_path, read_transaction_table
from riskmill.streaming.requests import (
    LatestScoreStream,
    RequestStream,
    ScoringMonitorStream,
    ScoringStream,
)
from riskmill.streaming.transactions import (
    DailyFraudStream,
    ExportIngestStream,
    PreprocessStream,
    RfmStream,
)


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and count accepted, quarantined and empty lines per file."""
    source_path = table_path(data_dir, "export_lines")
    return ExportIngestStream(
        spark, source_path, new_scratch_path(spark, "stream")
    ).catch_up()


def customer_rfm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics from running totals."""
    source_path = table_path(data_dir, "raw_transactions")
    return RfmStream(spark, source_path, new_scratch_path(spark, "stream")).catch_up()


def daily_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud and purchases by event date and category, including late-arriving rows."""
    source_path = table_path(data_dir, "raw_transactions")
    return DailyFraudStream(
        spark, source_path, new_scratch_path(spark, "stream")
    ).catch_up()


def preprocess_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform incoming transactions with a min-max preprocessor fitted on historical data."""
    stage_path = new_scratch_path(spark, "fitted-stage")
    preprocessor = Preprocessor(MONEY_COLUMNS, CATEGORY_COLUMNS, "minmax", ROW_KEYS)
    preprocessor.fit_and_save(
        history(read_transaction_table(spark, data_dir)), stage_path
    )
    source_path = table_path(data_dir, "raw_transactions")
    stream = PreprocessStream(
        spark, source_path, new_scratch_path(spark, "stream"), stage_path
    )
    return stream.catch_up().withColumnsRenamed(SCALED_NAMES)


def _run_request_stream(
    job: type[RequestStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    source_path = table_path(data_dir, "score_requests")
    terms_path = table_path(data_dir, "model_terms")
    return job(
        spark, source_path, new_scratch_path(spark, "stream"), terms_path, IN_SERVICE
    ).catch_up()


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring service's responses to valid requests."""
    return _run_request_stream(ScoringStream, spark, data_dir)


def latest_customer_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk decision for each customer."""
    return _run_request_stream(LatestScoreStream, spark, data_dir)


def scoring_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request, rejection and high-risk counts, and the mean risk probability."""
    return _run_request_stream(ScoringMonitorStream, spark, data_dir)
