"""Score requests and customers with a saved model.

Each job loads its model once, up front, so a missing model fails before any output is written.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.operators.features import build_model_features
from riskmill.operators.models import load_model
from riskmill.operators.scoring import (
    DECISION_COLUMNS,
    answer_requests,
    rejections,
    responses,
    score,
)
from riskmill.operators.validation import filter_rejected, validate_features
from riskmill.schema import CUSTOMER_ID, REQUEST_TYPES, to_ddl
from riskmill.sources import files
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import InputFormat, read_feature_inputs, write_table

logger = logging.getLogger(__name__)


def score_requests(
    spark: SparkSession,
    request_path: str,
    model_path: str,
    output_dir: str,
    model_version: str | None = None,
    request_format: str = "parquet",
) -> DataFrame:
    """Score a request log, write JSON ``responses`` and ``rejections``, and return the responses."""
    model = load_model(spark, model_path, model_version)
    response_path = f"{output_dir}/responses"
    rejection_path = f"{output_dir}/rejections"
    files.validate_no_input_overwrite(
        spark, request_path, response_path, rejection_path
    )
    requests_df = spark.read.load(
        request_path, request_format, to_ddl(REQUEST_TYPES), timeZone="UTC"
    )
    # Checkpoint so that request bodies are parsed only once for both outputs.
    results_df = checkpoint_df(answer_requests(requests_df, model))
    responses_df = responses(results_df).drop("requested_at")
    write_table(responses_df, response_path, "json")
    write_table(rejections(results_df), rejection_path, "json")
    _log_outcomes(results_df)
    return responses_df


def score_customer_book(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_dir: str,
    model_version: str | None = None,
    input_format: InputFormat = "csv",
) -> DataFrame:
    """Score every customer from raw transactions, rejecting records that fail request validation.

    Writes two Parquet tables: ``scores``, where rejected customers have no decision, and
    ``refusals``, which lists their violations. Returns the scores.
    """
    model = load_model(spark, model_path, model_version)
    score_path = f"{output_dir}/scores"
    rejection_path = f"{output_dir}/refusals"
    files.validate_no_input_overwrite(spark, input_path, score_path, rejection_path)
    transactions = read_feature_inputs(spark, input_path, input_format)
    decisions_df = score(validate_features(build_model_features(transactions)), model)
    results_df = checkpoint_df(
        project(decisions_df, CUSTOMER_ID, "violations", *DECISION_COLUMNS)
    )

    with_counts_df = with_columns(results_df, violation_count="size(violations)")
    scores_df = project(
        with_counts_df, CUSTOMER_ID, "violation_count", *DECISION_COLUMNS
    )
    rejected_df = project(filter_rejected(results_df), CUSTOMER_ID, "violations")
    write_table(scores_df, score_path, "parquet")
    write_table(rejected_df, rejection_path, "parquet")
    _log_outcomes(results_df)
    return scores_df


def score_table(features_df: DataFrame, model_path: str) -> DataFrame:
    """Score every row of a feature table. Missing values are imputed and no rows are rejected."""
    model = load_model(features_df.sparkSession, model_path)
    return project(score(features_df, model), CUSTOMER_ID, *DECISION_COLUMNS)


def _log_outcomes(results_df: DataFrame) -> None:
    (counts,) = aggregate(
        results_df, records="count(1)", scored="count(risk_label)"
    ).collect()
    logger.info(
        "Scored %d records and refused %d",
        counts.scored,
        counts.records - counts.scored,
    )
