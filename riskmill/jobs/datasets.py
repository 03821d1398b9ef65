"""Build the customer feature table and labelled training dataset from raw transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.functions.times import TimestampLike
from riskmill.operators.features import customer_features, build_model_features
from riskmill.operators.segmentation import SEED, NUM_SEGMENTS, assign_risk_labels
from riskmill.schema import LABELLED_TYPES
from riskmill.sources import files
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import InputFormat, read_feature_inputs, write_table

logger = logging.getLogger(__name__)


def build_customer_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: InputFormat = "csv",
    output_format: str = "csv",
) -> DataFrame:
    """Write and return the 22 behavioural features for each customer."""
    files.validate_no_input_overwrite(spark, input_path, output_path)
    files.validate_table_location(spark, output_path)
    transactions_df = read_feature_inputs(spark, input_path, input_format)
    features_df = checkpoint_df(customer_features(transactions_df))
    write_table(features_df, output_path, output_format)
    logger.info("Read %d transactions from %s", transactions_df.count(), input_path)
    logger.info("Wrote %d customers to %s", features_df.count(), output_path)
    return features_df


def labelled_dataset(
    transactions_df: DataFrame,
    snapshot: TimestampLike | None = None,
    segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Build the 28-column training dataset: customer ID, 25 features, segment and label.

    Features and RFM come from a single aggregation by ``customer_id``, and the label is added to
    the same row, so no customer can be dropped or duplicated.
    """
    features_df = build_model_features(transactions_df, snapshot)
    return project(
        assign_risk_labels(features_df, segments, seed).customers, *LABELLED_TYPES
    )


def build_labelled_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: InputFormat = "csv",
    output_format: str = "csv",
    snapshot: TimestampLike | None = None,
    segments: int = NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Write and return the features, segment and proxy risk label for each customer."""
    files.validate_no_input_overwrite(spark, input_path, output_path)
    files.validate_table_location(spark, output_path)
    transactions_df = read_feature_inputs(spark, input_path, input_format)
    labelled_df = labelled_dataset(transactions_df, snapshot, segments, seed)
    write_table(labelled_df, output_path, output_format)
    logger.info("Wrote the labelled dataset to %s", output_path)
    return labelled_df
