"""Queries that segment customers and derive the proxy risk label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import project
from riskmill.operators import segmentation
from riskmill.operators.rfm import rfm
from riskmill.operators.segmentation import (
    LOG_FEATURES,
    SCALED_FEATURES,
    SEED,
    NUM_SEGMENTS,
)
from riskmill.schema import CUSTOMER_ID
from riskmill.sources.tables import read_table, read_transaction_table

# Scaled recency, frequency and monetary value of the active, occasional and lapsed segments.
STARTING_CENTRES = ((-0.5, 1, 1), (0.5, -0.5, -0.5), (1, -1, -3))
SEGMENT_COUNTS = (2, 3, 4, 5, 6)
STABILITY_SEEDS = tuple(range(SEED, SEED + 5))


def _load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm(read_transaction_table(spark, data_dir)).drop("snapshot_time")


def rfm_robust_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-transformed and robust-scaled RFM features used for clustering."""
    scaled = segmentation.with_scaled_features(_load_rfm(spark, data_dir))
    return project(scaled, CUSTOMER_ID, *LOG_FEATURES, *SCALED_FEATURES)


def rfm_risk_labels(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Assign each customer to a segment and label the least engaged segment high risk."""
    return segmentation.assign_risk_labels(
        _load_rfm(spark, data_dir), segments, seed
    ).customers


def rfm_segments_from_centres(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = STARTING_CENTRES,
) -> DataFrame:
    """Refit segments from fixed initial centroids so the result is reproducible for audits."""
    return segmentation.refit_segments_from_centres(_load_rfm(spark, data_dir), centres)


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into two to six segments to validate the choice of three."""
    return segmentation.sweep_segment_counts(_load_rfm(spark, data_dir), SEGMENT_COUNTS)


def label_stability_by_seed(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = STABILITY_SEEDS
) -> DataFrame:
    """Measure how often each customer is labelled high risk across random seeds."""
    return segmentation.compute_label_stability(_load_rfm(spark, data_dir), seeds)


def segment_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's profile and risk score, and flag the riskiest segment."""
    return segmentation.profile_segments(
        read_table(spark, data_dir, "labelled_customers")
    )
