"""Customer segmentation and proxy risk labelling.

The payment data has no loan defaults, so disengagement is used as a proxy: customers are clustered
on recency, frequency and monetary value (RFM), and the least engaged segment is labelled high risk.

These functions scan the RFM DataFrame several times, so it should be materialised. The outputs of
``rfm`` and ``build_model_features`` already are.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from riskmill.functions.numbers import as_double, divide_or_null, round_half_even
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    create_inline_table,
    literal,
    over,
    project,
)
from riskmill.operators import kmeans
from riskmill.operators.preprocessing import Scaler
from riskmill.schema import CUSTOMER_ID, LABEL, RFM_FEATURES, SEGMENT

logger = logging.getLogger(__name__)

NUM_SEGMENTS = 3
SEED = 42
SWEEP_STARTS = 30

# A segment's risk score is its mean recency minus its mean log features times these weights.
FREQUENCY_WEIGHT = 10
MONETARY_WEIGHT = 5

LOG_FEATURES = ("log_frequency", "log_monetary")
SCALED_FEATURES = ("recency_scaled", "frequency_scaled", "monetary_scaled")


@dataclass(frozen=True)
class LabellingResult:
    """Customers with their segment and label, and the profile of each segment."""

    customers: DataFrame
    segments: list[Row]

    @property
    def riskiest(self) -> int | None:
        """The segment labelled high risk."""
        return next((row[SEGMENT] for row in self.segments if row.is_riskiest), None)

    @property
    def label_counts(self) -> dict[int, int]:
        """The number of customers with each label."""
        return {
            label: sum(
                row.customer_count for row in self.segments if row.is_riskiest == label
            )
            for label in (0, 1)
        }


def with_log_features(rfm_df: DataFrame) -> DataFrame:
    """Add ``ln(1 + x)`` of frequency and monetary value, so long tails don't dominate distances."""
    return with_columns(
        rfm_df,
        log_frequency=f"log1p({as_double('frequency')})",
        log_monetary=f"log1p({as_double('monetary')})",
    )


def with_scaled_features(rfm_df: DataFrame) -> DataFrame:
    """Add the log features and the three clustering features scaled by median and IQR."""
    source_columns = dict(zip(SCALED_FEATURES, ("recency", *LOG_FEATURES)))
    unscaled_df = with_columns(with_log_features(rfm_df), **source_columns)
    return Scaler(SCALED_FEATURES, "robust").fit(unscaled_df).transform(unscaled_df)


def with_segments(
    rfm_df: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = SEED,
    num_starts: int = kmeans.STARTS,
) -> DataFrame:
    """Add the log features and ``cluster_no``, which is null when recency is missing."""
    scaled_df = with_scaled_features(rfm_df)
    points = kmeans.prepare_points(scaled_df, SCALED_FEATURES)
    (best_fit,) = kmeans.fit_kmeans(points, [(num_segments, seed)], num_starts)
    clustered_df = kmeans.with_nearest_centre(
        scaled_df, SCALED_FEATURES, best_fit.centres, SEGMENT
    )
    return clustered_df.drop(*SCALED_FEATURES)


def profile_segments(
    clustered_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each segment's size, feature means, risk score and ``is_riskiest`` flag."""
    means_df = aggregate(
        with_log_features(clustered_df.filter(f"{SEGMENT} IS NOT NULL")),
        *group_by,
        SEGMENT,
        customer_count="count(1)",
        **{
            f"avg_{name}": round_half_even(f"avg({as_double(name)})", 2)
            for name in RFM_FEATURES
        },
        **{f"avg_{name}": f"avg({name})" for name in LOG_FEATURES},
    )
    score_expr = (
        f"avg_recency - {FREQUENCY_WEIGHT} * avg_log_frequency"
        f" - {MONETARY_WEIGHT} * avg_log_monetary"
    )
    rank_expr = (
        f"row_number() {over(group_by, f'risk_score DESC NULLS LAST, {SEGMENT}')}"
    )
    return with_columns(
        with_columns(means_df, risk_score=score_expr), is_riskiest=f"{rank_expr} = 1"
    )


def flag_high_risk(clustered_df: DataFrame) -> LabellingResult:
    """Label customers in the riskiest segment 1 and those in other segments 0."""
    profiles = sorted(profile_segments(clustered_df).collect())
    riskiest_segment = LabellingResult(clustered_df, profiles).riskiest
    labelled_df = with_columns(
        clustered_df, **{LABEL: f"int({SEGMENT} = {literal(riskiest_segment)})"}
    )
    return LabellingResult(labelled_df, profiles)


def assign_risk_labels(
    rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> LabellingResult:
    """Segment and label customers, logging the segment profiles and label distribution.

    The segment and label are row-level expressions, so the other columns of ``rfm_df`` are
    preserved without a join.
    """
    result = flag_high_risk(with_segments(rfm_df, num_segments, seed))
    for segment in result.segments:
        logger.info("Segment profile: %s", segment.asDict())
    logger.info("Segment labelled high risk: %s", result.riskiest)
    labelled_count = max(sum(result.label_counts.values()), 1)
    for label, count in result.label_counts.items():
        logger.info(
            "Label %d: %d customers (%.1f%%)",
            label,
            count,
            100 * count / labelled_count,
        )
    return result


def attach_labels(
    features_df: DataFrame,
    labelled_df: DataFrame,
    columns: Sequence[str] = (*RFM_FEATURES, SEGMENT, LABEL),
) -> DataFrame:
    """Left join ``columns`` from ``labelled_df`` onto ``features_df`` by customer ID."""
    return features_df.join(
        project(labelled_df, CUSTOMER_ID, *columns), CUSTOMER_ID, "left"
    )


def refit_segments_from_centres(
    rfm_df: DataFrame, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Refit from ``centres`` and return each customer's segment and ``distance`` to its centre.

    The fit is deterministic and iterates until no assignment changes, so the result is
    reproducible and segment numbers keep their meaning.
    """
    scaled_df = with_scaled_features(rfm_df)
    points = kmeans.prepare_points(scaled_df, SCALED_FEATURES)
    (fit,) = kmeans.iterate(points, [np.array(centres, dtype=float)], kmeans.UNCHANGED)
    valid_df = scaled_df.filter(kmeans.is_valid_point(SCALED_FEATURES))
    clustered_df = kmeans.with_nearest_centre(
        valid_df, SCALED_FEATURES, fit.centres, SEGMENT
    )
    squared_distances = kmeans.squared_distances(SCALED_FEATURES, fit.means)
    return project(
        clustered_df,
        CUSTOMER_ID,
        SEGMENT,
        distance=f"sqrt({squared_distances}[{SEGMENT}])",
    )


def sweep_segment_counts(
    rfm_df: DataFrame,
    k_values: Sequence[int],
    seed: int = SEED,
    num_starts: int = SWEEP_STARTS,
) -> DataFrame:
    """Return each segment's size, centre and squared distance for every ``k`` in ``k_values``.

    Larger ``k`` has more local optima, so this defaults to more initialisations than labelling.
    """
    points = kmeans.prepare_points(with_scaled_features(rfm_df), SCALED_FEATURES)
    fits = kmeans.fit_kmeans(points, [(k, seed) for k in k_values], num_starts)
    schema = {
        "k": "int",
        SEGMENT: "int",
        "customer_count": "bigint",
        **{f"centre_{name}": "double" for name in RFM_FEATURES},
        "squared_distance": "double",
    }
    rows = [
        (
            k,
            segment_no,
            int(fit.counts[segment_no]),
            *centre,
            fit.squared_distances[segment_no],
        )
        for k, fit in zip(k_values, fits)
        for segment_no, centre in enumerate(fit.centres)
    ]
    return create_inline_table(rfm_df.sparkSession, schema, rows)


def compute_label_stability(
    rfm_df: DataFrame,
    seeds: Sequence[int],
    num_segments: int = NUM_SEGMENTS,
    num_starts: int = kmeans.STARTS,
) -> DataFrame:
    """Repeat the labelling for each seed and return how often each customer is high risk.

    Scaling and every pass over the data are shared across seeds. Customers with missing recency
    are never labelled and have a ``run_count`` of 0.
    """
    scaled_df = with_scaled_features(rfm_df)
    points = kmeans.prepare_points(scaled_df, SCALED_FEATURES)
    fits = kmeans.fit_kmeans(
        points, [(num_segments, seed) for seed in seeds], num_starts
    )
    clustered_df = scaled_df
    run_columns = [f"segment_{run_no}" for run_no in range(len(fits))]
    for name, fit in zip(run_columns, fits):
        clustered_df = kmeans.with_nearest_centre(
            clustered_df, SCALED_FEATURES, fit.centres, name
        )
    explode_expr = f"posexplode({array_of(run_columns)}) AS (run_no, {SEGMENT})"
    profiles_df = profile_segments(
        clustered_df.selectExpr(*RFM_FEATURES, explode_expr), ["run_no"]
    )
    riskiest_profiles = profiles_df.filter("is_riskiest").collect()
    flag_exprs = [
        f"IF({run_columns[row.run_no]} = {row[SEGMENT]}, 1, 0)"
        for row in riskiest_profiles
    ]
    counts_df = project(
        clustered_df,
        CUSTOMER_ID,
        run_count=f"IF({run_columns[0]} IS NULL, 0, {len(seeds)})",
        flagged_count=" + ".join(["0", *flag_exprs]),
    )
    return with_columns(
        counts_df,
        flagged_share=divide_or_null("flagged_count", "run_count"),
        is_stable="IF(run_count > 0, flagged_count IN (0, run_count), NULL)",
    )
