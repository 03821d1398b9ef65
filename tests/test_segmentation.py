import logging

import numpy as np
import pytest

from riskmill.jobs.datasets import build_labelled_dataset
from riskmill.operators import kmeans, segmentation
from riskmill.plans import customers_sql, segments
from riskmill.schema import LABELLED_TYPES
from riskmill.sources.tables import read_labelled_dataset, table_path
from tests.support import brute_force
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
)
from tests.support.rows import create_df

RFM_SCHEMA = "customer_id string, recency bigint, frequency bigint, monetary double"


@pytest.fixture(scope="module")
def points(data_dir):
    rfm = run_duckdb_query(customers_sql.CUSTOMER_RFM, data_dir).to_pandas()
    return brute_force.scale_rfm(rfm.set_index("customer_id"))


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return segments.rfm_risk_labels(spark, data_dir).toPandas().set_index("customer_id")


def test_clustering_cost_is_close_to_best_reference_restart(labelled, points):
    clusters = labelled.loc[points.index, "cluster_no"].astype(int)
    centroids = points.groupby(clusters).mean().to_numpy()
    distances = brute_force.squared_distances(points.to_numpy(), centroids)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    cost = distances[np.arange(len(points)), clusters].sum()
    assert cost <= 1.02 * brute_force.best_kmeans_cost(points.to_numpy(), 3)


def test_least_engaged_segment_is_labelled_high_risk(labelled):
    means = labelled.groupby("cluster_no").mean()
    risk_scores = (
        means["recency"].round(2)
        - 10 * means["log_frequency"]
        - 5 * means["log_monetary"]
    )
    assert list(means["is_high_risk"]) == list(means.index == risk_scores.idxmax())
    missing_recency = labelled["recency"].isna()
    assert (
        missing_recency.any()
        and (labelled["is_high_risk"].isna() == missing_recency).all()
    )


def test_refit_from_initial_centroids_matches_lloyd_reference(spark, data_dir, points):
    actual = (
        segments.rfm_segments_from_centres(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    clusters, squared_distances = brute_force.run_lloyd_kmeans(
        points.to_numpy(), segments.STARTING_CENTRES
    )
    assert len(actual) == len(points)
    assert list(actual.loc[points.index, "cluster_no"]) == list(clusters)
    assert actual.loc[points.index, "distance"].to_numpy() == pytest.approx(
        np.sqrt(squared_distances)
    )


def test_sweep_finds_low_cost_clustering_for_each_k(spark, data_dir, points):
    sweep = segments.segment_count_sweep(spark, data_dir).toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for k, cluster_stats in sweep.sort_values("cluster_no").groupby("k"):
        centroids = cluster_stats.filter(like="centre").to_numpy()
        distances = brute_force.squared_distances(points.to_numpy(), centroids)
        assignments = distances.argmin(axis=1)
        assert list(cluster_stats["customer_count"]) == list(np.bincount(assignments))
        assert centroids == pytest.approx(
            points.groupby(assignments).mean().to_numpy(), abs=0.02
        )
        costs = cluster_stats["squared_distance"].to_numpy()
        assert costs == pytest.approx(np.bincount(assignments, distances.min(axis=1)))
        assert costs.sum() <= 1.05 * brute_force.best_kmeans_cost(points.to_numpy(), k)


def test_label_stability_counts_labels_across_seeds(spark, data_dir, labelled):
    stability = segments.label_stability_by_seed(
        spark, data_dir, seeds=[42, 42]
    ).toPandas()
    stability = stability.set_index("customer_id").loc[labelled.index]
    assert list(stability["flagged_count"]) == list(
        2 * labelled["is_high_risk"].fillna(0)
    )
    assert list(stability["run_count"]) == list(2 * labelled["is_high_risk"].notna())
    assert stability["is_stable"].dropna().all()


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    close_points_df = create_df(
        spark, "x double", [(0.0,)] * 5 + [(0.001,), (None,), (float("inf"),)]
    )
    (fit,) = kmeans.fit_kmeans(kmeans.prepare_points(close_points_df, ["x"]), [(3, 42)])
    assert fit.centres.tolist() == [[0.0], [0.001]] and fit.counts.tolist() == [5, 1]


def test_different_seeds_find_unstable_customers_in_ambiguous_data(spark):
    # Customers are evenly spaced on a circle, so any rotation of the three clusters fits equally well.
    angles = np.linspace(0, 2 * np.pi, 36, endpoint=False)
    rows = [
        (f"c{a}", int(1000 + 900 * np.cos(a)), 5, np.expm1(5 + np.sin(a)))
        for a in angles
    ]
    stability = segmentation.compute_label_stability(
        create_df(spark, RFM_SCHEMA, rows), seeds=range(6)
    ).toPandas()
    assert set(stability["is_stable"]) == {True, False} and set(
        stability["run_count"]
    ) == {6}


def test_every_restart_uses_all_points_regardless_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(5)
    blobs = np.concatenate([rng.normal(centre, 0.6, (200, 2)) for centre in (-6, 0, 6)])
    points = kmeans.prepare_points(
        create_df(spark, "x double, y double", blobs.tolist()), ["x", "y"]
    )
    calls, original_iterate = [], kmeans.iterate

    def iterate_spy(points, starts, **kwargs):
        calls.append((starts, fits := original_iterate(points, starts, **kwargs)))
        return fits

    monkeypatch.setattr(kmeans, "iterate", iterate_spy)
    monkeypatch.setattr(kmeans, "MERGED_AT_ONCE", 2)
    for partitioned_df in (points.coalesce(1), points.repartition(3)):
        (fit,) = kmeans.fit_kmeans(partitioned_df, [(3, 42)])
        assert fit.counts.tolist() == [200] * 3
        assert fit.means == pytest.approx(blobs.reshape(3, 200, 2).mean(axis=1))
    (starts, fits), (repartitioned_starts, _) = calls
    assert len(np.unique(starts, axis=0)) == 10 and np.array_equal(
        starts, repartitioned_starts
    )
    assert [restart_fit.counts.sum() for restart_fit in fits] == [600] * 10


def test_ties_use_lowest_centroid_index_and_empty_cluster_keeps_centroid(spark):
    points = kmeans.prepare_points(create_df(spark, "x double", [(0.0,)]), ["x"])
    (fit,) = kmeans.iterate(points, [np.array([[1.0], [-1.0]])])
    assert fit.means.tolist() == [[0.0], [-1.0]] and fit.counts.tolist() == [1, 0]


def test_customers_with_null_recency_are_retained_unlabelled(spark):
    labelling = segmentation.assign_risk_labels(
        create_df(spark, RFM_SCHEMA, [("ann", None, 1, 0.0)])
    )
    assert labelling.riskiest is None
    assert_rows_equal(
        labelling.customers.select("cluster_no", "is_high_risk"), [(None, None)]
    )


def test_risk_ties_use_lowest_cluster_id_and_labels_are_left_joined(spark):
    rows = [("ann", 9, 1, 5.0, 2), ("bo", 9, 1, 5.0, 1), ("cy", 1, 9, 50.0, 0)]
    labelling = segmentation.flag_high_risk(
        create_df(spark, f"{RFM_SCHEMA}, cluster_no int", rows)
    )
    assert labelling.riskiest == 1 and labelling.label_counts == {0: 2, 1: 1}
    features_df = create_df(spark, "customer_id string", [("bo",), ("new",)])
    joined_df = segmentation.attach_labels(features_df, labelling.customers)
    assert_rows_equal(joined_df, [("bo", 9, 1, 5, 1, 1), ("new", *[None] * 5)])


def test_labelled_dataset_round_trips_through_parquet(
    spark, small_dir, tmp_path, caplog
):
    input_path = table_path(small_dir, "raw_transactions")
    with caplog.at_level(logging.INFO, "riskmill"):
        labelled_df = build_labelled_dataset(
            spark, input_path, str(tmp_path), "parquet"
        )
    assert dict(labelled_df.dtypes) == LABELLED_TYPES
    assert_tables_equal(read_labelled_dataset(spark, str(tmp_path)), labelled_df)
    expected_features = run_duckdb_query(
        customers_sql.CUSTOMER_MODEL_FEATURES, small_dir
    )
    assert_tables_equal(
        labelled_df.drop("cluster_no", "is_high_risk"), expected_features
    )
    for message in (
        "Snapshot date: 2024",
        "Segment profile",
        "labelled high risk",
        "Label 1",
    ):
        assert message in caplog.text
