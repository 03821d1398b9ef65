from collections import Counter

import numpy as np
import pytest

from riskmill.operators import splitting
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.rows import create_df

SCHEMA = "customer_id string, is_high_risk int"


def _generate_customers(low_risk_count: int, high_risk_count: int) -> list[tuple]:
    labels = [0] * low_risk_count + [1] * high_risk_count + [None, 2]
    return [(f"c{i:05}'", label) for i, label in enumerate(labels)]


@pytest.mark.parametrize(
    "low, high, share, quotas",
    [
        (3632, 110, 0.2, (727, 22)),
        (7, 7, 0.2, (2, 1)),
        (6, 9, 0.2, (1, 2)),
        (100, 0, 0.07, (7, 0)),
        (0, 1, 0.2, (0, 1)),
        (0, 0, 0.2, (0, 0)),
    ],
)
def test_holdout_counts_use_largest_remainder_method(low, high, share, quotas):
    assert (
        tuple(splitting.allocate_holdout_counts({0: low, 1: high}, share).values())
        == quotas
    )


def test_stratified_split_has_exact_counts_and_depends_on_seed_not_row_order(spark):
    rows = _generate_customers(19_000, 1001)
    split_rows = to_sorted_rows(
        splitting.stratified_split(create_df(spark, SCHEMA, rows))
    )
    split_sizes = Counter(row[1:] for row in split_rows)
    assert split_sizes == {
        (0, "test"): 3801,
        (0, "train"): 15_199,
        (1, "test"): 200,
        (1, "train"): 801,
    }

    assert (
        to_sorted_rows(splitting.stratified_split(create_df(spark, SCHEMA, rows[::-1])))
        == split_rows
    )
    reseeded_rows = to_sorted_rows(
        splitting.stratified_split(create_df(spark, SCHEMA, rows), seed=43)
    )
    holdout_mask, reseeded_mask = (
        np.array([r[2] == "test" for r in s]) for s in (split_rows, reseeded_rows)
    )
    assert np.mean(holdout_mask & reseeded_mask) == pytest.approx(0.04, abs=0.01)
    for chunk in np.array_split(holdout_mask, 10):
        assert chunk.mean() == pytest.approx(0.2, abs=0.04)


def test_fold_sizes_differ_by_at_most_one_within_a_class(spark):
    folds = to_sorted_rows(
        splitting.assign_stratified_folds(
            create_df(spark, SCHEMA, _generate_customers(103, 3))
        )
    )
    fold_sizes = Counter(row[1:] for row in folds)
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [20, 20, 21, 21, 21]
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_bucket_refinement_does_not_change_fold_assignment(spark, monkeypatch):
    customers_df = create_df(spark, SCHEMA, _generate_customers(9000, 40))
    expected_folds = to_sorted_rows(splitting.assign_stratified_folds(customers_df))
    monkeypatch.setattr(splitting, "SORTABLE_DRAWS", 1)
    assert (
        to_sorted_rows(splitting.assign_stratified_folds(customers_df))
        == expected_folds
    )


def test_label_distribution_includes_missing_class_and_empty_split(spark):
    split_df = splitting.stratified_split(
        create_df(spark, SCHEMA, _generate_customers(1, 0))
    )
    assert_rows_equal(
        splitting.compute_label_distribution(split_df),
        [
            ("all", 0, 1, 1),
            ("all", 1, 0, 0),
            ("test", 0, 1, 1),
            ("test", 1, 0, 0),
            ("train", 0, 0, None),
            ("train", 1, 0, None),
        ],
    )


def test_balanced_and_ratio_weights_equalise_class_totals(spark):
    weighted_df = splitting.with_class_weights(
        create_df(spark, SCHEMA, _generate_customers(6, 2))
    )
    totals_df = weighted_df.groupBy("is_high_risk").sum(
        "balanced_weight", "ratio_weight"
    )
    assert_rows_equal(totals_df, [(0, 4, 6), (1, 4, 6)])
