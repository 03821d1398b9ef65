"""Check that approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from riskmill.operators import sketches
from riskmill.plans import estimates
from riskmill.sources.tables import table_path
from tests.support.compare import assert_rows_equal, collect_by_key, to_sorted_rows
from tests.support.rows import NAN, create_df, make_payment, transactions


def _read_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name)).replace({"": None})


def _assert_near_rank(values: pd.Series, estimate: float, quantile: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + 0.001) * values.count() + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * values.count() - 1


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    transactions_pdf = _read_table(data_dir, "raw_transactions")
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == 14
    for row in actual:
        assert row.value_count == transactions_pdf[row.column_name].count()
        _assert_near_rank(
            transactions_pdf[row.column_name], row.estimate, row.percent / 100
        )


def test_approx_feature_outliers_use_iqr_fences(spark, data_dir):
    customers_pdf = _read_table(data_dir, "labelled_customers")
    actual = estimates.approx_feature_outliers(spark, data_dir).collect()
    assert len(actual) == 25
    for row in actual:
        values = customers_pdf[row.feature]
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            _assert_near_rank(values, estimate, quantile)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert (
            row.outlier_count
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    transactions_pdf = _read_table(data_dir, "raw_transactions")
    actual = estimates.approx_cardinality(spark, data_dir).collect()
    assert len(actual) == 9
    for column, count, estimate in actual:
        assert count == transactions_pdf[column].count()
        assert estimate == pytest.approx(
            transactions_pdf[column].nunique(), rel=0.03, abs=1
        )


def test_cardinality_above_sketch_size_is_invariant_to_duplicates_and_partitioning(
    spark,
):
    unique_df = spark.range(200_000, numPartitions=1).selectExpr("string(id) AS id")
    duplicated_df = spark.range(400_000, numPartitions=7).selectExpr(
        "string(id % 200000) AS id"
    )
    first, second = (
        sketches.approx_cardinality(df, ["id"]).first()
        for df in (unique_df, duplicated_df)
    )
    assert (
        first.distinct_estimate
        == second.distinct_estimate
        == pytest.approx(200_000, rel=0.03)
    )


def test_approx_customer_features_are_within_tolerance(spark, data_dir):
    actual = collect_by_key(
        estimates.approx_customer_features(spark, data_dir), "customer_id"
    )
    customer_groups = _read_table(data_dir, "raw_transactions").groupby("customer_id")
    assert set(actual) == set(customer_groups.groups)
    for customer_id, group in customer_groups:
        row = actual[customer_id]
        amounts = group["amount"].dropna().to_numpy()
        assert row.total_transactions == group["transaction_id"].count()
        assert row.amount_count == len(amounts)
        if len(amounts):
            assert np.mean(amounts < row.median_amount) <= 0.51
            assert np.mean(amounts > row.median_amount) <= 0.51
        assert row.unique_batches == pytest.approx(
            group["batch_id"].nunique(), rel=0.05, abs=1
        )
        assert row.unique_products == pytest.approx(
            group["product_id"].nunique(), rel=0.05, abs=1
        )


def test_sketches_handle_all_null_columns_and_empty_input(spark):
    nulls_df = transactions(
        spark, [make_payment("ann", NAN, batch_id="", product_id=None)]
    )
    assert to_sorted_rows(sketches.approx_customer_features(nulls_df)) == [
        ("ann", 1, 0, None, 0, 0)
    ]
    assert to_sorted_rows(sketches.approx_cardinality(nulls_df, ["batch_id"])) == [
        ("batch_id", 0, 0)
    ]
    assert_rows_equal(
        sketches.approx_percentiles(nulls_df, ["amount"], [50]),
        [("amount", 50, 0, None)],
    )
    empty_df = create_df(spark, "x double", [])
    assert_rows_equal(
        sketches.approx_outliers(empty_df, ["x"]), [("x", 0, *[None] * 5, 0)]
    )
