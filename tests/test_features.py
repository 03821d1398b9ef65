import math
from datetime import date, datetime

import pytest

from riskmill.operators import features
from riskmill.operators.preprocessing import build_feature_pipeline
from riskmill.operators.rfm import rfm, compute_rfm_history
from riskmill.plans import customers_sql
from riskmill.schema import TRANSACTION_TYPES
from riskmill.sources import scratch
from riskmill.sources.tables import read_transaction_table
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_by_key,
    run_duckdb_query,
)
from tests.support.rows import NAN, create_df, make_payment, transactions

PAYMENTS_WITH_MISSING_VALUES = [
    make_payment("a", 100.0, "2020-01-01T23:00:00Z"),
    make_payment("a", -40.0, "2020-01-02T01:00:00Z"),
    make_payment("b", -10.0, "2020-01-01T00:00:00Z"),
    make_payment("c", 0.0, "junk", transaction_id=None),
    make_payment("c", None, "2020-01-03T12:00:00Z"),
    make_payment(None, 999.0, "2020-01-05T00:00:00Z"),
    make_payment("d", NAN, "junk"),
]


def test_extracts_time_features(spark):
    timestamps = [
        "2024-02-29T02:18:49Z",
        "2024-03-03T23:30:00-01:00",
        "2023-12-31T14:30:00Z",
        "junk",
    ]
    features_df = features.with_time_features(
        transactions(spark, [make_payment(time=ts) for ts in timestamps])
    )
    assert_rows_equal(
        features_df.select(features_df.columns[-6:]),
        [
            (None, None, None, None, None, 0),
            (0, 4, 3, 2024, 0, 0),
            (2, 29, 2, 2024, 3, 0),
            (14, 31, 12, 2023, 6, 1),
        ],
    )


def test_builds_all_model_features_for_customer(spark):
    payments = [
        make_payment(
            "ann", 900.0, "2024-01-01T02:00:00Z", txn_value=900, fraud_result=1
        ),
        make_payment(
            "ann", -300.0, "2024-01-06T01:00:00Z", txn_value=310, batch_id="other"
        ),
        make_payment(
            "ann", 0.0, "2024-01-02T00:00:00Z", txn_value=None, channel_id="app"
        ),
        make_payment(
            "ann", 200.0, "2024-01-03T00:00:00Z", txn_value=200, product_id=""
        ),
    ]
    actual = (
        features.build_model_features(transactions(spark, payments))
        .drop("snapshot_time")
        .first()
    )
    assert actual.asDict() == {
        "customer_id": "ann",
        "total_transactions": 4,
        "unique_batches": 2,
        "total_amount": 800,
        "avg_amount": 200,
        "std_amount": pytest.approx(math.sqrt(260_000)),
        "max_amount": 900,
        "min_amount": -300,
        "median_amount": 100,
        "total_value": 1410,
        "avg_value": 470,
        "max_value": 900,
        "unique_products": 1,
        "unique_categories": 1,
        "unique_providers": 1,
        "unique_channels": 2,
        "fraud_count": 1,
        "positive_count": 2,
        "negative_count": 1,
        "fraud_rate": 0.25,
        "positive_amount_ratio": 0.5,
        "tenure_days": 4,
        "transaction_velocity": 1,
        "recency": 1,
        "frequency": 4,
        "monetary": 1100,
    }


def test_features_handle_missing_values_credits_and_day_boundaries(spark):
    features_df = features.build_model_features(
        transactions(spark, PAYMENTS_WITH_MISSING_VALUES)
    )
    column_names = "total_transactions total_amount median_amount tenure_days transaction_velocity recency"
    assert_rows_equal(
        features_df.select("customer_id", *column_names.split()),
        [
            ("a", 2, 60, 30, 0, 2, 3),
            ("b", 1, -10, -10, 0, 1, 5),
            ("c", 1, 0, 0, 0, 1, 2),
            ("d", 1, 0, None, None, None, None),
        ],
    )


def test_default_snapshot_accounts_for_payments_with_null_customer_id(spark):
    snapshot = datetime(2020, 1, 6)
    assert_rows_equal(
        rfm(transactions(spark, PAYMENTS_WITH_MISSING_VALUES)),
        [
            ("a", snapshot, 3, 2, 100),
            ("b", snapshot, 5, 1, 0),
            ("c", snapshot, 2, 2, 0),
            ("d", snapshot, None, 1, 0),
        ],
    )


def test_payments_after_snapshot_are_included_in_rfm_but_not_history(spark):
    payments_df = transactions(spark, PAYMENTS_WITH_MISSING_VALUES)
    rfm_by_customer = collect_by_key(rfm(payments_df, "2020-01-02"), "customer_id")
    assert [rfm_by_customer[customer_id].recency for customer_id in "abcd"] == [
        -1,
        1,
        -2,
        None,
    ]
    as_of = date(2020, 1, 2)
    assert_rows_equal(
        compute_rfm_history(payments_df, [as_of]),
        [(as_of, "a", 0, 1, 100), (as_of, "b", 1, 1, 0)],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [scratch.BROADCAST_BYTES, 0], ids=["few", "too many"]
)
def test_skewed_customer_features_match_reference_sql(
    spark, small_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    features_df = features.customer_features(
        read_transaction_table(spark, small_dir), heavy_rows=20
    )
    assert_tables_equal(
        features_df, run_duckdb_query(customers_sql.CUSTOMER_FEATURES, small_dir)
    )


def test_skewed_customer_adds_only_one_scan(spark, small_dir):
    source_df = read_transaction_table(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    features.customer_features(
        source_df.mapInArrow(count_rows, source_df.schema), heavy_rows=100
    ).collect()
    assert rows_read.value == 3 * source_df.count()


def test_snapshot_handles_year_9999_sentinel_timestamp(spark):
    timestamps = {"ann": "9999-12-31T23:59:59Z", "bo": "9999-12-01T00:00:00Z"}
    payments_df = transactions(
        spark,
        [make_payment(customer_id, time=ts) for customer_id, ts in timestamps.items()],
    )
    for df in (rfm(payments_df), features.build_model_features(payments_df)):
        assert_rows_equal(df.select("customer_id", "recency"), [("ann", 1), ("bo", 31)])


def test_feature_pipeline_handles_constant_input_columns(spark):
    raw_df = create_df(spark, TRANSACTION_TYPES, PAYMENTS_WITH_MISSING_VALUES)
    pipeline_model = build_feature_pipeline().fit(raw_df)
    assert "currency_code" in pipeline_model.stages[1].columns
    expected_df = features.customer_features(
        transactions(spark, PAYMENTS_WITH_MISSING_VALUES)
    )
    assert_tables_equal(pipeline_model.transform(raw_df), expected_df)


def test_signed_log_skips_missing_columns(spark):
    df = create_df(spark, "x double, y int", [(-3.0, 3), (0.0, 0), (NAN, None)])
    transformed_df = features.apply_signed_log(df, ["x", "y", "absent"])
    assert_rows_equal(
        transformed_df, [(None, None), (-math.log(4), math.log(4)), (0, 0)]
    )
    assert features.apply_signed_log(df) is df
