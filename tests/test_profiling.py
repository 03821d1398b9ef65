from datetime import datetime

import pytest

from riskmill.functions.sql import project
from riskmill.jobs.profiling import write_profile_report
from riskmill.operators import correlation, distributions, portfolio, profiling
from riskmill.plans import profiles_sql
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import table_path
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    collect_by_key,
    run_duckdb_query,
)
from tests.support.rows import NAN, create_df, make_payment, transactions

COLUMNS = ["constant", "empty", "x"]


@pytest.fixture(scope="module")
def numbers(spark):
    rows = [(5.0, None, x, 0) for x in (1.0, 2.0, 4.0, 20.0, NAN)]
    return create_df(spark, "constant double, empty double, x double, label int", rows)


def test_describe_and_skew_handle_regular_constant_and_null_columns(numbers):
    summary_df = checkpoint_df(distributions.numeric_summary(numbers, COLUMNS))
    assert_rows_equal(
        distributions.describe(summary_df),
        [
            ("constant", 5, 5, 0, 5, 5, 5, 5, 5),
            ("empty", 0, *[None] * 7),
            ("x", 4, 6.75, 8.92, 1, 1.75, 3, 8, 20),
        ],
    )
    skew = collect_by_key(distributions.skew_profile(summary_df), "column_name")
    assert [skew[name].skewness for name in COLUMNS] == [
        0,
        None,
        pytest.approx(1.8857, abs=1e-4),
    ]
    assert [skew[name].shape for name in COLUMNS] == [
        *["roughly normal"] * 2,
        "right-skewed",
    ]


def test_numeric_summary_includes_requested_empty_groups(numbers):
    summary_df = distributions.numeric_summary(numbers, ["x"], {"label": (0, 1)})
    assert_rows_equal(
        summary_df.select("label", "value_count", "median"), [(0, 4, 3), (1, 0, None)]
    )


def test_box_plot_whiskers_never_end_inside_interquartile_range(numbers):
    assert_rows_equal(
        distributions.box_summary(numbers, ["empty", "x"]),
        [
            ("empty", 0, *[None] * 7, 0, None),
            ("x", 4, 1.75, 3, 8, -7.625, 17.375, 1, 8, 1, 0.25),
        ],
    )


def test_histograms_include_maximum_and_pad_range_of_constant_column(numbers):
    assert_rows_equal(
        distributions.histograms(numbers, COLUMNS, bins=2),
        [
            ("constant", 0, 4.5, 5, 0),
            ("constant", 1, 5, 5.5, 5),
            ("x", 0, 1, 10.5, 3),
            ("x", 1, 10.5, 20, 1),
        ],
    )


@pytest.fixture(params=[correlation.SQL_PAIRS, 0], ids=["few pairs", "many pairs"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr(correlation, "SQL_PAIRS", request.param)


def test_constant_column_has_null_correlation_across_partitions(spark, either_plan):
    constants = {f"c{tenths}": f"{tenths / 10}D" for tenths in range(1, 20)}
    df = project(spark.range(49 * 7, numPartitions=7), "id", **constants)
    correlations_df = correlation.target_correlations(df, list(constants), "id")
    assert [row.correlation for row in correlations_df.collect()] == [None] * len(
        constants
    )


def test_correlations_use_pairwise_complete_rows(spark, either_plan):
    rows = [
        (1e9 + 1, 6.0, 0.1),
        (1e9 + 2, 4.0, 0.1),
        (1e9 + 3, 2.0, 0.1),
        (None, 9.0, 7.0),
    ]
    df = create_df(spark, "a double, b double, c double", rows)
    correlations_df = correlation.pairwise_correlations(df, ["a", "b", "c"])
    assert_rows_equal(
        correlations_df, [("a", "b", 3, -1), ("a", "c", 3, None), ("b", "c", 4, 0.84)]
    )


def test_time_span(spark):
    timestamps = ["2024-01-01T23:00:00Z", "2024-01-03T22:00:00Z", None]
    span_df = profiling.compute_time_span(
        transactions(spark, [make_payment(time=ts) for ts in timestamps]),
        "transaction_start_time",
    )
    assert_rows_equal(
        span_df, [(datetime(2024, 1, 1, 23), datetime(2024, 1, 3, 22), 1)]
    )


def test_portfolio_facts_and_missing_report_handle_empty_input(spark):
    empty_df = transactions(spark, [])
    expected = (0, None, None, None, 0, 0, None, 0, None, 0, None, 0, None)
    assert_rows_equal(portfolio.portfolio_facts(empty_df), [expected])
    report_df = profiling.missing_report(
        profiling.profile_columns(empty_df.select("amount"))
    )
    assert_rows_equal(report_df, [("amount", 0, None, 1, 0, 1)])


def test_profile_report_tables_match_reference_sql(spark, small_dir, tmp_path):
    input_path = table_path(small_dir, "raw_transactions")
    report = write_profile_report(spark, input_path, str(tmp_path), "parquet")
    assert len(report) == 14 and {path.name for path in tmp_path.iterdir()} == set(
        report
    )
    for name, df in report.items():
        reference_sql = getattr(
            profiles_sql, "TABLE_OVERVIEW" if name == "overview" else name.upper()
        )
        assert_tables_equal(df, run_duckdb_query(reference_sql, small_dir))
