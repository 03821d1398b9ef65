from datetime import date, datetime

import numpy as np

from riskmill.functions.numbers import (
    round_to_significant_bits,
    logistic,
    divide_or_null,
    round_half_even,
)
from riskmill.functions.sql import create_inline_table, literal, project
from riskmill.functions.times import (
    parse_timestamp,
    utc_date,
    utc_hour,
    utc_instant,
    whole_days_between,
)
from riskmill.sources.tables import parse_timestamps
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.rows import create_df, parse_utc


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    texts = [
        "2024-03-10T05:30:00Z",
        "2024-03-10 05:30:00",
        "2024-03-10T05:30:00.000",
        "2024-03-10T08:30:00+03:00",
        "2024-03-09T23:59:00.000000-05:31",
    ]
    parsed_df = project(
        create_df(spark, "text string", zip(texts)), time=parse_timestamp("text")
    )
    assert to_sorted_rows(parsed_df) == [(datetime(2024, 3, 10, 5, 30),)] * len(texts)


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2024-03-10",
        "2024-3-10T05:30:00Z",
        "2023-02-29T00:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T05:30:60Z",
        "2024-03-10T05:30:00.1234567Z",
        "2024-03-10T05:30:00Z\n",
        " 2024-03-10T05:30:00Z",
        "2024-03-10T05:30:00 UTC",
        "0000-01-01T00:00:00Z",
    ]
    parsed_df = project(
        create_df(spark, "text string", zip(texts)), time=parse_timestamp("text")
    )
    assert set(to_sorted_rows(parsed_df)) == {(None,)}


def test_parse_timestamps_treats_ntz_as_utc_and_skips_timestamp_columns(spark):
    parsed_df = parse_timestamps(
        spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.5' AS t"), "t"
    )
    assert to_sorted_rows(parsed_df) == [(datetime(2024, 3, 10, 2, 30, 0, 500_000),)]
    assert parse_timestamps(parsed_df, "t") is parsed_df


def test_whole_days_between_floors_elapsed_days(spark):
    df = create_df(
        spark,
        "a timestamp, b timestamp",
        [(parse_utc("1969-12-31T23"), parse_utc("1970-01-01T01"))],
    )
    result_df = project(
        df,
        forward=whole_days_between("a", "b"),
        backward=whole_days_between("b", "a"),
        day=utc_date("a"),
        hour=utc_hour("a"),
    )
    assert_rows_equal(result_df, [(0, -1, date(1969, 12, 31), 23)])


def test_utc_instant_treats_naive_values_as_utc():
    assert (
        utc_instant("2024-03-15")
        == utc_instant(date(2024, 3, 15))
        == parse_utc("2024-03-15T00")
    )
    assert utc_instant("2024-03-15T03:00:00+03:00") == parse_utc("2024-03-15T00")


def test_numeric_functions_handle_edge_cases(spark):
    result_df = project(
        spark.range(1),
        down=round_half_even("0.125D", 2),
        up=round_half_even("0.375D", 2),
        by_zero=divide_or_null("1", "0"),
        sure=logistic("1e308"),
        impossible=logistic("-1e308"),
    )
    assert_rows_equal(result_df, [(0.12, 0.38, None, 1.0, 0.0)])


def test_literals_round_trip_exactly(spark):
    values = [
        "it's \\ ${env:HOME} \U0001f381\n",
        "",
        0.1,
        -5e-324,
        float("-inf"),
        -(2**63),
        True,
    ]
    literals = {f"c{i}": literal(value) for i, value in enumerate(values)}
    assert list(project(spark.range(1), **literals).first()) == values


def test_inline_table_supports_empty_input(spark):
    df = create_inline_table(spark, {"odd `name`": "int"}, [])
    assert df.dtypes == [("odd `name`", "int")] and df.count() == 0


def test_round_to_significant_bits_preserves_order_and_bounds_bucket_count(spark):
    rng = np.random.default_rng(1)
    wide_range_values = rng.normal(size=2000) * 10.0 ** rng.integers(-320, 307, 2000)
    values = np.sort(
        np.r_[wide_range_values, rng.uniform(1, 2, 2000), 0.0, np.inf, -np.inf, 1.7e308]
    )
    df = create_df(spark, "x double", zip(values))
    buckets = (
        project(df, cell=round_to_significant_bits("x", 8))
        .toPandas()["cell"]
        .to_numpy()
    )
    assert (buckets[:-1] <= buckets[1:]).all()
    assert len(set(buckets[(values >= 1) & (values < 2)])) <= 2**7 + 1
