"""Data profiling: column statistics, missing values, value counts and row previews.

Only nulls count as missing; use ``sources.tables.replace_blanks_with_null`` to convert blanks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, desc
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from riskmill.functions.numbers import divide_or_null, round_half_even
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    literal,
    over,
    project,
    quoted,
    build_struct,
)
from riskmill.functions.times import whole_days_between
from riskmill.operators.ranking import with_rank
from riskmill.operators.stacking import (
    with_column_names,
    unpivot_text,
    pad_missing_columns,
)


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """Classify each column as 'number', 'time' or 'text' based on its data type."""
    kinds = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            kinds[field.name] = "number"
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType, DateType)):
            kinds[field.name] = "time"
        else:
            kinds[field.name] = "text"
    return kinds


def get_columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [
        name
        for name, column_kind in get_column_kinds(df).items()
        if column_kind == kind
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, kind and null count, plus its mean, min and max if numeric."""
    profile_structs = []
    for position, (name, kind) in enumerate(get_column_kinds(df).items(), start=1):
        agg_funcs = {"mean": "avg", "minimum": "min", "maximum": "max"}
        template = "{}(double({}))" if kind == "number" else "double(NULL)"
        profile_structs.append(
            build_struct(
                column_name=literal(name),
                column_no=literal(position),
                kind=literal(kind),
                row_count="count(1)",
                missing_count=f"count(1) - count({quoted(name)})",
                **{
                    alias: template.format(fn, quoted(name))
                    for alias, fn in agg_funcs.items()
                },
            )
        )
    return aggregate(df, facts=array_of(profile_structs)).selectExpr("inline(facts)")


def compute_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``distinct_count``, shuffling by value rather than by column."""
    values_df = pad_missing_columns(unpivot_text(df, columns), columns)
    return with_column_names(
        aggregate(values_df, "column_no", distinct_count="count(DISTINCT value)"),
        columns,
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return the ``profile_columns`` output plus the exact distinct count of each text column."""
    profile_df = profile_columns(df)
    if text_columns := get_columns_of_kind(df, "text"):
        profile_df = profile_df.join(
            broadcast(compute_cardinality(df, text_columns)), "column_name", "left"
        )
    else:
        profile_df = with_columns(profile_df, distinct_count="bigint(NULL)")
    count_columns = ("row_count", "missing_count", "distinct_count")
    return project(
        profile_df,
        "column_name",
        "column_no",
        "kind",
        *count_columns,
        "mean",
        "minimum",
        "maximum",
    )


def missing_report(profile_df: DataFrame) -> DataFrame:
    """Rank ``profile_columns`` rows by null rate, and count the columns with and without nulls."""
    missing_percent = round_half_even(
        divide_or_null("100 * missing_count", "row_count"), 4
    )
    return with_columns(
        project(
            profile_df, "column_name", "missing_count", missing_percent=missing_percent
        ),
        rank_no=f"row_number() {over([], 'missing_percent DESC, column_name')}",
        incomplete_columns=f"int(count_if(missing_count > 0) {over([])})",
        clean_columns=f"int(count_if(missing_count = 0) {over([])})",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each ``category`` per column, ranked by descending frequency."""
    values_df = unpivot_text(df, columns).filter("value IS NOT NULL")
    categories_df = values_df.withColumnRenamed("value", "category")
    counts_df = with_column_names(
        aggregate(categories_df, "column_no", "category", row_count="count(1)"), columns
    )
    return with_rank(counts_df, ["column_name"], [desc("row_count"), asc("category")])


def time_span_aggregates(column: str) -> dict[str, str]:
    """Return the ``earliest``, ``latest`` and ``span_days`` expressions for a timestamp column."""
    earliest = f"min({quoted(column)})"
    latest = f"max({quoted(column)})"
    return {
        "earliest": earliest,
        "latest": latest,
        "span_days": whole_days_between(earliest, latest),
    }


def compute_time_span(df: DataFrame, column: str) -> DataFrame:
    """Compute the min and max of a timestamp column and the whole days between them."""
    return aggregate(df, **time_span_aggregates(column))


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in ascending order with nulls last, numbered in ``row_no``.

    An initial scan of only the first sort column finds an upper bound for those rows. Predicate
    pushdown on that bound then avoids reading the other columns for nearly every row group.
    """
    sort_keys = [asc_nulls_last(quoted(name)) for name in order_by]
    first_key = quoted(order_by[0])
    smallest_values = (
        df.selectExpr(first_key)
        .orderBy(sort_keys[0])
        .limit(limit)
        .toArrow()[0]
        .to_pylist()
    )
    if smallest_values and smallest_values[-1] is not None:
        df = df.filter(f"{first_key} <= {literal(smallest_values[-1])}")
    over_clause = over([], ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by))
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .selectExpr(f"row_number() {over_clause} AS row_no", "*")
    )
