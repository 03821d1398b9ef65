"""Unpivot columns to long format, so that a single grouped aggregation covers them all.

Unpivoted rows identify their source column by index, which is cheaper to hash than its name.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from riskmill.functions.numbers import as_double
from riskmill.functions.sql import (
    array_of,
    with_columns,
    create_inline_table,
    literal,
    quoted,
)


def unpivot(df: DataFrame, value_exprs: Iterable[str], *id_columns: str) -> DataFrame:
    """Return one ``column_no, value`` row per input row and expression, keeping ``id_columns``."""
    explode_expr = f"posexplode({array_of(value_exprs)}) AS (column_no, value)"
    return df.selectExpr(*map(quoted, id_columns), explode_expr)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` as doubles, converting NaN to null."""
    return unpivot(df, (as_double(quoted(name)) for name in columns), *id_columns)


def unpivot_text(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot ``columns`` as strings."""
    return unpivot(df, (f"string({quoted(name)})" for name in columns), *id_columns)


def pad_missing_columns(
    unpivoted_df: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Add a null-valued row per column and group, so that each appears in aggregated output."""
    groups = groups or {}
    dtypes = dict(unpivoted_df.dtypes)
    schema = {name: dtypes[name] for name in ("column_no", *groups)}
    rows = product(range(len(columns)), *groups.values())
    padding_df = create_inline_table(unpivoted_df.sparkSession, schema, rows)
    return unpivoted_df.unionByName(padding_df, allowMissingColumns=True)


def with_column_names(
    df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the name at that index in ``columns``."""
    names_expr = array_of(map(literal, columns))
    return with_columns(
        df, column_no=f"string({names_expr}[column_no])"
    ).withColumnRenamed("column_no", output_column)


def with_column_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_name`` with ``column_no``, its 0-based index in ``columns``."""
    index_expr = (
        f"int(array_position({array_of(map(literal, columns))}, column_name)) - 1"
    )
    return with_columns(df, column_name=index_expr).withColumnRenamed(
        "column_name", "column_no"
    )
