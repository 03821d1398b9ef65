"""Helpers for formatting SQL identifiers and literals and applying expressions to DataFrames."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal without losing precision."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Decimal):
        return f"({value:f}BD)"
    if isinstance(value, datetime) and value.tzinfo is None:
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, datetime):
        return f"timestamp_micros({(value - EPOCH) // timedelta(microseconds=1)})"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Hex encoding stops the parser from interpreting quotes, backslashes and ${variables}.
        is_plain_text = _PLAIN_TEXT.fullmatch(value)
        return f"'{value}'" if is_plain_text else f"string(X'{value.encode().hex()}')"
    raise TypeError(f"no SQL constant for a {type(value).__name__}")


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def build_struct(**fields: str) -> str:
    """Build a SQL struct from the given named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def over(partition_by: Sequence[str], order_by: str = "") -> str:
    """Build a window ``OVER`` clause, with a cumulative row frame if ``order_by`` is given."""
    partition = (
        f"PARTITION BY {format_column_list(partition_by)}" if partition_by else ""
    )
    frame = (
        f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if order_by
        else ""
    )
    return f"OVER ({partition} {frame})"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]


def project(df: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` expressions."""
    return df.selectExpr(*map(quoted, kept), *_alias_expressions(computed))


def with_columns(df: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace the ``computed`` columns. Replaced columns keep their position."""
    if not computed:
        return df
    return df.withColumns({name: expr(sql) for name, sql in computed.items()})


def with_column_no_inline(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so Catalyst won't inline it into later filters."""
    computed_df = with_columns(df, computed_once=expression)
    exploded_df = computed_df.selectExpr(
        "*", f"explode(array(computed_once)) AS {quoted(name)}"
    )
    return exploded_df.drop("computed_once")


def aggregate(df: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute ``measures``. With no keys, compute a global aggregate."""
    grouped = df.groupBy(*(expr(quoted(key)) for key in keys))
    return grouped.agg(*map(expr, _alias_expressions(measures)))


def create_inline_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows embedded in the query plan."""
    rows = list(rows)
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(schema)]
    )
    cast_exprs = _alias_expressions(
        {
            name: f"CAST({quoted(name)} AS {data_type})"
            for name, data_type in schema.items()
        }
    )
    source = f"VALUES {values} AS constants({format_column_list(schema)})"
    return spark.sql(
        f"SELECT {', '.join(cast_exprs)} FROM {source} WHERE {bool(rows)}"
    ).coalesce(1)
