"""SQL fragments shared by the DuckDB query definitions."""

from collections.abc import Iterable

from riskmill.schema import START_TIME, TRANSACTION_TYPES


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string as a UTC timestamp, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr},
            '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
        THEN timezone('UTC', try_cast(
            {expr} || if(regexp_matches({expr}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))
    END"""


def days_between(start: str, end: str) -> str:
    """Build SQL that counts the 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def round_half_even(expr: str, places: int) -> str:
    """Build SQL that rounds to ``places`` decimal places using half-even rounding."""
    return f"(round_even(({expr})::DOUBLE * 1e{places}, 0) / 1e{places})"


def number(expr: str) -> str:
    """Build SQL that casts to double and replaces NaN with null.

    Avoids ``nullif`` because Parquet column statistics exclude NaN.
    """
    return f"if(isnan({expr}::DOUBLE), NULL, {expr}::DOUBLE)"


def unpivot_sql(source: str, columns: Iterable[str], id_columns_sql: str = "") -> str:
    """Build SQL that unpivots numeric columns into ``name, x`` rows, replacing NaN with null."""
    return " UNION ALL ".join(
        f"SELECT {id_columns_sql} '{name}' AS name, {number(name)} AS x FROM {source}"
        for name in columns
    )


def padded(source: str) -> str:
    """Build SQL that appends an all-null row so an empty table still produces summary rows."""
    return f"(FROM {source} UNION ALL BY NAME SELECT NULL AS padding)"


def summary_stats_sql(places: int | None) -> str:
    """Build the SQL aggregate expressions for the summary statistics of ``x``."""
    aggregates = {
        "mean": "avg(x)",
        "std": "stddev_samp(x)",
        "minimum": "min(x)",
        "q1": "quantile_cont(x, 0.25)",
        "median": "quantile_cont(x, 0.5)",
        "q3": "quantile_cont(x, 0.75)",
        "maximum": "max(x)",
    }
    return "count(x) AS value_count, " + ", ".join(
        f"{expr if places is None else round_half_even(expr, places)} AS {name}"
        for name, expr in aggregates.items()
    )


_BLANKS_TO_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in TRANSACTION_TYPES.items()
    if dtype == "string"
)

UNPARSED_TRANSACTIONS = f"""(
    SELECT * REPLACE (
        {_BLANKS_TO_NULL},
        {number("amount")} AS amount,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM raw_transactions)"""

TRANSACTIONS = f"""(
    SELECT * REPLACE ({parse_timestamp(START_TIME)} AS {START_TIME}) FROM {UNPARSED_TRANSACTIONS})"""
