"""Strict parsing of CSV exports supplied as numbered lines, with quarantine for malformed lines.

Spark's CSV reader silently repairs invalid quoting and does not track line numbers. Here each line
is validated independently and joined to its file's header, so files of any size can be distributed
across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.numbers import total
from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    with_column_no_inline,
    literal,
    over,
    project,
)
from riskmill.functions.times import parse_timestamp
from riskmill.schema import RECEIVED_AT, START_TIME, TRANSACTION_TYPES
from riskmill.sources.csv_lines import (
    FIELDS_EXPR,
    HAS_VALID_QUOTING,
    line_error_expr,
    parse_number_expr,
)
from riskmill.sources.scratch import checkpoint_df, checkpoint_with_stats

EXPORT_TYPES = {
    name: dtype for name, dtype in TRANSACTION_TYPES.items() if name != RECEIVED_AT
}
LINE_COLUMNS = ("file_id", "line_no", "outcome", "line_text")
# More distinct column names than this indicates that some files are missing a header.
MAX_COLUMNS = 2_000

_IS_QUARANTINED = "outcome NOT IN ('header', 'empty', 'accepted')"


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line of a batch or streaming text source."""
    metadata = {
        "file_id": "_metadata.file_path",
        "split_start": "_metadata.file_block_start",
    }
    return project(text_df, **metadata, line_text="value")


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata`` within each file, in split offset order."""
    # Checkpoint because the generated row IDs are not stable across reads.
    lines = checkpoint_df(with_columns(df, row_id="monotonically_increasing_id()"))
    keys = ["file_id", "split_start"]
    splits = aggregate(lines, *keys, last_id="max(row_id)", size="count(1)")
    running_count = f"sum(size) {over(['file_id'], 'split_start')}"
    offsets = checkpoint_with_stats(
        project(splits, *keys, shift=f"{running_count} - last_id")
    )
    joined = offsets.looked_up_by(lines, keys)
    return project(joined, "file_id", line_no="row_id + shift", line_text="line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply ``split_lines`` and cast the raw fields to typed transaction columns."""
    cast_exprs = {
        name: _cast_expr(name, f"field_{i}") for i, name in enumerate(EXPORT_TYPES)
    }
    parsed = project(
        split_lines(lines, list(EXPORT_TYPES)), *LINE_COLUMNS, **cast_exprs
    )
    return parsed.withColumnRenamed(START_TIME, "start_time")


def split_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each ``file_id, line_no, line_text`` row and extract the given ``columns``.

    ``outcome`` is 'header', 'empty', 'accepted' or the quarantine reason. Quarantined lines keep
    their ``line_text``; accepted lines have the raw column values in ``field_0`` and so on.
    """
    headers = checkpoint_with_stats(_get_header_layouts(lines, columns))
    validated = with_column_no_inline(
        headers.looked_up_by(lines, ["file_id"], "left"),
        "outcome",
        f"""CASE
            WHEN line_no = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN width IS NULL OR line_no < 1 THEN 'no header'
            ELSE coalesce({line_error_expr("width")}, 'accepted')
        END""",
    )
    return project(
        with_columns(
            validated, fields=f"IF(outcome = 'accepted', {FIELDS_EXPR}, NULL)"
        ),
        *LINE_COLUMNS[:-1],
        line_text=f"IF({_IS_QUARANTINED}, line_text, NULL)",
        **{f"field_{i}": f"get(fields, positions[{i}])" for i in range(len(columns))},
    )


def get_column_names(lines: DataFrame) -> list[str]:
    """Return the sorted, distinct, non-empty names in valid headers; fail above ``MAX_COLUMNS``."""
    names = (
        project(_parse_header_names(lines), name="explode(names)")
        .filter("name != ''")
        .distinct()
    )
    name_rows = names.take(MAX_COLUMNS + 1)
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(f"the headers hold over {MAX_COLUMNS} different names")
    return sorted(row.name for row in name_rows)


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted, typed transactions with their file ID and line number."""
    return parsed.filter("outcome = 'accepted'").drop("outcome", "line_text")


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse with their file ID, line number, text and reason."""
    quarantined = parsed.filter(_IS_QUARANTINED)
    return project(quarantined, "file_id", "line_no", "line_text", reason="outcome")


def summarize_file_outcomes(parsed: DataFrame) -> DataFrame:
    """Aggregate line outcomes and the total amount per file. Header-only files report zeros."""
    return aggregate(
        parsed,
        "file_id",
        line_count="count_if(outcome != 'header')",
        empty_count="count_if(outcome = 'empty')",
        quarantined_count=f"count_if({_IS_QUARANTINED})",
        accepted_count="count_if(outcome = 'accepted')",
        untimed_count="count_if(outcome = 'accepted' AND start_time IS NULL)",
        total_amount=total("amount"),
    )


def _parse_header_names(lines: DataFrame) -> DataFrame:
    headers = lines.filter(f"line_no = 1 AND line_text != '' AND {HAS_VALID_QUOTING}")
    return project(headers, "file_id", names=FIELDS_EXPR)


def _get_header_layouts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each valid header's ``width`` and the ``positions`` of ``columns`` (-1 if missing)."""
    positions = array_of(
        f"int(array_position(names, {literal(name)})) - 1" for name in columns
    )
    cast_expr = f"CAST({positions} AS ARRAY<INT>)"
    return project(
        _parse_header_names(lines),
        "file_id",
        width="array_size(names)",
        positions=cast_expr,
    )


def _cast_expr(name: str, expr: str) -> str:
    if name == START_TIME:
        return parse_timestamp(expr)
    if EXPORT_TYPES[name] == "string":
        return f"IF({expr} = '', NULL, {expr})"
    return parse_number_expr(expr, EXPORT_TYPES[name])
