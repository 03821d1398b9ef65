"""Read CSV files with headers, casting columns by name. Malformed lines are always reported."""

import csv
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import (
    aggregate,
    with_columns,
    with_column_no_inline,
    literal,
    project,
)
from riskmill.functions.times import parse_timestamp
from riskmill.parallel import map_concurrently
from riskmill.schema import SEGMENT, START_TIME, camel_case, validate_required_columns
from riskmill.sources import files
from riskmill.sources.csv_lines import (
    FIELDS_EXPR,
    HAS_VALID_QUOTING,
    QUOTE_COUNT,
    line_error_expr,
    field_count_error_expr,
)
from riskmill.sources.csv_records import reassemble_records
from riskmill.sources.scratch import staged

logger = logging.getLogger(__name__)

# Escape quotes by doubling, treat backslashes as literals and preserve surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Header names accepted in addition to a column's declared name and its CamelCase form.
HEADER_ALIASES = {"Value": "txn_value", "Cluster": SEGMENT, "start_time": START_TIME}

_STRICT_PARSER_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Column pruning would stop the parser from validating each record's field count.
    "columnPruning": "false",
}
# In single-line mode, the parser would skip a whitespace-only line instead of validating it.
_IS_COMPLETE_RECORD = rf"""{HAS_VALID_QUOTING}
    AND (line_text >= '!' OR line_text NOT RLIKE r'^[\x00-\x20]++\z')"""


@dataclass(frozen=True)
class Csv:
    """CSV read options, accepted wherever a job takes the format 'csv'.

    By default each record is one line, so files of any size are split across tasks. Empty lines
    and repeated headers are skipped, and short lines are padded with nulls. A line with invalid
    quoting or too many fields raises an error naming its file. If ``quarantine`` is set, the line
    is instead excluded and written to a Parquet table at that path.

    With ``multiline``, quoted fields may contain line breaks. Large files are still split, unless
    they have a quote inside an unquoted field. Malformed records always raise an error in this
    mode, since the start of the next record cannot be determined.

    ``types`` declares types for additional columns, which would otherwise be read as strings.
    """

    multiline: bool = False
    quarantine: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.multiline and self.quarantine:
            raise ValueError("records that span lines cannot be quarantined")


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    required: Sequence[str] = (),
    options: Csv = Csv(),
) -> DataFrame:
    """Read the CSV files at ``path``, resolving columns from each file's own header.

    Declared columns come first, in declared order, and values that cannot be cast become null.
    Other columns pass through as strings. If a header has duplicate names, the first occurrence
    is used. Every file must have the ``required`` columns.
    """
    types = {**types, **options.types}
    layouts = _group_files_by_header(spark, path)
    names = {
        header: normalize_headers(next(csv.reader([header])), types)
        for header in layouts
    }
    for header, paths in layouts.items():
        validate_required_columns(names[header], required, paths[0])
    all_names = dict.fromkeys(
        name for header in layouts for name in names[header] if name
    )
    columns = list(
        dict.fromkeys([*(name for name in types if name in all_names), *all_names])
    )

    def read_layout(header: str) -> DataFrame:
        paths = (
            [path]
            if len(layouts) == 1
            else list(map(files.glob_escaped, layouts[header]))
        )
        header_names = names[header]
        read = (
            _read_multiline_records
            if options.multiline
            else partial(_read_single_line_records, header=header)
        )
        cast_exprs = {
            f"column_{i}": _cast_expr(
                f"field_{header_names.index(name)}", types.get(name, "string")
            )
            for i, name in enumerate(columns)
            if name in header_names
        }
        return project(read(spark, paths, len(header_names)), "damage", **cast_exprs)

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    df = _filter_malformed_rows(
        reduce(union, map(read_layout, layouts)), path, options.quarantine
    )
    return project(df, **{name: f"column_{i}" for i, name in enumerate(columns)})


def normalize_headers(headers: Sequence[str], types: Mapping[str, str]) -> list[str]:
    """Map aliases in ``headers``, such as ``CustomerId``, to their declared column names."""
    aliases = {camel_case(name): name for name in types}
    aliases |= {
        header: name for header, name in HEADER_ALIASES.items() if name in types
    }
    return [h if aliases.get(h, h) in headers else aliases[h] for h in headers]


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group files by header so each group can share a scan. Only the header lines are read."""
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    layouts = defaultdict(list)
    headers = map_concurrently(spark, partial(files.first_line, spark), paths)
    for file, header in zip(paths, headers):
        if header is not None:
            if header.count('"') % 2:
                raise ValueError(f"the header of {file} has an unclosed quote")
            layouts[header].append(file)
    if not layouts:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    return layouts


def _read_single_line_records(
    spark: SparkSession, paths: list[str], width: int, header: str
) -> DataFrame:
    """Parse each non-empty, non-header line into fields, recording errors in ``damage``."""
    lines = project(
        spark.read.text(paths), file="_metadata.file_path", line_text="value"
    )
    lines = lines.filter(f"line_text NOT IN ('', {literal(header)})")
    return _fields(lines, width, line_error_expr(str(width)))


def _fields(lines: DataFrame, width: int, error_expr: str) -> DataFrame:
    validated = with_column_no_inline(lines, "reason", error_expr)
    return project(
        with_columns(validated, fields=f"IF(reason IS NULL, {FIELDS_EXPR}, NULL)"),
        damage="IF(reason IS NULL, NULL, struct(file, line_text, reason))",
        **{f"field_{i}": f"nullif(get(fields, {i}), '')" for i in range(width)},
    )


def _read_multiline_records(
    spark: SparkSession, paths: list[str], width: int
) -> DataFrame:
    """Parse records that may span multiple lines into fields.

    Spark's parser cannot split a multiline file across tasks, so large ones are read as lines and
    reassembled into records.
    """
    lines = project(
        spark.read.text(paths),
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line_text="value",
    )
    file_stats = aggregate(
        lines,
        "file",
        quotes=f"sum({QUOTE_COUNT})",
        spans_lines=f"NOT every({_IS_COMPLETE_RECORD})",
        is_large="max(block) > 0",
    )
    paths_by_multiline = defaultdict(list)
    paths_by_line_ending = defaultdict(list)
    for file, quote_count, is_multiline, is_large in sorted(file_stats.collect()):
        # The parser would treat EOF as closing an unterminated quote.
        if quote_count % 2:
            raise ValueError(f"{file} has an unclosed quote")
        if is_multiline and is_large:
            paths_by_line_ending[files.detect_line_ending(spark, unquote(file))].append(
                _to_glob_pattern(file)
            )
        else:
            paths_by_multiline[is_multiline].append(_to_glob_pattern(file))

    dfs = []
    for line_ending, group_paths in paths_by_line_ending.items():
        records, irregular_files = reassemble_records(spark, group_paths, line_ending)
        dfs.append(_fields(records, width, field_count_error_expr(width)))
        for file in irregular_files:
            logger.warning(
                "%s is read by one task, as its quotes or line ends are irregular", file
            )
            paths_by_multiline[True].append(_to_glob_pattern(file))
    schema = ", ".join(f"field_{i} string" for i in range(width))
    null_error = "CAST(NULL AS struct<file string, line_text string, reason string>)"
    for is_multiline, group_paths in paths_by_multiline.items():
        reader = spark.read.options(**CSV_DIALECT, **_STRICT_PARSER_OPTIONS)
        dfs.append(
            with_columns(
                reader.csv(group_paths, schema, multiLine=is_multiline),
                damage=null_error,
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _to_glob_pattern(file: str) -> str:
    return files.glob_escaped(unquote(file))


def _filter_malformed_rows(
    df: DataFrame, path: str, quarantine: str | None
) -> DataFrame:
    if quarantine is None:
        message = "concat(damage.file, ' has a line with ', damage.reason, ': ', damage.line_text)"
        return df.filter(f"damage IS NULL OR boolean(raise_error({message}))")
    files.validate_no_input_overwrite(df.sparkSession, path, quarantine)
    files.validate_table_location(df.sparkSession, quarantine)
    df = staged(df)
    malformed_df = df.filter("damage IS NOT NULL").select("damage.*")
    malformed_df.write.parquet(quarantine, mode="overwrite")
    if line_count := malformed_df.count():
        logger.warning(
            "Left out %d unreadable lines of %s; see %s", line_count, path, quarantine
        )
    return df.filter("damage IS NULL")


def _cast_expr(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    if dtype == "timestamp":
        return parse_timestamp(expr)
    if dtype in ("int", "bigint"):
        # Some writers format integers as floats (3.0) when the column contains nulls.
        expr = f"IF(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {expr})"
    return f"try_cast({expr} AS {dtype})"
