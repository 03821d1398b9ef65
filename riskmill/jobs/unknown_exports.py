"""Profile CSV exports whose schema is not known in advance."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskmill.functions.sql import (
    aggregate,
    array_of,
    with_columns,
    create_inline_table,
    literal,
    project,
)
from riskmill.operators.correlation import correlation_matrix
from riskmill.operators.profiling import profile_columns
from riskmill.sources import export_lines, files
from riskmill.sources.csv_lines import parse_number_expr
from riskmill.sources.scratch import staged
from riskmill.sources.tables import write_and_reload

logger = logging.getLogger(__name__)

COLUMN_TYPES = ("bigint", "double", "string")
TARGET = "fraud_result"

_PROFILE_TYPES = {
    "column_name": "string",
    "column_type": "string",
    "value_count": "bigint",
    "missing_count": "bigint",
    **dict.fromkeys(("mean", "minimum", "maximum", "fraud_correlation"), "double"),
}
_OUTPUTS = ("profile", "correlations", "quarantine")


def profile_export_files(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    declared: Mapping[str, str] | None = None,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Run ``profile_export_lines`` on the CSV files at ``input_path``."""
    files.validate_no_input_overwrite(
        spark, input_path, *(f"{report_dir}/{name}" for name in _OUTPUTS)
    )
    lines_df = export_lines.add_line_numbers(
        export_lines.add_file_metadata(spark.read.text(input_path))
    )
    return profile_export_lines(lines_df, report_dir, declared, missing)


def profile_export_lines(
    lines_df: DataFrame,
    report_dir: str,
    declared: Mapping[str, str] | None = None,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Infer the schema and return a profile of every column that appears in any header.

    Absent fields, empty fields, ``missing`` markers and values that don't parse as their
    ``declared`` type are treated as null. An undeclared column gets the first of ``COLUMN_TYPES``
    that fits all its values, or 'double' if it is entirely null.

    Writes three Parquet tables to ``report_dir``: ``profile``, ``correlations`` for all numeric
    columns, and ``quarantine`` for malformed lines.
    """
    declared = dict(declared or {})
    if unsupported_types := set(declared.values()) - set(COLUMN_TYPES):
        raise ValueError(
            f"a declared type must be one of {COLUMN_TYPES}, not {sorted(unsupported_types)}"
        )
    # Use positional aliases until output: headers may differ only in case or contain any character.
    column_names = {
        f"field_{i}": name
        for i, name in enumerate(export_lines.get_column_names(lines_df))
    }
    parsed_df = staged(export_lines.split_lines(lines_df, list(column_names.values())))
    quarantine_df = write_and_reload(
        export_lines.get_quarantined_lines(parsed_df), f"{report_dir}/quarantine"
    )
    logger.info("Quarantined %d lines", quarantine_df.count())

    null_markers = ", ".join(map(literal, ("", *missing)))
    nullify_exprs = {
        field: f"IF({field} IN ({null_markers}), NULL, {field})"
        for field in column_names
    }
    untyped_df = project(export_lines.get_accepted_rows(parsed_df), **nullify_exprs)
    inferred_types = infer_types(
        untyped_df,
        [field for field in column_names if column_names[field] not in declared],
    )
    column_types = {
        field: inferred_types.get(field) or declared[name]
        for field, name in column_names.items()
    }
    numeric_fields = [
        field for field in column_names if column_types[field] != "string"
    ]
    typed_df = with_columns(
        untyped_df,
        **{
            field: parse_number_expr(field, column_types[field])
            for field in numeric_fields
        },
    )

    corr_df = correlation_matrix(typed_df, numeric_fields)
    corr_df = with_columns(
        corr_df,
        **{
            column: _build_lookup_expr(column, column_names)
            for column in ("column_a", "column_b")
        },
    )
    corr_df = write_and_reload(corr_df, f"{report_dir}/correlations")
    return write_and_reload(
        _build_profile(typed_df, column_names, column_types, corr_df),
        f"{report_dir}/profile",
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest of ``COLUMN_TYPES`` that fits each string column, in a single scan."""
    type_index_exprs = {name: f"""max(CASE
            WHEN {parse_number_expr(name, "bigint")} IS NOT NULL THEN 0
            WHEN {parse_number_expr(name, "double")} IS NOT NULL THEN 1
            WHEN {name} IS NOT NULL THEN 2
        END)""" for name in columns}
    type_indices = aggregate(df, **type_index_exprs).first().asDict() if columns else {}
    return {
        name: "double" if i is None else COLUMN_TYPES[i]
        for name, i in type_indices.items()
    }


def _build_lookup_expr(key_expr: str, mapping: Mapping[str, str]) -> str:
    keys, values = (
        array_of(map(literal, ["", *items])) for items in (mapping, mapping.values())
    )
    return f"{values}[int(array_position({keys}, {key_expr})) - 1]"


def _build_profile(
    typed_df: DataFrame,
    column_names: Mapping[str, str],
    column_types: Mapping[str, str],
    corr_df: DataFrame,
) -> DataFrame:
    if not column_names:
        return create_inline_table(typed_df.sparkSession, _PROFILE_TYPES, [])
    stats_df = with_columns(
        profile_columns(typed_df),
        column_name=_build_lookup_expr("column_name", column_names),
        column_type=_build_lookup_expr("column_name", column_types),
        value_count="row_count - missing_count",
    )
    target_corr_df = corr_df.filter(f"column_b = {literal(TARGET)}")
    target_corr_df = project(
        target_corr_df, column_name="column_a", fraud_correlation="correlation"
    )
    return project(
        stats_df.join(broadcast(target_corr_df), "column_name", "left"), *_PROFILE_TYPES
    )
