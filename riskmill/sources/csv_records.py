"""Reassemble multiline records from the blocks in which Spark reads a large CSV file.

A line with an odd number of quotes toggles the quote state (the ``turn`` column), so it starts or
ends a multiline record. The number of preceding toggles identifies a line's record. It is derived
from per-block counts, so no task has to read earlier blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskmill.functions.sql import aggregate, with_columns, over, project
from riskmill.sources.csv_lines import HAS_VALID_QUOTING, QUOTE_COUNT
from riskmill.sources.scratch import checkpoint_df, staged
from riskmill.workers import Batches, map_batches

_STARTS_IN_QUOTES = "turns_before % 2 = 1"
_ENDS_IN_QUOTES = "(turns_before + turn) % 2 = 1"
_IS_PARTIAL_RECORD = f"({_STARTS_IN_QUOTES} OR {_ENDS_IN_QUOTES})"


def reassemble_records(
    spark: SparkSession, paths: list[str], line_ending: str
) -> tuple[DataFrame, list[str]]:
    """Return the ``file`` and ``line_text`` of each data record, and a list of skipped files.

    A ``line_ending`` inside a field is normalized to a line feed. A file is skipped if quote counts
    cannot determine its record boundaries, for example with a quote inside an unquoted field.
    """
    lines = staged(_read_numbered_lines(spark, paths, line_ending))
    blocks = checkpoint_df(_compute_block_offsets(lines))
    lines = lines.join(broadcast(blocks), ["file", "block"])
    lines = with_columns(lines, turns_before="task_turns + shift")
    irregular_files = checkpoint_df(_find_irregular_files(lines))
    lines = lines.join(broadcast(irregular_files), "file", "left_anti")
    lines = lines.filter("line_no != header.line_no")

    fragments = with_columns(
        lines.filter(_IS_PARTIAL_RECORD), record_no="turns_before DIV 2"
    )
    sorted_lines = (
        "sort_array(collect_list(struct(block, line_no, line_text))).line_text"
    )
    multiline_df = aggregate(
        fragments.repartition(blocks.count(), "file", "record_no"),
        "file",
        "record_no",
        line_text=rf"array_join({sorted_lines}, '\n')",
    )
    single_line_df = project(
        lines.filter(f"NOT {_IS_PARTIAL_RECORD} AND line_text != ''"),
        "file",
        "line_text",
    )
    records = single_line_df.unionByName(multiline_df.drop("record_no"))
    return records, sorted(row.file for row in irregular_files.collect())


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], line_ending: str
) -> DataFrame:
    """Read lines with their position and the task's prior quote toggle count (``task_turns``)."""
    text_expr = "value"
    if line_ending == "\r\n":
        text_expr = (
            r"IF(endswith(value, '\r'), regexp_replace(value, r'\r\z', ''), value)"
        )
    lines = project(
        spark.read.text(paths, lineSep=line_ending[-1]),
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line_no="monotonically_increasing_id()",
        line_text=f"make_valid_utf8({text_expr})",
    )
    return map_batches(
        with_columns(lines, turn=f"{QUOTE_COUNT} % 2"),
        _count_quote_toggles,
        "file string, block long, line_no long, line_text string, turn int, task_turns long",
    )


def _count_quote_toggles(batches: Batches) -> Batches:
    offset = 0
    for batch in batches:
        toggles = batch["turn"].to_numpy()
        yield batch.append_column(
            "task_turns", pa.array(offset + np.cumsum(toggles) - toggles)
        )
        offset += toggles.sum()


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's task-to-file toggle offset (``shift``) and its ``header`` position."""
    blocks = aggregate(
        lines,
        "file",
        "block",
        turns="sum(turn)",
        task_turns="min(task_turns)",
        first_text="min(IF(line_text = '', NULL, struct(block, line_no)))",
    )
    return project(
        blocks,
        "file",
        "block",
        shift=f"sum(turns) {over(['file'], 'block')} - turns - task_turns",
        header=f"min(first_text) {over(['file'])}",
    )


def _find_irregular_files(lines: DataFrame) -> DataFrame:
    """Find files with mixed line endings, or invalid quoting even after closing partial fields."""
    balanced = f"""concat(IF({_STARTS_IN_QUOTES}, '"', ''), line_text, IF({_ENDS_IN_QUOTES}, '"', ''))"""
    is_irregular = rf"NOT {HAS_VALID_QUOTING} OR contains(line_text, '\n')"
    return (
        with_columns(lines, line_text=balanced)
        .filter(is_irregular)
        .select("file")
        .distinct()
    )
