"""Ingest CSV exports into a typed table and quarantine malformed lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskmill.sources import export_lines, files
from riskmill.sources.scratch import checkpoint_df
from riskmill.sources.tables import write_and_reload

logger = logging.getLogger(__name__)


def ingest_files(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Run ``ingest_lines`` on the CSV files at ``input_path``, using each file's path as its ID."""
    files.validate_no_input_overwrite(
        spark, input_path, f"{output_dir}/transactions", f"{output_dir}/quarantine"
    )
    lines_df = export_lines.add_file_metadata(spark.read.text(input_path))
    return ingest_lines(export_lines.add_line_numbers(lines_df), output_dir)


def ingest_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse numbered lines and return the valid transactions.

    Writes the ``transactions`` and ``quarantine`` Parquet tables to ``output_dir``.
    """
    parsed_df = checkpoint_df(export_lines.parse_lines(lines_df))
    quarantine_df = write_and_reload(
        export_lines.get_quarantined_lines(parsed_df), f"{output_dir}/quarantine"
    )
    logger.info("Quarantined %d lines", quarantine_df.count())
    return write_and_reload(
        export_lines.get_accepted_rows(parsed_df), f"{output_dir}/transactions"
    )
