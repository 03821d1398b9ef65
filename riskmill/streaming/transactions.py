"""Streaming jobs for incoming transactions and CSV exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from riskmill.functions.sql import project
from riskmill.operators.portfolio import aggregate_daily_fraud
from riskmill.operators.rfm import rfm_from_totals, aggregate_rfm_totals
from riskmill.operators.stages import Stage
from riskmill.schema import (
    CUSTOMER_ID,
    EXPORT_LINE_TYPES,
    RFM_FEATURES,
    TRANSACTION_TYPES,
)
from riskmill.sources import export_lines
from riskmill.sources.tables import clean_transactions
from riskmill.streaming.base import AppendingStreamJob, KeyedStreamJob, StreamJob


@dataclass(frozen=True)
class RfmStream(KeyedStreamJob):
    """Maintains recency, frequency and monetary (RFM) features for each customer.

    Only running totals are stored. Recency is computed at read time, so it stays current for
    inactive customers without rewriting their rows.
    """

    source_types = TRANSACTION_TYPES
    keys = (CUSTOMER_ID,)

    def result(self) -> DataFrame:
        rfm_df = rfm_from_totals(self.table.read())
        return project(rfm_df, CUSTOMER_ID, "last_transaction", *RFM_FEATURES)

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return aggregate_rfm_totals(clean_transactions(source_df))


@dataclass(frozen=True)
class DailyFraudStream(KeyedStreamJob):
    """Aggregates purchases and fraud by day and category; late rows count on their event date."""

    source_types = TRANSACTION_TYPES
    keys = ("txn_date", "product_category")

    def result(self) -> DataFrame:
        return self.table.read().filter("txn_date IS NOT NULL")

    def _aggregate(self, source_df: DataFrame) -> DataFrame:
        return aggregate_daily_fraud(clean_transactions(source_df))


@dataclass(frozen=True)
class PreprocessStream(StreamJob):
    """Loads the stage at ``stage_path`` once at startup and applies it to every transaction."""

    source_types = TRANSACTION_TYPES

    stage_path: str

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output_dir}/rows")

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        df = Stage.load(self.stage_path).transform(clean_transactions(source_df))
        return df.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/rows"
        )


@dataclass(frozen=True)
class ExportIngestStream(AppendingStreamJob):
    """Ingests CSV exports as they arrive, processing each export as a whole.

    The input is raw CSV files if ``source_format`` is 'csv', otherwise tables of numbered lines.
    The outputs are ``transactions``, ``quarantine`` and ``accounts`` (per-file summaries).
    """

    source_types = EXPORT_LINE_TYPES

    def result(self) -> DataFrame:
        return self.output("accounts")

    def _read(self, reader: DataStreamReader, path: str) -> DataFrame:
        if self.source_format == "csv":
            return export_lines.add_file_metadata(reader.text(path))
        return super()._read(reader, path)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._load)

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        if self.source_format == "csv":
            lines_df = export_lines.add_line_numbers(lines_df)
        parsed_df = export_lines.parse_lines(lines_df).persist()
        outputs = {
            "transactions": export_lines.get_accepted_rows(parsed_df),
            "quarantine": export_lines.get_quarantined_lines(parsed_df),
            "accounts": export_lines.summarize_file_outcomes(parsed_df),
        }
        try:
            self._append(outputs, batch_id)
        finally:
            parsed_df.unpersist()
