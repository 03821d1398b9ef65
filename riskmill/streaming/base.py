"""Base classes for streaming jobs with a file source, checkpointing and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import count, takewhile
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from riskmill.schema import to_ddl
from riskmill.sources import files
from riskmill.sources.keyed_table import KeyedTable
from riskmill.sources.tables import write_table

BATCH_BYTES = 4 << 30
COMPACTION_INTERVAL_BATCHES = 128
COMPACTED_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class StreamJob(ABC):
    """Reads the Parquet or JSON files that land at ``source_path``; writes under ``output_dir``.

    The checkpoint is also stored in ``output_dir``, so reusing that directory resumes the job.
    A backlog is processed in micro-batches of about ``max_bytes_per_batch`` bytes, or of
    ``max_files_per_batch`` files if that is set.
    """

    source_types: ClassVar[Mapping[str, str]]

    spark: SparkSession
    source_path: str
    output_dir: str
    source_format: str = field(default="parquet", kw_only=True)
    max_files_per_batch: int | None = field(default=None, kw_only=True)
    max_bytes_per_batch: int = field(default=BATCH_BYTES, kw_only=True)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, stop once caught up."""
        writer = self._writer(self._source())
        writer = writer.option("checkpointLocation", f"{self.output_dir}/checkpoint")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all files that arrived since the last run and return ``result()``."""
        self.start().awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter: ...

    def _read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return reader.load(
            path, self.source_format, to_ddl(self.source_types), timeZone="UTC"
        )

    def _source(self) -> DataFrame:
        reader = self.spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        path = self.source_path
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so convert a single file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return self._read(reader, path)


@dataclass(frozen=True)
class KeyedStreamJob(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table by ``keys``.

    There is no watermark: late data is never dropped, and the state holds one row per key.
    """

    keys: ClassVar[Sequence[str]]

    @property
    def table(self) -> KeyedTable:
        """The table that stores the aggregate."""
        return KeyedTable(self.spark, f"{self.output_dir}/table", self.keys)

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, source_df: DataFrame) -> DataFrame: ...

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        writer = self._aggregate(source_df).writeStream.outputMode("update")
        return writer.foreachBatch(self.table.upsert)


@dataclass(frozen=True)
class AppendingStreamJob(StreamJob):
    """A streaming job that appends one partition per micro-batch to each of its outputs.

    A replayed batch overwrites its own partitions, giving exactly-once output. Every
    ``compact_every`` batches are compacted into a few large files under ``<output>-compacted``.
    Reads union those files with later batches, so earlier batch partitions can be expired.
    """

    compact_every: int = field(default=COMPACTION_INTERVAL_BATCHES, kw_only=True)

    def output(self, name: str) -> DataFrame:
        """Read all fully written batches of the output ``name``."""
        dfs = []
        num_compacted = self._compacted_batches(name)
        if num_compacted:
            compacted_df = self.spark.read.parquet(self._compacted_folder(name))
            dfs.append(
                compacted_df.filter(f"before_batch <= {num_compacted}").drop(
                    "before_batch"
                )
            )
        paths = (
            self._batch_folder(name, batch_id) for batch_id in count(num_compacted)
        )
        if committed := list(
            takewhile(lambda path: files.is_finished(self.spark, path), paths)
        ):
            dfs.append(self.spark.read.parquet(*committed))
        if not dfs:
            raise FileNotFoundError(
                f"nothing has been written to {self.output_dir}/{name}"
            )
        return reduce(DataFrame.unionByName, dfs)

    def _append(self, outputs: Mapping[str, DataFrame], batch_id: int) -> None:
        for name, df in outputs.items():
            write_table(df, self._batch_folder(name, batch_id), "parquet")
        for name in outputs:
            self._compact(name, batch_id)

    def _compact(self, name: str, current_batch_id: int) -> None:
        """Compact earlier batches when due. Skip the current batch, which may still be replayed."""
        pending_batch_ids = range(self._compacted_batches(name), current_batch_id)
        if len(pending_batch_ids) < max(self.compact_every, 1):
            return
        batch_paths = [
            self._batch_folder(name, batch_id) for batch_id in pending_batch_ids
        ]
        total_bytes = sum(files.size(self.spark, path) for path in batch_paths)
        df = self.spark.read.parquet(*batch_paths).coalesce(
            total_bytes // COMPACTED_FILE_BYTES + 1
        )
        compacted_path = (
            f"{self._compacted_folder(name)}/before_batch={current_batch_id:012}"
        )
        write_table(df, compacted_path, "parquet")

    def _compacted_batches(self, name: str) -> int:
        markers = files.iter_matching_paths(
            self.spark, self._compacted_folder(name), "*=*/_SUCCESS"
        )
        return int(next(markers, "=0").removesuffix("/_SUCCESS").rpartition("=")[2])

    def _compacted_folder(self, name: str) -> str:
        return f"{self.output_dir}/{name}-compacted"

    def _batch_folder(self, name: str, batch_id: int) -> str:
        return f"{self.output_dir}/{name}/batch_no={batch_id}"
