"""Store a corpus as flat files of token ids that training data loaders can memory-map.

The output directory contains one shard per ``doc_id`` range. All numbers are little-endian.

- ``shard-N.tokens``: the token ids of the shard's documents, as unsigned 16-bit or 32-bit integers
- ``shard-N.offsets``: each document's start offset in the token file, followed by the final end
  offset, as unsigned 64-bit integers
- ``shard-N.doc_ids``: the id of each document, as signed 64-bit integers
- ``manifest``: one Parquet row per shard, written last. ``token_base`` and ``document_base`` are
  the prefix sums that convert shard-local positions to corpus-wide positions.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import with_columns, over
from riskmill.llm.frames import select_id_and_text, write_settings
from riskmill.llm.storage import created, load_array
from riskmill.llm.tokenizing import Tokenizer
from riskmill.llm.words import slice_text_batches
from riskmill.parallel import estimate_parallelism
from riskmill.sources.files import qualify_path, validate_safe_to_overwrite
from riskmill.sources.tables import write_and_reload
from riskmill.workers import Batches, map_batches

_MANIFEST_SCHEMA = "shard int, id_type string, documents long, tokens long"
_TOKENS_PER_BATCH = 1 << 21

# Maps the token ids and offsets of a batch of documents to one value per document.
TokenTransform = Callable[[np.ndarray, np.ndarray], pa.Array]


class TokenShard:
    """A memory-mapped shard. ``shard[i]`` is a zero-copy view of document ``i``'s token ids."""

    def __init__(self, folder: str, shard: int, id_type: str):
        self.tokens = load_array(_file(folder, shard, "tokens"), id_type)
        self.offsets = load_array(_file(folder, shard, "offsets"), "<u8")
        self.doc_ids = load_array(_file(folder, shard, "doc_ids"), "<i8")
        if len(self.offsets) != len(self.doc_ids) + 1 or self.offsets[-1] != len(
            self.tokens
        ):
            raise ValueError(
                f"the files of shard {shard} in {folder} don't agree in length"
            )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, position: int) -> np.ndarray:
        position = range(len(self))[position]
        return self.tokens[self.offsets[position] : self.offsets[position + 1]]


def _file(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: Tokenizer, end_id: int
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` in ``doc_id`` order and return the manifest.

    ``folder`` must be new or empty. Shard sizes follow Spark's advisory partition size.

    Null texts are treated as empty, and long texts are never truncated. Rows with duplicate ids are
    all written, sorted by text; rows with a null id have no defined position and are dropped. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer.require_id(end_id)
    validate_safe_to_overwrite(spark, folder)
    partitioned = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
    )
    write_partition = partial(
        _write_shard, qualify_path(spark, folder), tokenizer, end_id
    )
    shards = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    manifest = with_columns(
        shards,
        document_base=f"sum(documents) {over((), 'shard')} - documents",
        token_base=f"sum(tokens) {over((), 'shard')} - tokens",
    )
    with write_settings(spark):
        return write_and_reload(manifest, f"{folder}/manifest")


def _write_shard(
    folder: str, tokenizer: Tokenizer, end_id: int, batches: Batches
) -> Batches:
    slices = slice_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    n_documents = 0
    n_tokens = 0
    with (
        created(_file(folder, shard, "tokens")) as token_file,
        created(_file(folder, shard, "offsets")) as offset_file,
        created(_file(folder, shard, "doc_ids")) as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], slices):
            ids, offsets = tokenizer.encode(batch["text"], end_id)
            token_file.write(ids.astype(tokenizer.id_type))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_id_file.write(batch["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + batch.num_rows, n_tokens + len(ids)
    yield pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "id_type": [tokenizer.id_type],
            "documents": [n_documents],
            "tokens": [n_tokens],
        }
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids`` per document."""
    return _map_documents(spark, folder, _to_id_lists, "token_ids array<long>")


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_files``, but replace the token ids with a CRC-32 of their uint32 bytes."""
    return _map_documents(spark, folder, _compute_checksums, "ids_crc32 long")


def _to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int64))


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ids_uint32 = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids_uint32[start:end]) for start, end in pairwise(offsets.tolist())]
    )


def _map_documents(
    spark: SparkSession, folder: str, derive: TokenTransform, column_ddl: str
) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        estimate_parallelism(spark)
    )
    read_partition = partial(
        _read_shards, qualify_path(spark, folder), derive, column_ddl.split()[0]
    )
    return map_batches(
        manifest,
        read_partition,
        f"doc_id long, start long, n_tokens long, {column_ddl}",
    )


def _read_shards(
    folder: str, derive: TokenTransform, name: str, manifest: Batches
) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        shard = TokenShard(folder, entry["shard"], entry["id_type"])
        for start, stop in _get_document_ranges(shard):
            offsets = shard.offsets[start : stop + 1].astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[start:stop],
                    "start": entry["token_base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    name: derive(
                        shard.tokens[offsets[0] : offsets[-1]], offsets - offsets[0]
                    ),
                }
            )


def _get_document_ranges(shard: TokenShard) -> Iterator[tuple[int, int]]:
    batch_offsets = np.arange(0, len(shard.tokens), _TOKENS_PER_BATCH, dtype=np.uint64)
    return pairwise(
        np.union1d(np.searchsorted(shard.offsets, batch_offsets), [len(shard)]).tolist()
    )
