"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token lengths for the corpus's most frequent pre-tokens.
Misses fall back to a per-worker cache backed by the tokenizer library. Neither texts nor pre-token
rows are shuffled, and the table's contents affect only performance.
"""

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskmill.llm.arrays import runs, sums
from riskmill.llm.frames import select_id_and_text
from riskmill.llm.hash_table import HashTable
from riskmill.llm.tokenizing import PreTokens, Tokenizer
from riskmill.llm.words import slice_text_batches
from riskmill.workers import Batches, map_batches

FREQUENT_PRE_TOKENS = 1 << 16

_SUMMARIES_PER_TASK = 16
_SUMMARY = "keys binary, counts binary, lengths binary"
_SUMMARY_TYPES = (np.uint64, np.int64, np.uint32)


class _FrequencySummary(NamedTuple):
    keys: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, frequent: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``documents``.

    ``frequent`` is the first-tier lookup table. By default it is built in a separate scan of
    ``documents``. To reuse one across datasets, pass the result of ``build_frequent_length_table``
    for the same tokenizer.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows and rows
    with a null id are counted like any other. Other columns are ignored.
    """
    documents = select_id_and_text(documents)
    frequent = (
        build_frequent_length_table(documents, tokenizer)
        if frequent is None
        else frequent
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(frequent)
    count_partition = partial(_count, tokenizer, broadcast_table)
    return map_batches(
        documents, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def _count(tokenizer: Tokenizer, frequent: Broadcast, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        pre_tokens = PreTokens(batch["text"], tokenizer.separators)
        lengths, misses = frequent.value.get(pre_tokens.keys)
        lengths[misses] = tokenizer.cache().lengths_of(pre_tokens, misses)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "n_tokens": sums(lengths, pre_tokens.offsets),
            }
        )


def build_frequent_length_table(
    documents: DataFrame, tokenizer: Tokenizer, entries: int = FREQUENT_PRE_TOKENS
) -> HashTable:
    """Build a lookup table of token lengths for up to ``entries`` frequent pre-tokens.

    Each entry takes 24 to 48 bytes. Every task keeps one summary of up to ``entries`` pre-tokens,
    and the summaries are merged by tree aggregation.
    """
    texts = select_id_and_text(documents).select("text")
    n_partitions = texts.rdd.getNumPartitions()
    summaries = map_batches(
        texts, partial(_summarise_frequencies, tokenizer, entries), _SUMMARY
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _SUMMARIES_PER_TASK)
        summaries = map_batches(
            summaries.repartition(n_partitions), partial(_merge, entries), _SUMMARY
        )
    table = HashTable(np.uint32)
    for row in summaries.collect():
        summary = _FrequencySummary(*map(np.frombuffer, row, _SUMMARY_TYPES))
        table.add(summary.keys, summary.lengths)
    return table


def _summarise_frequencies(
    tokenizer: Tokenizer, entries: int, batches: Batches
) -> Batches:
    def count_repeated_pre_tokens(batch: pa.RecordBatch) -> _FrequencySummary:
        pre_tokens = PreTokens(batch["text"], tokenizer.separators)
        order = np.argsort(pre_tokens.keys)
        offsets = runs(pre_tokens.keys[order])
        counts = np.diff(offsets)
        key_indices = order[offsets[:-1][counts > 1]]
        lengths = (
            tokenizer.cache().lengths_of(pre_tokens, key_indices).astype(np.uint32)
        )
        return _FrequencySummary(
            pre_tokens.keys[key_indices], counts[counts > 1], lengths
        )

    yield _merge_summaries(
        map(count_repeated_pre_tokens, slice_text_batches(batches)), entries
    )


def _merge(entries: int, batches: Batches) -> Batches:
    rows = (row.values() for batch in batches for row in batch.to_pylist())
    summaries = (
        _FrequencySummary(*map(np.frombuffer, row, _SUMMARY_TYPES)) for row in rows
    )
    yield _merge_summaries(summaries, entries)


def _merge_summaries(
    summaries: Iterable[_FrequencySummary], entries: int
) -> pa.RecordBatch:
    merged = _FrequencySummary(*(np.zeros(0, dtype) for dtype in _SUMMARY_TYPES))
    for summary in summaries:
        keys, counts, lengths = map(np.concatenate, zip(merged, summary))
        order = np.argsort(keys)
        offsets = runs(keys[order])
        totals = sums(counts[order], offsets)
        top_k = np.argsort(-totals)[:entries]
        key_indices = order[offsets[top_k]]
        merged = _FrequencySummary(
            keys[key_indices], totals[top_k], lengths[key_indices]
        )
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in merged._asdict().items()}
    )
