"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each text is tokenised into words, with A-Z lower-cased, followed by an end token. Training takes
one shuffle for the vocabulary and one per order, partitioned by the hash of the whole n-gram to
avoid skew from frequent words or contexts. Each order is stored as a ``ShardedHashMap`` and emits
continuation counts and context statistics for the next lower order. Scoring needs no shuffle:
workers memory-map the arrays and share them through the page cache.
"""

import json
import math
import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.llm.arrays import downcast_unsigned, concat_ranges, hash_rows, sums
from riskmill.llm.frames import select_id_and_text, stored, materialise_with_metrics
from riskmill.llm.hash_arrays import ShardedHashMap
from riskmill.llm.tallies import BLOCKS, Tally, pre_aggregate, merge_blocks
from riskmill.llm.words import Words, slice_text_batches
from riskmill.sources.files import (
    qualify_path,
    read_text,
    validate_safe_to_overwrite,
    write_text,
)
from riskmill.workers import Batches, map_batches

ORDER = 3
SHARD_TOKENS = 1_600_000
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN, _BEGIN, _END, _FIRST_WORD = range(4)
# The n-gram's count, then its statistics as a context: the total count of its successors and the
# number of successors with a count of 1, 2 and 3+.
_NGRAM_VALUE_COLUMNS = 5
_VOCABULARY_BYTES_PER_TOKEN = 16
_SLICE_BYTES = 1 << 21
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A saved n-gram model. ``discounts`` holds three values per order, starting with unigrams."""

    folder: str
    run: str
    order: int
    vocabulary_shards: int
    gram_shards: int = 0
    train_tokens: int = 0
    distinct_tokens: int = 0
    documents: int = 0
    discounts: tuple[tuple[float, ...], ...] = ()
    empty_context: tuple[int, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model that ``train_model`` saved to ``folder``."""
        metadata = json.loads(read_text(spark, f"{folder}/model.json"))
        metadata["discounts"] = tuple(map(tuple, metadata["discounts"]))
        metadata["empty_context"] = tuple(metadata["empty_context"])
        return cls(**{**metadata, "folder": qualify_path(spark, folder)})

    @property
    def vocabulary(self) -> ShardedHashMap:
        """The mapping from word hash to token id and count. Frequent words have small ids."""
        return ShardedHashMap(
            f"{self.folder}/{self.run}-words", self.vocabulary_shards, 2
        )

    def grams(self, order: int) -> ShardedHashMap:
        """Return an order's statistics by n-gram hash. The highest order has no context columns."""
        num_columns = 1 if order == self.order else _NGRAM_VALUE_COLUMNS
        return ShardedHashMap(
            f"{self.folder}/{self.run}-{order}grams", self.gram_shards, num_columns
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

        ``score`` is the text's log10 probability under the model. ``unigram_score`` is the same
        under an add-one smoothed unigram baseline. Out-of-vocabulary words share one unknown token.

        Null text is treated as empty, so only its end token is scored. Long texts are not
        truncated. Duplicate rows and rows with a null id are scored normally. Other columns are
        ignored.
        """
        scores = map_batches(
            select_id_and_text(documents), partial(_score, self), _SCORE_SCHEMA
        )
        return with_columns(scores, perplexity="pow(10, -score / n_tokens)")


def train_model(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    tokens_per_shard: int = SHARD_TOKENS,
) -> NgramModel:
    """Train an n-gram model on ``documents`` and save it to ``folder``, which must be new.

    Each task counts the n-grams of about ``tokens_per_shard`` tokens; this does not affect scores.
    Null texts are treated as empty and rows are not deduplicated. Empty input produces a model that
    contains only the unknown token, with probability 1.
    """
    spark = documents.sparkSession
    texts = project(documents, text="string(text)")
    if order < 1:
        raise ValueError("the order must be at least 1")
    validate_safe_to_overwrite(spark, folder)
    num_rows, total_bytes = aggregate(
        texts, rows="count(1)", size="sum(octet_length(text))"
    ).first()
    vocabulary_shards = math.ceil(
        (total_bytes or 1) / (_VOCABULARY_BYTES_PER_TOKEN * tokens_per_shard)
    )
    model = NgramModel(
        qualify_path(spark, folder), uuid.uuid4().hex[:12], order, vocabulary_shards
    )

    word_counts = _partition_by_shard(
        map_batches(texts, partial(_count_words, model), BLOCKS), vocabulary_shards
    )
    shard_stats = map_batches(
        word_counts, partial(_write_vocabulary_shard, model), "kinds long, words long"
    )
    _, totals = materialise_with_metrics(
        shard_stats, kinds="sum(kinds)", words="sum(words)"
    )
    model = replace(
        model,
        gram_shards=max(math.ceil((totals["words"] + num_rows) / tokens_per_shard), 1),
        train_tokens=totals["words"] + num_rows,
        distinct_tokens=totals["kinds"] + (num_rows > 0),
        documents=num_rows,
    )

    blocks = map_batches(texts, partial(_count_ngrams, model), BLOCKS)
    for ngram_order in range(order, 0, -1):
        write_shard = partial(_write_ngram_shard, model, ngram_order)
        blocks = map_batches(
            _partition_by_shard(blocks, model.gram_shards), write_shard, BLOCKS
        )
    stored(blocks)

    model = _fit_discounts(spark, model)
    write_text(spark, f"{folder}/model.json", json.dumps(asdict(model), indent=2))
    return model


def _partition_by_shard(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Create one partition per shard, adding empty blocks so that every shard file is written."""
    placeholders = project(
        blocks.sparkSession.range(num_shards), shard="int(id)", rows="0"
    )
    return blocks.unionByName(placeholders, allowMissingColumns=True).repartitionById(
        num_shards, "shard"
    )


def _merge_shard_blocks(batches: Batches, ids: int, values: int) -> Tally:
    data_batches = (batch.filter(batch["planes"].is_valid()) for batch in batches)
    return merge_blocks(data_batches, ids, values)


def _count_words(model: NgramModel, batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> Tally:
        hashes, counts = np.unique(Words(batch["text"]).hashes, return_counts=True)
        return Tally([hashes], [downcast_unsigned(counts)])

    for tally in pre_aggregate(
        map(count_batch, slice_text_batches(batches, _SLICE_BYTES))
    ):
        yield tally.blocks(model.vocabulary.shard_of(tally.keys()))


def _write_vocabulary_shard(model: NgramModel, batches: Batches) -> Batches:
    shard = TaskContext.get().partitionId()
    tally = _merge_shard_blocks(batches, ids=1, values=1)
    counts = tally.values[0].astype(np.int64)
    ranks = np.empty_like(counts)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ids = _FIRST_WORD + ranks * model.vocabulary_shards + shard
    model.vocabulary.write_shard(shard, tally.keys(), [ids, counts])
    yield pa.record_batch({"kinds": [len(counts)], "words": [counts.sum()]})


class _PaddedTokens:
    """Token ids, with each text left-padded with begin tokens to give it a full initial context."""

    def __init__(self, model: NgramModel, texts: pa.Array):
        words, padding = Words(texts), model.order - 1
        lengths = np.diff(words.offsets)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        ids, counts = model.vocabulary.lookup(hash_rows([words.hashes])).T
        self.counts = np.insert(counts, words.offsets[1:], model.documents)
        cumulative_padding = padding * np.arange(1, len(lengths) + 1)
        self.positions = concat_ranges(
            self.offsets[:-1] + cumulative_padding, lengths + 1
        )
        self.padded = np.full(len(self.positions) + padding * len(lengths), _BEGIN)
        self.padded[self.positions] = np.insert(ids, words.offsets[1:], _END)


def _count_ngrams(model: NgramModel, batches: Batches) -> Batches:
    def extract_ngrams(batch: pa.RecordBatch) -> Tally:
        tokens = _PaddedTokens(model, batch["text"])
        padded = downcast_unsigned(tokens.padded)
        ids = [padded[tokens.positions - lag] for lag in reversed(range(model.order))]
        return Tally(ids, [np.ones(len(tokens.positions), np.uint8)])

    for tally in pre_aggregate(
        map(extract_ngrams, slice_text_batches(batches, _SLICE_BYTES))
    ):
        yield tally.blocks(model.grams(model.order).shard_of(tally.keys()))


def _write_ngram_shard(model: NgramModel, order: int, batches: Batches) -> Batches:
    """Write one shard and emit continuation counts and context statistics for ``order - 1``."""
    table = model.grams(order)
    tally = _merge_shard_blocks(batches, ids=order, values=table.columns)
    table.write_shard(TaskContext.get().partitionId(), tally.keys(), tally.values)
    if order == 1:
        return

    is_observed = tally.values[0] > 0
    ids = [column[is_observed] for column in tally.ids]
    counts = tally.values[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    # The continuation count is the number of distinct predecessors. An n-gram at the start of a
    # text can have only one, so it keeps its raw count instead.
    continuations = Tally(
        ids[1:], [np.where(ids[1] == _BEGIN, counts, 1), *[zeros] * 4]
    )
    bucket_flags = [
        (np.minimum(counts, 3) == count).view(np.uint8) for count in (1, 2, 3)
    ]
    lower_order_stats = Tally.summed(
        [continuations, Tally(ids[:-1], [zeros, counts, *bucket_flags])]
    )
    yield lower_order_stats.blocks(
        model.grams(order - 1).shard_of(lower_order_stats.keys())
    )


def _fit_discounts(spark: SparkSession, model: NgramModel) -> NgramModel:
    shard_stats = map_batches(
        spark.range(model.gram_shards),
        partial(_compute_counts_of_counts, model),
        "level long, class long, grams long, total long",
    )
    num_ngrams, totals = np.zeros((2, model.order + 1, 6), dtype=np.int64)
    summary = aggregate(
        shard_stats, "level", "class", grams="sum(grams)", total="sum(total)"
    )
    for order, bucket, *bucket_stats in summary.collect():
        num_ngrams[order, bucket], totals[order, bucket] = bucket_stats
    empty_context = (
        totals[1].sum(),
        num_ngrams[1, 1],
        num_ngrams[1, 2],
        num_ngrams[1, 3:].sum(),
    )
    return replace(
        model,
        discounts=tuple(
            estimate_discounts(*row[1:5]) for row in num_ngrams[1:].tolist()
        ),
        empty_context=tuple(map(int, empty_context)),
    )


def _compute_counts_of_counts(model: NgramModel, batches: Batches) -> Batches:
    """Bucket each order's n-grams by count (0-4, 5+) and yield bucket sizes and total counts."""
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for order in range(1, model.order + 1):
            values, frequencies = model.grams(order).value_counts(shard)
            in_bucket = np.minimum(values[:, 0], 5) == np.arange(6)[:, None]
            yield pa.record_batch(
                {
                    "level": np.full(6, order),
                    "class": np.arange(6),
                    "grams": in_bucket @ frequencies,
                    "total": in_bucket @ (frequencies * values[:, 0]),
                }
            )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1-4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    discounts = (base, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _score(model: NgramModel, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens = _PaddedTokens(model, batch["text"])
        unigram_probs = (tokens.counts + 1) / (
            model.train_tokens + model.distinct_tokens + 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": sums(tokens.counts > 0, tokens.offsets),
                "unigram_score": sums(np.log10(unigram_probs), tokens.offsets, float),
                "score": sums(
                    np.log10(_interpolate_probabilities(model, tokens)),
                    tokens.offsets,
                    float,
                ),
            }
        )


def _interpolate_probabilities(model: NgramModel, tokens: _PaddedTokens) -> np.ndarray:
    """Compute token probabilities by interpolating each order, starting from a uniform base."""
    probs = np.full(len(tokens.positions), 1 / (model.distinct_tokens + 1))
    context_stats = np.array([model.empty_context])
    for order, discounts in enumerate(model.discounts, start=1):
        entries = model.grams(order).lookup(
            hash_rows(sliding_window_view(tokens.padded, order).T)
        )
        ngram_starts = tokens.positions - (order - 1)
        counts = entries[ngram_starts, 0]
        discounted_counts = counts - np.take([0, *discounts], counts, mode="clip")
        backoff_mass = sum(
            context_stats[:, column] * discount
            for column, discount in enumerate(discounts, start=1)
        )
        total = context_stats[:, 0]
        np.divide(
            discounted_counts + backoff_mass * probs, total, out=probs, where=total > 0
        )
        if order < model.order:
            context_stats = entries.take(ngram_starts - 1, axis=0)[:, 1:]
    return probs
