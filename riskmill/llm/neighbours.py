"""Cosine nearest-neighbour search using one-bit quantisation (RaBitQ, Gao and Long 2024).

Each vector is normalised, centred on the corpus mean, randomly rotated and encoded as sign bits.
With two correction factors, popcounts against a quantised query give an unbiased estimate of the
inner product and an error bound. Only candidates whose upper bound reaches the current top-k
threshold are reranked with exact scores.

A search writes the queries and the index once, as block files in shared storage. Tasks receive the
file paths and memory-map them, which avoids shuffling the vectors for every pair of blocks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.llm.arrays import from_binary, runs, to_binary, rebatch_by_group
from riskmill.llm.frames import stored
from riskmill.llm.storage import created, load_array
from riskmill.sources.scratch import new_scratch_path
from riskmill.workers import Batches, map_batches

MIN_CODE_BITS = 256
ERROR_DEVIATIONS = 2.5
BLOCK_BYTES = 1 << 22
# Maximum index blocks per task. Fewer are used if the search would otherwise have too few tasks.
MAX_STRIPE_BLOCKS = 64
TARGET_TASKS = 4096

_QUERY_BITS = 4
_PAIRS_PER_BATCH = 1 << 17
_VALUES_PER_BATCH = 1 << 20
_CODE_SCHEMA = "code binary, scale float, error float, shift float"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Quantiser:
    """The centroid and seeded random rotation shared by all codes in an index."""

    centre: np.ndarray
    bits: int
    seed: int

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Centre the unit vectors and rotate them into the ``bits``-dimensional code space."""
        return (unit_vectors - self.centre) @ _build_rotation_matrix(
            len(self.centre), self.bits, self.seed
        )


@lru_cache(maxsize=1)
def _build_rotation_matrix(dimension: int, bits: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.RandomState(seed).standard_normal((bits, dimension)))
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BitIndex:
    """An index of valid vectors, their codes and correction factors, held in shared storage."""

    table: DataFrame
    rows: int
    quantiser: Quantiser

    def search(
        self,
        queries: DataFrame,
        k: int,
        deviations: float = ERROR_DEVIATIONS,
        block_bytes: int = BLOCK_BYTES,
        stripe_blocks: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema and validation as the indexed vectors. A query never matches
        its own id. The score is the exact cosine similarity in double precision, and ties go to the
        smaller id. A duplicated ``vec_id`` is returned once, with its best score; results for
        queries that share an id are merged.

        A true neighbour is missed only if its score is underestimated by more than ``deviations``
        standard deviations. Both sides are hash-partitioned into blocks of about ``block_bytes``.
        Each task searches one query block against a stripe of ``stripe_blocks`` index blocks, using
        scores from earlier blocks to prune candidates in later ones. The default stripe size is
        derived from the row counts, so results do not depend on cluster size.
        """
        dimension = len(self.quantiser.centre)
        queries = _filter_valid_vectors(queries).filter(
            f"size(embedding) = {dimension}"
        )
        rows_per_block = max(block_bytes // (8 * dimension), 1)
        num_query_blocks = max(math.ceil(queries.count() / rows_per_block), 1)
        num_index_blocks = max(math.ceil(self.rows / rows_per_block), 1)
        blocks_per_task = math.ceil(num_query_blocks * num_index_blocks / TARGET_TASKS)
        stripe_blocks = stripe_blocks or min(blocks_per_task, MAX_STRIPE_BLOCKS)

        stripes = aggregate(
            with_columns(
                _partition_into_blocks(self.table, num_index_blocks),
                stripe=f"block DIV {stripe_blocks}",
            ),
            "stripe",
            index_files="sort_array(collect_list(file))",
        )
        tiles = with_columns(
            stripes, block=f"explode(sequence(0, {num_query_blocks - 1}))"
        )
        tiles = tiles.join(_partition_into_blocks(queries, num_query_blocks), "block")
        tiles = tiles.repartition(
            num_query_blocks * math.ceil(num_index_blocks / stripe_blocks)
        )
        candidates = map_batches(
            tiles,
            partial(_search_tiles, self.quantiser, k, deviations),
            _NEIGHBOUR_SCHEMA,
        )
        best_scores = aggregate(
            candidates.repartition("query_id"), "query_id", "vec_id", score="max(score)"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = best_scores.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(f"rank <= {k}").select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(vectors: DataFrame, bits: int | None = None, seed: int = 0) -> BitIndex:
    """Build an index over ``vectors`` (``vec_id``, ``embedding``), centred on their mean.

    ``bits`` is the code length: by default one bit per dimension, and at least ``MIN_CODE_BITS``.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or
    non-finite value, or differ from the most common dimension. Empty input produces an index that
    returns no matches. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = aggregate(
        project(vectors, length="size(embedding)"), "length", rows="count(1)"
    )
    dimension, row_count = length_counts.orderBy(desc("rows"), "length").first() or (
        1,
        0,
    )
    vectors = vectors.filter(f"size(embedding) = {dimension}")

    centre = np.zeros(dimension)
    partial_sums = map_batches(
        vectors.select("embedding"), _sum_unit_vectors, "at long, total double"
    )
    for i, total in aggregate(partial_sums, "at", total="sum(total)").collect():
        centre[i] = total / row_count
    num_words = math.ceil(max(bits or MIN_CODE_BITS, dimension) / 64)
    # Round the centroid so that floating-point summation order does not affect the codes.
    quantiser = Quantiser(centre.round(6), 64 * num_words, seed)

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, {_CODE_SCHEMA}"
    )
    table = stored(map_batches(vectors, partial(_encode, quantiser), schema))
    return BitIndex(table, row_count, quantiser)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>)"
    return project(vectors, vec_id="bigint(vec_id)", embedding=embedding_expr).filter(
        """vec_id IS NOT NULL AND exists(embedding, value -> value != 0)
        AND forall(embedding, value -> abs(value) < double('Infinity'))"""
    )


def _partition_into_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition ``rows`` into Arrow files and return each non-empty ``block``'s ``file``."""
    bucketed = with_columns(
        rows, block=f"int(pmod(xxhash64(vec_id, embedding), {num_blocks}))"
    )
    sorted_rows = bucketed.repartition("block").sortWithinPartitions("block", "vec_id")
    write = partial(_write_blocks, new_scratch_path(rows.sparkSession, "blocks"))
    return stored(map_batches(sorted_rows, write, "block int, file string"))


def _write_blocks(folder: str, batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "block"):
        block_ids = batch["block"].to_numpy()
        for start, stop in pairwise(runs(block_ids).tolist()):
            file = f"{folder}/block-{block_ids[start]:09d}.arrow"
            with created(file) as stream, pa.ipc.new_file(
                stream, batch.schema
            ) as writer:
                writer.write_batch(batch.slice(start, stop - start))
            yield pa.record_batch({"block": block_ids[[start]], "file": [file]})


def _read_block(file: str) -> pa.Table:
    return pa.ipc.open_file(pa.py_buffer(load_array(file))).read_all()


class _Vectors:
    """Double-precision embeddings, scaled by powers of two to avoid overflow when squared."""

    def __init__(self, embeddings: pa.Array):
        values = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        dot_products = np.empty(len(rows))
        chunk_size = max(_VALUES_PER_BATCH // self.values.shape[1], 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = (
                self.values[rows[chunk]] * other.values[other_rows[chunk]]
            ).sum(axis=1)
        return dot_products / (self.norms[rows] * other.norms[other_rows])


def _sum_unit_vectors(batches: Batches) -> Batches:
    totals = [_Vectors(batch["embedding"]).units().sum(axis=0) for batch in batches]
    if totals:
        yield pa.record_batch(
            {"at": np.arange(len(totals[0])), "total": np.sum(totals, axis=0)}
        )


def _encode(quantiser: Quantiser, batches: Batches) -> Batches:
    for batch in batches:
        unit_vectors = _Vectors(batch["embedding"]).units()
        rotated = quantiser.rotated(unit_vectors)
        l2_norm = np.linalg.norm(rotated, axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        # dot(residual, query) is approximately scale * dot(sign(residual), query).
        scale = np.divide(
            l2_norm**2, l1_norm, out=np.zeros(len(unit_vectors)), where=l1_norm > 0
        )
        error_norm = np.sqrt(np.maximum(scale**2 * quantiser.bits - l2_norm**2, 0))
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": to_binary(np.packbits(rotated > 0, axis=1)),
                "scale": scale.astype(np.float32),
                "error": (error_norm / math.sqrt(quantiser.bits - 1)).astype(
                    np.float32
                ),
                "shift": ((unit_vectors - quantiser.centre) @ quantiser.centre).astype(
                    np.float32
                ),
            }
        )


class CodeBlock:
    """The binary codes and correction factors for a block of index rows."""

    def __init__(self, quantiser: Quantiser, rows: pa.Table):
        self._quantiser = quantiser
        codes, _ = from_binary(rows["code"].combine_chunks(), np.uint64)
        self._words = codes.reshape(rows.num_rows, -1).T.copy()
        self._sign_sums = 2 * np.bitwise_count(self._words).sum(
            axis=0, dtype=np.float32
        )
        self._sign_sums -= quantiser.bits
        self._scale, self._error, self._shift = (
            rows[name].to_numpy() for name in ("scale", "error", "shift")
        )

    def estimate(self, unit_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine and its standard deviation for every query-row pair."""
        rotated = self._quantiser.rotated(unit_queries).astype(np.float32)
        minima = rotated.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1), 1e-30
        )
        levels = np.rint((rotated - minima) / step).astype(np.uint8)

        bit_products = np.zeros((len(levels), self._words.shape[1]), dtype=np.uint32)
        for bit in reversed(range(_QUERY_BITS)):
            bit_products <<= 1
            bit_plane = np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
            for query_word, code_word in zip(bit_plane.T, self._words):
                bit_products += np.bitwise_count(query_word[:, None] & code_word)

        level_sums = levels.sum(axis=1, keepdims=True, dtype=np.float32)
        sign_products = (
            step * (2 * bit_products.astype(np.float32) - level_sums)
            + minima * self._sign_sums
        )
        centre_products = (unit_queries @ self._quantiser.centre).astype(np.float32)[
            :, None
        ]
        code_error = self._error * np.linalg.norm(rotated, axis=1, keepdims=True)
        rounding_error = self._scale * step * math.sqrt(self._quantiser.bits / 12)
        stddev = (
            np.sqrt(code_error**2 + rounding_error**2) + 4 * np.finfo(np.float32).eps
        )
        return self._scale * sign_products + self._shift + centre_products, stddev


class _Found(NamedTuple):
    """Query-vector pairs with their exact scores."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @classmethod
    def best_of(cls, partial_results: Iterable["_Found"], k: int) -> "_Found":
        """Merge results into the top ``k`` distinct ids per query, excluding self-matches.

        The output is sorted by query id, then by descending score.
        """
        query_ids, vec_ids, scores = map(np.concatenate, zip(*partial_results))
        order = np.lexsort((-scores, vec_ids, query_ids))
        order = order[runs(query_ids[order], vec_ids[order])[:-1]]
        order = order[query_ids[order] != vec_ids[order]]
        order = order[np.lexsort((-scores[order], query_ids[order]))]
        offsets = runs(query_ids[order])
        order = order[
            np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
        ]
        return cls(query_ids[order], vec_ids[order], scores[order])

    def scores_to_beat(self, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k``-th best score, or ``-inf`` if it has fewer than ``k`` matches.

        Only valid on the output of ``best_of``.
        """
        start, stop = (
            self.query_id.searchsorted(query_ids, side) for side in ("left", "right")
        )
        return np.append(self.score, -np.inf)[np.where(stop - start == k, stop - 1, -1)]


def _search_tiles(
    quantiser: Quantiser, k: int, deviations: float, tiles: Batches
) -> Batches:
    for tile in chain.from_iterable(batch.to_pylist() for batch in tiles):
        query_block = _read_block(tile["file"])
        top_k = _Found(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for index_block in map(_read_block, tile["index_files"]):
            reranked = _rerank_candidates(
                quantiser, k, deviations, query_block, index_block, top_k
            )
            top_k = _Found.best_of([top_k, *reranked], k)
        yield pa.record_batch(top_k._asdict())


def _rerank_candidates(
    quantiser: Quantiser,
    k: int,
    deviations: float,
    query_block: pa.Table,
    index_block: pa.Table,
    current_top_k: _Found,
) -> Iterator[_Found]:
    """Rescore pairs whose upper bound reaches the top-k threshold and yield the best per query."""
    query_ids = query_block["vec_id"].to_numpy()
    vec_ids = index_block["vec_id"].to_numpy()
    queries = _Vectors(query_block["embedding"].combine_chunks())
    vectors = _Vectors(index_block["embedding"].combine_chunks())
    codes = CodeBlock(quantiser, index_block)
    unit_queries = queries.units()
    kth_scores = current_top_k.scores_to_beat(query_ids, k)[:, None]
    # Allow for duplicate ids and a self-match, so that at least k distinct neighbours remain.
    min_candidates = k + 1 + len(vec_ids) - len(np.unique(vec_ids))
    chunk_size = max(_PAIRS_PER_BATCH // len(vec_ids), 1)
    for start in range(0, len(unit_queries), chunk_size):
        estimates, stddev = codes.estimate(unit_queries[start : start + chunk_size])
        threshold = kth_scores[start : start + chunk_size]
        if min_candidates <= len(vec_ids) and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold,
                _compute_score_lower_bound(
                    estimates, min_candidates, start, queries, vectors
                ),
            )
        query_rows, vector_rows = np.nonzero(
            estimates + deviations * stddev >= threshold
        )
        query_rows += start
        scores = queries.cosines(query_rows, vectors, vector_rows)
        yield _Found.best_of(
            [_Found(query_ids[query_rows], vec_ids[vector_rows], scores)], k
        )


def _compute_score_lower_bound(
    estimates: np.ndarray,
    min_candidates: int,
    query_offset: int,
    queries: _Vectors,
    vectors: _Vectors,
) -> np.ndarray:
    """Return each query's ``min_candidates``-th best exact score among its top estimates."""
    num_candidates = min(3 * min_candidates, estimates.shape[1])
    vector_rows = np.argpartition(estimates, -num_candidates, axis=1)[
        :, -num_candidates:
    ]
    query_rows = np.repeat(query_offset + np.arange(len(estimates)), num_candidates)
    scores = queries.cosines(query_rows, vectors, vector_rows.ravel()).reshape(
        vector_rows.shape
    )
    return np.sort(scores, axis=1)[:, [-min_candidates]]
