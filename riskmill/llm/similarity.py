"""Group text spans, such as documents or paragraphs, into similarity classes.

1. Sketch every span in a single scan. Spans with identical shingle sets collapse into one node.
2. Treat nodes that share a MinHash band as candidates. Filter out clearly dissimilar pairs by their
   b-bit signatures and cluster the rest.
3. Recompute shingles for cluster members only and verify every edge against the full sets. Each
   class is a connected component of verified edges.

Buckets and clusters too large for blockwise comparison are handled separately. An oversized bucket
becomes a cluster without signature filtering, and an oversized cluster is first split by its
members' rare shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.llm.arrays import from_binary, to_binary
from riskmill.llm.components import (
    components_to_groups,
    connected_components,
    build_group_edges,
)
from riskmill.llm.frames import select_ids_for_join, stored, materialise_with_metrics
from riskmill.llm.linking import PairPredicate, find_match_components
from riskmill.llm.minhash import MinHash, compute_set_digests
from riskmill.llm.prefix_filter import group_by_rare_shingles
from riskmill.llm.words import Words, slice_text_batches
from riskmill.sources.scratch import leaves_only_its_result
from riskmill.workers import Batches, map_batches

# Maps the words of a batch of texts to each span's text index, first word index and word count.
SpanExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]

_SKETCH_SCHEMA = """doc_id long, version int, first_word long, n_words long, n_shingles long,
    digest binary, bands array<long>, signature binary"""
_SHINGLE_SET_SCHEMA = "digest binary, shingles binary"


@dataclass(frozen=True)
class BlockSize:
    """Block sizing for pairwise comparison. These settings do not affect results.

    ``members`` and ``shingles`` set the size of one block. ``crowd`` is the block count at which a
    bucket or cluster is considered oversized.
    """

    members: int = 500
    shingles: int = 1_000_000
    crowd: int = 32


@leaves_only_its_result
def similarity_classes(
    texts: DataFrame,
    spans: SpanExtractor,
    minhash: MinHash,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return one row per span, with a ``class_no`` shared by spans in the same connected component.

    ``texts`` comes from ``select_versioned_texts``. The other output columns are ``doc_id``,
    ``version``, ``first_word``, ``n_words`` and ``n_shingles``. Spans with no words or a null
    ``doc_id`` get a null ``class_no``.
    """
    sketches = stored(
        map_batches(texts, partial(_compute_sketches, spans, minhash), _SKETCH_SCHEMA)
    )
    is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"
    eligible = sketches.filter(is_eligible).select(
        "digest", "doc_id", "n_shingles", "bands", "signature"
    )
    nodes = stored(
        with_columns(
            eligible.dropDuplicates(["digest"]), node="monotonically_increasing_id()"
        )
    )

    clusters = _find_candidate_clusters(nodes, minhash, block)
    components = _find_verified_components(
        texts, spans, nodes, clusters, minhash, block
    )

    node_roots = nodes.select("digest", "node").join(components, "node", "left")
    classes = project(node_roots, "digest", class_no="coalesce(root, node)")
    span_rows = sketches.drop("bands", "signature")
    classified = span_rows.filter(is_eligible).join(classes, "digest")
    unclassified = span_rows.filter(f"NOT ({is_eligible})")
    return stored(
        classified.unionByName(unclassified, allowMissingColumns=True).drop("digest")
    )


def _compute_sketches(
    spans: SpanExtractor, minhash: MinHash, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        text_indices, span_starts, span_lengths = spans(words)
        shingles, offsets = minhash.shingle_sets(words, span_starts, span_lengths)
        minima = minhash.minima(shingles, offsets)
        bands = minhash.band_keys(minima)
        band_offsets = np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                "version": batch["version"].take(text_indices),
                "first_word": span_starts - words.offsets[text_indices],
                "n_words": span_lengths,
                "n_shingles": np.diff(offsets),
                "digest": to_binary(compute_set_digests(shingles, offsets)),
                "bands": pa.ListArray.from_arrays(band_offsets, bands.ravel()),
                "signature": to_binary(minhash.signatures(minima)),
            }
        )


def _compute_shingle_sets(
    spans: SpanExtractor, minhash: MinHash, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        shingle_sets = minhash.shingle_sets(words, *spans(words)[1:])
        digests = to_binary(compute_set_digests(*shingle_sets))
        yield pa.record_batch({"digest": digests, "shingles": to_binary(*shingle_sets)})


def _find_candidate_clusters(
    nodes: DataFrame, minhash: MinHash, block: BlockSize
) -> DataFrame:
    """Return ``node`` and ``grp`` for nodes with a candidate that passes the signature filter."""
    band_entries = project(nodes, "node", grp="explode(bands)")
    shared_buckets = aggregate(band_entries, "grp", size="count(1)").filter("size > 1")
    buckets, metrics = materialise_with_metrics(
        project(shared_buckets, "grp", blocks=f"ceil(size / {block.members})"),
        most="max(blocks)",
    )
    band_entries = band_entries.join(buckets, "grp")
    max_blocks = metrics["most"] or 0
    signatures = nodes.select("node", "signature")
    members = band_entries.filter(f"blocks < {block.crowd}").join(signatures, "node")
    components = find_match_components(
        members, max_blocks, partial(_build_signature_predicate, minhash)
    )
    if max_blocks >= block.crowd:
        oversized_bucket_edges = build_group_edges(
            band_entries.filter(f"blocks >= {block.crowd}")
        )
        components = connected_components(
            components.unionByName(oversized_bucket_edges)
        )
    return components_to_groups(components)


def _find_verified_components(
    texts: DataFrame,
    spans: SpanExtractor,
    nodes: DataFrame,
    clusters: DataFrame,
    minhash: MinHash,
    block: BlockSize,
) -> DataFrame:
    candidates = stored(clusters.join(nodes.drop("bands"), "node"))
    candidate_texts = texts.join(
        select_ids_for_join(candidates), "doc_id", "left_semi"
    ).select("text")
    shingle_sets = map_batches(
        candidate_texts,
        partial(_compute_shingle_sets, spans, minhash),
        _SHINGLE_SET_SCHEMA,
    )
    members = candidates.join(shingle_sets.dropDuplicates(["digest"]), "digest")
    block_counts, max_blocks = _count_blocks(candidates, block)
    if max_blocks >= block.crowd:
        members = stored(members)
        oversized = block_counts.filter(f"blocks >= {block.crowd}")
        groups = group_by_rare_shingles(
            members.join(oversized, "grp", "left_semi"), minhash.percent
        )
        subclusters = components_to_groups(
            connected_components(build_group_edges(groups))
        )
        subcluster_members = members.drop("grp").join(subclusters, "node")
        members = stored(
            members.join(oversized, "grp", "left_anti").unionByName(subcluster_members)
        )
        block_counts, max_blocks = _count_blocks(members, block)
    members = members.join(block_counts, "grp").select(
        "grp", "blocks", "node", "signature", "shingles"
    )
    return find_match_components(
        members, max_blocks, partial(_build_jaccard_predicate, minhash)
    )


def _count_blocks(members: DataFrame, block: BlockSize) -> tuple[DataFrame, int]:
    """Return the number of ``blocks`` per cluster and the maximum across all clusters."""
    blocks_expr = f"ceil(greatest(count(1) / {block.members}, sum(n_shingles) / {block.shingles}))"
    block_counts, metrics = materialise_with_metrics(
        aggregate(members, "grp", blocks=blocks_expr), most="max(blocks)"
    )
    return block_counts, metrics["most"] or 0


def _build_signature_predicate(
    minhash: MinHash, members: pa.RecordBatch
) -> PairPredicate:
    signatures = from_binary(members["signature"], np.uint64)[0].reshape(
        members.num_rows, -1
    )

    def is_signature_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        estimates = minhash.estimate(
            signatures.take(left, axis=0), signatures.take(right, axis=0)
        )
        return estimates >= minhash.screen

    return is_signature_match


def _build_jaccard_predicate(
    minhash: MinHash, members: pa.RecordBatch
) -> PairPredicate:
    is_signature_match = _build_signature_predicate(minhash, members)
    shingles, offsets = from_binary(members["shingles"], np.uint64)
    shingle_sets = np.split(shingles, offsets[1:-1])

    def is_jaccard_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = is_signature_match(left, right)
        pairs = zip(left[matches].tolist(), right[matches].tolist())
        matches[matches] = [
            minhash.confirms(shingle_sets[i], shingle_sets[j]) for i, j in pairs
        ]
        return matches

    return is_jaccard_match
