"""Detect exact duplicate passages at arbitrary word offsets.

Each sliding window of words is treated like a paragraph in MinHash LSH with one band of one row.
Its signature, the anchor, is its minimum shingle hash. Identical windows always share an anchor.
Most adjacent windows do too, so each such run is collapsed into one row (winnowing; Schleimer et
al., 2003). Runs with the same anchor are first compared whole, and only those that differ are
compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, project
from riskmill.llm.arrays import sizes_to_offsets, concat_ranges, runs
from riskmill.llm.frames import select_ids_for_join, stored
from riskmill.llm.words import Words, slice_text_batches
from riskmill.workers import Batches, map_batches

_POSITION_COLUMNS = ("doc_id", "version", "first_word")
_RUN_SCHEMA = (
    "doc_id long, version int, first_word long, n_words long, anchor long, content long"
)
_WINDOW_SCHEMA = "doc_id long, version int, first_word long, contents array<long>"


def find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return spans covering exactly the ``window``-word windows also found in a smaller ``doc_id``.

    ``texts`` is the output of ``select_versioned_texts``. The result has ``doc_id``, ``version``,
    ``first_word`` and ``n_words``; spans may overlap. Words are compared by 64-bit hashes, ignoring
    ASCII case.
    """
    all_runs = stored(
        map_batches(texts, partial(_find_anchor_runs, window), _RUN_SCHEMA)
    )
    anchor_stats = aggregate(
        all_runs,
        "anchor",
        is_shared="min(doc_id) < max(doc_id)",
        is_mixed="min(content) < max(content)",
    )
    colliding_runs = stored(
        all_runs.join(stored(anchor_stats.filter("is_shared")), "anchor")
    )
    duplicate_runs, original_runs = _split_duplicates_and_originals(colliding_runs)

    candidate_runs = original_runs.filter("is_mixed")
    runs_by_doc = stored(
        aggregate(
            candidate_runs,
            "doc_id",
            "version",
            runs="collect_set(struct(first_word, n_words))",
        )
    )
    candidate_texts = texts.join(
        select_ids_for_join(runs_by_doc), "doc_id", "left_semi"
    ).join(runs_by_doc, ["doc_id", "version"])
    window_hashes = stored(
        map_batches(candidate_texts, partial(_hash_windows, window), _WINDOW_SCHEMA)
    )
    windows = project(
        window_hashes.selectExpr(
            *_POSITION_COLUMNS, "posexplode(contents) AS (step, content)"
        ),
        "doc_id",
        "version",
        "content",
        first_word="first_word + step",
    )
    duplicate_windows, _ = _split_duplicates_and_originals(windows)
    return duplicate_runs.select(*_POSITION_COLUMNS, "n_words").unionByName(
        project(duplicate_windows, *_POSITION_COLUMNS, n_words=f"{window}L")
    )


def _split_duplicates_and_originals(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicates (``content`` also occurs in a smaller ``doc_id``) and the rest."""
    id_ranges = aggregate(df, "content", first_id="min(doc_id)", last_id="max(doc_id)")
    shared_content = stored(id_ranges.filter("first_id < last_id").drop("last_id"))
    joined = df.join(shared_content, "content", "left")
    return joined.filter("doc_id > first_id"), joined.filter(
        "(doc_id > first_id) IS NOT TRUE"
    )


def _find_anchor_runs(window: int, batches: Batches) -> Batches:
    shingle_size = max(window // 4, 1)
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        doc_indices = np.repeat(np.arange(batch.num_rows), window_counts)
        shingle_starts = np.arange(len(words.starts) - shingle_size + 1)
        shingle_hashes = words.span_hashes(shingle_starts, shingle_size)
        anchors = _sliding_minima(shingle_hashes, window - shingle_size + 1)[
            window_starts
        ]

        offsets = runs(doc_indices, anchors)
        run_starts = offsets[:-1]
        word_counts = np.diff(offsets) + window - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[run_starts]),
                "version": batch["version"].take(doc_indices[run_starts]),
                "first_word": window_starts[run_starts]
                - words.offsets[doc_indices[run_starts]],
                "n_words": word_counts,
                "anchor": anchors[run_starts].view(np.int64),
                "content": words.span_hashes(
                    window_starts[run_starts], word_counts
                ).view(np.int64),
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_windows(window: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        doc_indices = np.repeat(
            np.arange(batch.num_rows), batch["runs"].value_lengths().to_numpy()
        )
        first_words, word_counts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        window_counts = word_counts - window + 1
        window_hashes = words.span_hashes(
            concat_ranges(words.offsets[doc_indices] + first_words, window_counts),
            window,
        )
        offsets = sizes_to_offsets(window_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "version": batch["version"].take(doc_indices),
                "first_word": first_words,
                "contents": pa.ListArray.from_arrays(
                    offsets, window_hashes.view(np.int64)
                ),
            }
        )
