"""Remove duplicate paragraphs and passages from documents.

Paragraphs (the lines of a text) are matched by MinHash banding and verified by exact Jaccard
similarity. The first paragraph of each connected component is kept. Paragraph matching misses
passages embedded in otherwise different paragraphs, so the ``passages`` module detects those.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskmill.functions.sql import aggregate, with_columns, project
from riskmill.llm.frames import select_ids_for_join, stored, select_versioned_texts
from riskmill.llm.minhash import MinHash
from riskmill.llm.passages import find_duplicate_windows
from riskmill.llm.similarity import BlockSize, similarity_classes
from riskmill.llm.words import Words, slice_text_batches
from riskmill.sources.scratch import leaves_only_its_result
from riskmill.workers import Batches, map_batches

MIN_WORDS = 50
PARAGRAPH_MINHASH = MinHash(hashes=128, bits=4, miss_chance=1e-3)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})
)
_SPANS_SQL_TYPE = "array<struct<first_word: long, n_words: long>>"


def remove_duplicate_spans(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_words`` and ``removed_spans`` per row.

    Two kinds of span are removed: paragraphs of at least ``min_words`` words that ``minhash``
    connects to an earlier paragraph, and any ``min_words`` consecutive words that also occur in a
    document with a smaller id. Shorter duplicates, such as headings and licence lines, are kept.
    Each span has a zero-based ``first_word`` and a length, ``n_words``. Texts with nothing to
    remove are returned byte for byte.

    Null or empty texts and rows with a null id pass through unchanged. Long texts are searched in
    full. Duplicate rows are all returned with the same spans removed and are not deduplicated
    against each other. Empty input returns no rows. Other columns are ignored.
    """
    cleaned = _clean_documents(
        documents.select("doc_id", "text"), min_words, minhash, block
    )
    return cleaned.select("document.*", "removed_words", "removed_spans")


def deduplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    minhash: MinHash = PARAGRAPH_MINHASH,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``documents`` cleaned as in ``remove_duplicate_spans``, dropping rows it empties."""
    cleaned = _clean_documents(documents, min_words, minhash, block)
    return cleaned.filter("removed_words = 0 OR document.text != ''").select(
        "document.*"
    )


def find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, minhash: MinHash, block: BlockSize = BlockSize()
) -> DataFrame:
    """Return the span of every paragraph except the first in each connected component.

    ``texts`` comes from ``select_versioned_texts``.
    """
    classes = similarity_classes(
        texts, partial(_get_paragraph_spans, min_words), minhash, block
    )
    classes = with_columns(classes, place="struct(doc_id, version, first_word)")
    components = aggregate(
        classes, "class_no", first_place="min(place)", size="count(1)"
    )
    members = classes.join(stored(components.filter("size > 1")), "class_no")
    return members.filter("place > first_place").select(
        "doc_id", "version", "first_word", "n_words"
    )


def _get_paragraph_spans(
    min_words: int, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = words.line_offsets()
    eligible_lines = np.flatnonzero(np.diff(offsets) >= min_words)
    span_starts = offsets[eligible_lines]
    text_indices = np.searchsorted(words.offsets, span_starts, "right") - 1
    return text_indices, span_starts, offsets[eligible_lines + 1] - span_starts


@leaves_only_its_result
def _find_spans_to_remove(
    texts: DataFrame, min_words: int, minhash: MinHash, block: BlockSize
) -> DataFrame:
    """Return the ``spans`` to remove from each text, omitting texts that have none."""
    paragraphs = find_duplicate_paragraphs(texts, min_words, minhash, block)
    spans = paragraphs.unionByName(find_duplicate_windows(texts, min_words))
    spans_expr = "collect_set(struct(first_word, n_words))"
    return stored(aggregate(spans, "doc_id", "version", spans=spans_expr))


def _clean_documents(
    documents: DataFrame, min_words: int, minhash: MinHash, block: BlockSize
) -> DataFrame:
    """Return each row as a cleaned ``document`` struct, with its removed word count and spans."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    removals = _find_spans_to_remove(
        select_versioned_texts(documents).filter("doc_id IS NOT NULL"),
        min_words,
        minhash,
        block,
    )
    texts = select_versioned_texts(documents, document="struct(*)")
    affected_ids = select_ids_for_join(removals)
    unaffected = project(
        texts.join(affected_ids, "doc_id", "left_anti"),
        "document",
        removed_words="0L",
        removed_spans=f"CAST(array() AS {_SPANS_SQL_TYPE})",
    )
    affected = texts.join(affected_ids, "doc_id", "left_semi").join(
        removals, ["doc_id", "version"], "left"
    )
    document_without_text = col("document").withField("text", lit(None).cast("string"))
    affected = affected.select(document_without_text.alias("document"), "text", "spans")
    schema = unaffected.withColumn("text", col("document.text")).schema.toNullable()
    cleaned = map_batches(affected, _remove_spans_from_batches, schema)
    cleaned = cleaned.withColumn(
        "document", col("document").withField("text", col("text"))
    )
    return unaffected.unionByName(cleaned.drop("text"))


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, texts, removed_spans = Words(batch["text"]), [], []
        for i, (text, spans) in enumerate(
            zip(batch["text"].cast(pa.binary()), batch["spans"])
        ):
            word_slice = slice(*words.offsets[i : i + 2])
            text_start = words.text_starts[i]
            merged = _merge_spans(spans.values) if spans.is_valid else []
            starts = words.starts[word_slice] - text_start
            ends = words.ends[word_slice] - text_start
            texts.append(
                _remove_spans(text.as_py(), starts, ends, merged)
                if merged
                else text.as_py()
            )
            removed_spans.append(merged)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "removed_words": [
                    sum(length for _, length in spans) for spans in removed_spans
                ],
                "removed_spans": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans and return them sorted by start position."""
    starts, lengths = (field.to_numpy() for field in spans.flatten())
    order = np.argsort(starts)
    starts, max_stops = starts[order], np.maximum.accumulate((starts + lengths)[order])
    has_gap = starts[1:] > max_stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = max_stops[np.append(has_gap, True)]
    return list(zip(starts.tolist(), (stops - starts).tolist()))


def _remove_spans(
    text: bytes,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    spans: list[tuple[int, int]],
) -> bytes:
    """Remove ``spans`` from ``text``, keeping the whitespace on the side with more line breaks."""
    segments, position = [], 0
    for start, length in spans:
        stop = start + length
        start_byte = word_ends[start - 1] if start else 0
        stop_byte = word_starts[stop] if stop < len(word_starts) else len(text)
        segments.append(text[position:start_byte])
        if start and stop < len(word_starts):
            separators = (
                text[start_byte : word_starts[start]],
                text[word_ends[stop - 1] : stop_byte],
            )
            segments.append(max(separators, key=lambda sep: sep.count(b"\n")))
        position = stop_byte
    return b"".join([*segments, text[position:]])
