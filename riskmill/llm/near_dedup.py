"""Near-duplicate detection using b-bit MinHash, with every match verified on full shingle sets."""

import numpy as np
from pyspark.sql import DataFrame

from riskmill.functions.sql import aggregate, with_columns
from riskmill.llm.frames import (
    select_ids_for_join,
    stored,
    materialise_with_metrics,
    select_versioned_texts,
)
from riskmill.llm.minhash import MinHash
from riskmill.llm.similarity import BlockSize, similarity_classes
from riskmill.llm.words import Words


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents match if they meet the ``minhash`` similarity threshold, ignoring ASCII case.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Texts shorter than the shingle size form one shingle; long texts are not truncated. Texts that
    are null or have no words never match and are kept. The same applies to rows with a null id,
    whose component is null. Rows that share an id are each evaluated on their own text. Empty input
    returns no rows. Other columns are ignored.
    """
    flagged = _flag_near_duplicates(documents, minhash, block)
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block: BlockSize = BlockSize()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns.

    If several rows in a component share its smallest id, only one is kept.
    """
    flagged = stored(_flag_near_duplicates(documents, minhash, block))
    flags_by_id = aggregate(
        flagged, "doc_id", repeated="count(doc_id) > 1", kept="every(kept)"
    )
    affected_ids, metrics = materialise_with_metrics(
        flags_by_id.filter("repeated OR NOT kept"), repeats="count_if(repeated)"
    )
    versioned = select_versioned_texts(documents, document="struct(*)")
    retained = versioned.join(
        select_ids_for_join(affected_ids), "doc_id", "left_anti"
    ).select("document")
    if metrics["repeats"]:
        duplicate_id_rows = flagged.join(
            affected_ids.filter("repeated"), "doc_id", "left_semi"
        ).filter("kept")
        duplicate_id_rows = with_columns(
            duplicate_id_rows, wordless="IF(class_no IS NULL, version, NULL)"
        )
        selected_versions = aggregate(
            duplicate_id_rows, "doc_id", "class_no", "wordless", version="min(version)"
        )
        deduplicated = versioned.join(
            selected_versions, ["doc_id", "version"]
        ).dropDuplicates(selected_versions.columns)
        retained = retained.unionByName(deduplicated.select("document"))
    return retained.select("document.*")


def _flag_near_duplicates(
    documents: DataFrame, minhash: MinHash, block: BlockSize
) -> DataFrame:
    clusters = similarity_classes(
        select_versioned_texts(documents), _get_document_spans, minhash, block
    )
    id_ranges = aggregate(
        clusters, "class_no", first_id="min(doc_id)", last_id="max(doc_id)"
    )
    df = clusters.join(
        stored(id_ranges.filter("first_id < last_id")), "class_no", "left"
    )
    df = with_columns(df, component_id="coalesce(first_id, doc_id)")
    return with_columns(df, kept="doc_id <=> component_id")


def _get_document_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.diff(words.offsets)
    return np.arange(len(lengths)), words.offsets[:-1], lengths
