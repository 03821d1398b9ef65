import bisect
import random

import numpy as np
import pytest

from riskmill.llm import packing
from riskmill.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from riskmill.llm.tokenizing import Tokenizer
from tests.llm.brute_force import get_validated_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.compare import to_sorted_rows
from tests.support.rows import create_df

CHUNK_SCHEMA = "no bigint, length bigint, size string, offset string"


def _create_chunks_df(spark, lengths):
    return create_df(
        spark,
        CHUNK_SCHEMA,
        [(i // 2, length, "extra", "extra") for i, length in enumerate(lengths)],
    )


def _count_best_fit_bins(lengths, capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packing_efficiency_is_close_to_best_fit_decreasing(divided):
    rng = random.Random(6)
    lengths = [min(int(rng.lognormvariate(3.8, 0.9)) + 1, 256) for _ in range(2000)] + [
        37
    ] * 1000
    sequences = get_validated_sequences(
        pack_pieces(_create_chunks_df(divided, lengths), 256), 256
    )
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert len(sequences) <= 1.01 * _count_best_fit_bins(lengths, 256)


def test_packing_uses_best_fit_and_is_deterministic(spark, divided):
    lengths = [60, 70, 80, 29, 28, 20, 100]
    packed_df = pack_pieces(_create_chunks_df(spark, lengths), 100)
    assert sorted(get_validated_sequences(packed_df, 100)) == [
        [60, 28],
        [70, 29],
        [80, 20],
        [100],
    ]
    assert packed_df.columns == ["no", "length", "size", "sequence_id", "offset"]
    assert to_sorted_rows(
        pack_pieces(_create_chunks_df(divided, lengths).repartition(2), 100)
    ) == to_sorted_rows(packed_df)


def test_packs_many_small_pieces_in_one_round(spark, monkeypatch):
    match_calls, original_match = [], packing._match
    monkeypatch.setattr(
        packing, "_match", lambda *args: match_calls.append(1) or original_match(*args)
    )
    assert (
        len(
            get_validated_sequences(
                pack_pieces(_create_chunks_df(spark, [2] * 5000), 1000), 1000
            )
        )
        == 10
    )
    assert len(match_calls) == 1


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(_create_chunks_df(spark, [length]), 10)


def test_splits_only_texts_exceeding_sequence_length(spark, library_ids):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16]),
        (50, "b"),
        (50, "b"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), Tokenizer.load("word_bpe_49k.json"), 1, 16
    )
    encoded = [
        ids + [1]
        for ids in library_ids("word_bpe_49k.json", [text for _, text in rows])
    ]
    assert to_sorted_rows(pieces_df) == [
        (doc_id, start // 16, start, len(piece), np.array(piece, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 16)
        for piece in [ids[start : start + 16]]
    ]


def test_assembles_sequences_in_offset_order(spark):
    schema = "sequence_id int, offset int, length int, doc_id int, ids string"
    packed_df = create_df(
        spark, schema, [(0, 2, 1, 7, "c"), (0, 0, 2, 9, "ab"), (1, 0, 1, 8, "d")]
    )
    sequences_df = assemble_sequences(
        packed_df.withColumn("ids", packed_df.ids.cast("binary"))
    )
    assert to_sorted_rows(sequences_df) == [
        (0, 3, [9, 7], [0, 2], b"abc"),
        (1, 1, [8], [0], b"d"),
    ]
