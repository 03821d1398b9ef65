import random

import numpy as np
import pyarrow as pa
import pytest

from riskmill.llm import frames
from riskmill.llm.arrays import mix64
from riskmill.llm.components import connected_components
from riskmill.llm.minhash import MinHash
from riskmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from riskmill.llm.prefix_filter import group_by_rare_shingles
from riskmill.llm.similarity import BlockSize
from tests.llm.brute_force import (
    build_shingles,
    find_similarity_components,
    find_connected_components,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import to_sorted_rows
from tests.support.rows import create_df


def _apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


def _generate_texts() -> list[str | None]:
    chain_words = generate_words(1, 400)
    long_doc = generate_words(2, 60_000)
    word_lists = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [
        _apply_random_edits(generate_words(3, 150), seed, seed % 5)
        for seed in range(90)
    ]
    word_lists += [
        generate_words(4, 80) + generate_words(100 + seed, 4 + seed // 3)
        for seed in range(90)
    ]
    word_lists += [
        generate_words(4, 80) + generate_words(200 + seed // 2, 30) + [f"x{seed}"]
        for seed in range(20)
    ]
    # Pairs sharing 80 and 79 of 100 shingles: exactly at and just below the Jaccard threshold.
    word_lists += [
        generate_words(5, 104),
        generate_words(5, 84),
        generate_words(6, 104),
        generate_words(6, 83),
    ]
    word_lists += [
        long_doc,
        _apply_random_edits(long_doc, 0, 300),
        ["Short", "ONE"],
        ["short", "one"],
        ["É"],
        ["é"],
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    random.Random(7).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block",
    [BlockSize(), BlockSize(6, 2000, crowd=999), BlockSize(6, crowd=8)],
    ids=["whole", "in blocks", "as crowds"],
)
def test_near_duplicate_components_match_brute_force(spark, block):
    texts = _generate_texts()
    shingles = {
        i: build_shingles(split_words(text, lower=True), 5)
        for i, text in enumerate(texts)
    }
    roots = find_similarity_components(shingles)
    actual_df = find_near_duplicates(
        documents(spark, list(enumerate(texts))), block=block
    )
    assert to_sorted_rows(actual_df) == [
        (i, len(shingles[i]), roots[i], roots[i] == i) for i in shingles
    ]


def test_prefix_filter_splits_large_group_sharing_boilerplate(spark):
    # Each set has 80 boilerplate shingles plus extras. Only pairs (0, 1), which is exactly at the
    # similarity threshold, and (2, 3) are near-duplicates.
    extra_shingles = [[], range(100, 120), range(200, 230), range(200, 231)]
    extra_shingles += [range(1000 * i, 1000 * i + 21) for i in range(4, 50)]
    shingles = [
        np.array([*range(80), *extra], np.int64).tobytes() for extra in extra_shingles
    ]
    members = pa.table({"grp": [7] * 50, "node": range(50), "shingles": shingles})
    groups = group_by_rare_shingles(spark.createDataFrame(members), 80).toPandas()
    candidates = {
        tuple(sorted(ids)) for _, ids in groups.groupby("grp")["node"] if len(ids) > 1
    }
    assert candidates == {(0, 1), (2, 3)}


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    text = " ".join(generate_words(1, 50))
    other_text = " ".join(generate_words(2, 50))
    expected = [(None, text), (1, text), (2, other_text), (4, None), (5, ""), (6, "")]
    docs_df = documents(
        spark, [*expected, (1, text), (2, text), (3, text + " more"), (4, None)]
    )
    assert to_sorted_rows(drop_near_duplicates(docs_df)) == to_sorted_rows(
        documents(spark, expected)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 160])
def test_minhash_estimates_correct_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    size = 100 + shared // 2
    unions = mix64(np.arange(500 * 200, dtype=np.uint64)).reshape(500, 200)
    offsets = np.arange(501) * size
    sets = (unions[:, :size], unions[:, -size:])
    left, right = (minhash.minima(hashes.ravel(), offsets) for hashes in sets)
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    assert minhash.signatures(left)[0].nbytes == 256 * bits // 8
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.01)
    if shared == 160:
        assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()
        assert estimates.min() >= minhash.screen > 0.55


def test_lsh_uses_max_rows_per_band_that_meets_recall_target():
    bands, rows = MinHash().banding
    assert (
        (1 - 0.8**rows) ** bands
        <= 1e-5
        < (1 - 0.8 ** (rows + 1)) ** (256 // (rows + 1))
    )


def test_distributed_connected_components_match_brute_force(spark):
    rng = random.Random(8)
    path = rng.sample(range(-200, 200), 400)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    actual_df = connected_components(
        create_df(spark, "node bigint, root bigint", edges), 300
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_sorted_rows(actual_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
