import random

import pytest

from riskmill.llm import frames
from riskmill.llm.substring_dedup import remove_duplicate_spans, deduplicate_substrings
from tests.llm.brute_force import find_positions_to_remove, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import collect_by_key, to_sorted_rows


def _generate_text(seed, length: int) -> str:
    return " ".join(generate_words(seed, length))


PASSAGE = _generate_text("passage", 60)
# Near-duplicate paragraphs: they share most of their shingles but no run of 50 consecutive words.
PARAGRAPH, REWORDED = (
    f"{_generate_text('a', 45)} {word} {_generate_text('b', 45)}"
    for word in ("old", "new")
)

TEXTS = {
    0: f"Licence line.\n{_generate_text(0, 70)} {PASSAGE} {_generate_text(1, 70)}\n{PARAGRAPH}",
    1: f"Licence line.\n  Éé   {PASSAGE.upper()}\tafter\n",
    2: f"before\n{REWORDED}\n\nafter",
    3: f"{PASSAGE}\n",
    4: f"only {_generate_text('passage', 49)} is too short",
    5: "line " + PASSAGE.replace(" ", "\n", 30) + "\nnext",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    source_words = generate_words("stock", 700)
    spliced_texts = []
    for i in range(60):
        starts = [rng.randrange(len(source_words)) for _ in range(3)]
        segments = [
            source_words[start : start + rng.randint(40, 90)]
            + generate_words(start - i, i % 4)
            for start in starts
        ]
        spliced_texts.append(
            "".join(word + rng.choice(" " * 70 + "\n") for word in sum(segments, []))
        )
    edge_cases = [
        "la " * 300,
        "la " * 70,
        f"{_generate_text('long', 60_000)} {PASSAGE}",
        *EDGE_CASE_TEXTS,
    ]
    return TEXTS | dict(enumerate(spliced_texts + edge_cases, start=10))


@pytest.fixture(scope="module")
def cleaned(spark, texts):
    return collect_by_key(
        remove_duplicate_spans(documents(spark, list(texts.items()))), "doc_id"
    )


def test_removed_spans_match_brute_force(cleaned, texts):
    for doc_id, removed_positions in find_positions_to_remove(texts).items():
        row = cleaned[doc_id]
        assert {
            start + i for start, length in row.removed_spans for i in range(length)
        } == removed_positions
        expected_words = [
            word
            for i, word in enumerate(split_words(texts[doc_id]))
            if i not in removed_positions
        ]
        assert (
            row.removed_words == len(removed_positions)
            and split_words(row.text) == expected_words
        )
        assert removed_positions or row.text == texts[doc_id]


def test_preserves_first_occurrence_short_repeats_and_formatting(cleaned):
    assert [cleaned[doc_id].text for doc_id in TEXTS] == [
        TEXTS[0],
        "Licence line.\n  Éé   after\n",
        "before\n\nafter",
        "",
        TEXTS[4],
        "line\nnext",
    ]


def test_drops_emptied_rows_and_distinguishes_rows_with_same_id(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 0)
    unchanged_rows = [
        (None, PASSAGE),
        (1, PASSAGE),
        (1, PASSAGE),
        (2, None),
        (2, "other text"),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, *[(2, f"rest\n{PASSAGE}")] * 2, (3, PASSAGE), (4, "")]
    )
    result_df = deduplicate_substrings(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [*unchanged_rows, (2, "rest"), (2, "rest"), (4, "")]
    assert to_sorted_rows(result_df.drop("n_chars")) == to_sorted_rows(
        documents(spark, expected).drop("n_chars")
    )
