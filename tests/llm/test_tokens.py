"""Test cached tokenization, token counts and token files against the underlying tokenizer libraries."""

import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from riskmill.llm import token_counts, tokenizing
from riskmill.llm.token_counts import count_tokens, build_frequent_length_table
from riskmill.llm.token_files import (
    TokenShard,
    checksum_token_files,
    read_token_files,
    write_token_files,
)
from riskmill.llm.tokenizing import PreTokens, Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
)
from tests.support.compare import to_sorted_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [
    *EDGE_CASE_TEXTS,
    " the".join(["of"] * 50),
    " ".join(generate_words(1, 200_000, vocabulary=3000)),
]


def _encode_texts(tokenizer: Tokenizer, texts) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("file", [BYTE_LEVEL, WORD_ENDS, PIECES])
def test_pre_tokenization_and_caching_preserve_token_ids(
    library_ids, monkeypatch, file
):
    monkeypatch.setattr(tokenizing, "CACHED_PRE_TOKENS", 3000)
    fragments = [*"     \n\n\r\tab.,'s1é▁中 ́ \x85\x7f", "the", "<|endoftext|>", "Σ"]
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    alphabet = [*map(chr, range(0x600)), *" " * 400, *"aeΣ.,!" * 60]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(2000)]
    tokenizer = Tokenizer.load(file)
    expected = library_ids(file, texts)
    assert tokenizer.separators == b" \n"
    for batch_slice in (slice(0), slice(2), slice(500), slice(None), slice(200, 900)):
        assert _encode_texts(tokenizer, texts[batch_slice]) == expected[batch_slice]


def test_does_not_split_on_spaces_when_merges_span_them(tmp_path):
    # Hand-written synthetic vocabulary.
    vocabulary = {
        token: token_id for token_id, token in enumerate(["a", "b", " ", "a ", "a b"])
    }
    model = tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "b")])
    tokenizers.Tokenizer(model).save(f"{tmp_path}/spanning.json")
    tokenizer = Tokenizer.load("spanning.json", str(tmp_path))
    assert b" " not in tokenizer.separators and _encode_texts(
        tokenizer, ["bba bb"]
    ) == [[1, 1, 4, 1]]


@pytest.mark.parametrize("file", [BYTE_LEVEL, PIECES])
def test_token_counts_match_library_without_shuffle(spark, library_ids, file):
    rows = [
        (None, "no id"),
        *enumerate(TEXTS),
        (len(TEXTS), "twice"),
        (len(TEXTS), "twice"),
    ]
    counts_df = count_tokens(documents(spark, rows), Tokenizer.load(file))
    encoded = library_ids(file, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert to_sorted_rows(
        counts_df
    ) == expected and "Exchange" not in get_executed_plan(counts_df)


def test_length_table_is_bounded_and_keeps_most_frequent_pre_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_TASK", 2)
    tokenizer = Tokenizer.load(PIECES)
    rows = [
        (doc_id, " common ".join(generate_words(doc_id, 40, vocabulary=50)))
        for doc_id in range(9)
    ]
    length_table = build_frequent_length_table(
        documents(spark, rows), tokenizer, entries=4
    )
    lengths, missing_indices = length_table.get(
        PreTokens(pa.array(["so common unseen"]), b" ").keys
    )
    assert (
        len(length_table) == 4
        and lengths[1] == 1
        and missing_indices.tolist() == [0, 2]
    )


def test_token_files_contain_all_tokens_in_document_order(
    divided, library_ids, tmp_path
):
    rows = [(7 * i - 20, text) for i, text in enumerate(TEXTS)]
    rows += [(2**40, "a"), (2**40, "a"), (2**40, "b")]
    docs_df = documents(divided, [(None, "left out"), *reversed(rows)])
    manifest_df = write_token_files(
        docs_df, str(tmp_path), Tokenizer.load(BYTE_LEVEL), end_id=0
    )

    encoded = [ids + [0] for ids in library_ids(BYTE_LEVEL, [text for _, text in rows])]
    index_entries = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
        )
    )
    result_df = read_token_files(divided, str(tmp_path))
    assert to_sorted_rows(result_df) == [
        (*entry, ids) for entry, ids in zip(index_entries, encoded)
    ]
    checksums = [
        (*entry, zlib.crc32(np.array(ids, "<u4")))
        for entry, ids in zip(index_entries, encoded)
    ]
    assert to_sorted_rows(checksum_token_files(divided, str(tmp_path))) == checksums

    shards = [np.fromfile(file, "<u2") for file in sorted(tmp_path.glob("*.tokens"))]
    assert manifest_df.count() == len(shards) > 1 and np.concatenate(
        shards
    ).tolist() == sum(encoded, [])
    assert TokenShard(str(tmp_path), len(shards) - 1, "<u2")[-1].tolist() == encoded[-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), Tokenizer.load(BYTE_LEVEL), end_id=0)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer = Tokenizer.load(BYTE_LEVEL)
    assert count_tokens(empty_df, tokenizer).count() == 0
    assert write_token_files(empty_df, str(tmp_path), tokenizer, end_id=0).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
