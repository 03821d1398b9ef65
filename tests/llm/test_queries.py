"""Test the corpus queries with production settings against reference implementations."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskmill.llm import queries, queries_sql
from riskmill.llm.quality import evaluate_quality
from riskmill.sources.tables import table_path
from tests.llm.brute_force import (
    ReferenceKneserNey,
    find_positions_to_remove,
    get_validated_sequences,
    split_words,
)
from tests.support.compare import assert_rows_equal, assert_tables_equal, to_sorted_rows


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    docs_pdf = pd.read_parquet(table_path(small_dir, "documents"))
    return docs_pdf.set_index("doc_id")["text"].sort_index().to_dict()


def test_warc_round_trip(spark, small_dir):
    pages_pdf = pd.read_parquet(table_path(small_dir, "pages")).sort_values("page_id")
    result_df = queries.warc_round_trip(spark, small_dir)
    expected = [
        (page.page_id, len(page.html.encode()), True) for page in pages_pdf.itertuples()
    ]
    assert (
        to_sorted_rows(result_df.select("page_id", "payload_bytes", "digest_matches"))
        == expected
    )


def test_source_mix(spark, small_dir, texts):
    result_pdf = queries.source_mix(spark, small_dir).toPandas().set_index("doc_id")
    assert result_pdf["size"].to_dict() == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    source_stats = result_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * result_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_quality_thresholds_generalise_to_holdout_labels(spark, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    result_df = evaluate_quality(docs_df, labels_df.where("doc_id % 3 != 0"))
    holdout_df = result_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").where(
        "NOT base_failed"
    )
    pass_rates = holdout_df.toPandas().groupby("quality")["kept"].mean()
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.7
    assert (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT kept AND NOT base_failed")
        .count()
    )


def test_token_file_round_trip(spark, small_dir, texts, library_ids):
    encoded = library_ids("byte_bpe_50k.json", texts.values())
    expected = [
        (doc_id, zlib.crc32(np.array(ids + [0], "<u4")))
        for doc_id, ids in zip(texts, encoded)
    ]
    result_df = queries.token_file_round_trip(spark, small_dir)
    assert to_sorted_rows(result_df.select("doc_id", "ids_crc32")) == expected


def test_token_counts(spark, small_dir, texts, library_ids):
    counts = map(len, library_ids("piece_bpe_32k.model", texts.values()))
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in zip(texts, counts)
    ]
    assert to_sorted_rows(queries.token_counts(spark, small_dir)) == expected


def test_nearest_neighbours(spark, small_dir):
    embeddings_pdf = pd.read_parquet(table_path(small_dir, "embeddings"))
    ids = embeddings_pdf["vec_id"].to_numpy()
    vectors = np.stack(embeddings_pdf["embedding"]).astype(float)
    similarities = (
        vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    )
    np.fill_diagonal(similarities, -np.inf)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[q], ids[v])
        for q in query_indices
        for v in np.argsort(-similarities[q])[:5]
    }
    actual = to_sorted_rows(
        queries.nearest_neighbours(spark, small_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_packed_pieces(spark, small_dir, texts, library_ids):
    encoded = [ids + [1] for ids in library_ids("word_bpe_49k.json", texts.values())]
    result_df = queries.packed_pieces(spark, small_dir)
    assert to_sorted_rows(result_df.select("doc_id", "start", "ids_crc32")) == [
        (doc_id, start, zlib.crc32(np.array(ids[start : start + 4096], "<u4")))
        for doc_id, ids in zip(texts, encoded)
        for start in range(0, len(ids), 4096)
    ]
    assert (
        len(get_validated_sequences(result_df, 4096))
        < sum(map(len, encoded)) / 4096 + 2
    )


def test_repeated_passages(spark, small_dir, texts):
    result_df = queries.repeated_passages(spark, small_dir).select(
        "doc_id", "removed_words"
    )
    assert to_sorted_rows(result_df) == [
        (doc_id, len(positions))
        for doc_id, positions in find_positions_to_remove(texts).items()
    ]


def test_near_duplicate_documents(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS))
    assert_tables_equal(queries.near_duplicate_documents(spark, data_dir), expected)


def test_language_model_scores(spark, small_dir, texts):
    is_holdout = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    reference_model = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if not is_holdout[doc_id]], 3
    )
    scores = {doc_id: reference_model.scores(text) for doc_id, text in texts.items()}
    unigram_total = reference_model.unigrams.total()
    assert_rows_equal(
        queries.language_model_scores(spark, small_dir).drop("perplexity"),
        [
            (
                doc_id,
                is_holdout[doc_id],
                *doc_scores[:2],
                unigram_total,
                *doc_scores[2:],
            )
            for doc_id, doc_scores in scores.items()
        ],
    )
