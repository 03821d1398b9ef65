from collections import Counter

import pytest

import corpus_pipeline
from riskmill.llm.frames import stored
from tests.llm.brute_force import get_validated_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.rows import write_parquet


def _generate_text(seed, length: int = 120) -> str:
    return " ".join(generate_words(seed, length, vocabulary=2000))


def _capture_stage_outputs(spark, data_dir, rows, labels, monkeypatch) -> list:
    """Run the pipeline on ``rows`` and return each stage's output DataFrame."""
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    write_parquet(
        data_dir / "labels.parquet", {"doc_id": "bigint", "quality": "int"}, labels
    )
    outputs = []

    def store_and_capture(df):
        outputs.append(stored(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    assert corpus_pipeline.run(spark, str(data_dir)) is outputs[4]
    assert all(output.dtypes == documents(spark, []).dtypes for output in outputs[:4])
    return outputs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (doc_id, _generate_text(doc_id), "en", [None, "a", "b"][doc_id % 3])
        for doc_id in range(90)
    ]
    noisy_rows = [
        (doc_id, _generate_text(doc_id).replace(" ", "## "))
        for doc_id in range(100, 105)
    ]
    short_rows = [
        (doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS[:6], start=200)
    ]
    duplicate_rows = [clean_rows[0], (300, _generate_text(1) + " appended")]
    overlapping_rows = [
        (400, f"{_generate_text(400)} {_generate_text(2, 60)}"),
        (401, _generate_text(3, 60)),
    ]
    edge_case_rows = [
        (None, _generate_text(500)),
        (501, _generate_text(501, 5000), None, "c"),
    ]
    rows = (
        clean_rows
        + noisy_rows
        + short_rows
        + duplicate_rows
        + overlapping_rows
        + edge_case_rows
    )
    labels = [(row[0], 1) for row in clean_rows] + [(100, 0), (101, 0), (102, None)]

    *stage_dfs, packed_df = _capture_stage_outputs(
        spark, tmp_path, rows, labels, monkeypatch
    )

    filtered, doc_deduped, span_deduped, mixed = (df.collect() for df in stage_dfs)
    id_counts = [
        Counter(row[0] for row in output)
        for output in (filtered, doc_deduped, span_deduped, mixed)
    ]
    assert id_counts[0] == Counter(
        row[0]
        for row in clean_rows + duplicate_rows + overlapping_rows + edge_case_rows
    )
    assert id_counts[0] - id_counts[1] == {0: 1, 300: 1} and id_counts[1] - id_counts[
        2
    ] == {401: 1}
    expected = {row[0]: row[1] for row in clean_rows + edge_case_rows} | {
        400: _generate_text(400)
    }
    assert {row.doc_id: row.text for row in span_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    assert set(mixed) <= set(span_deduped) and max(id_counts[3].values()) == 2
    words_before, words_after = (
        sum(len(row.text.split()) for row in output) for output in (span_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == id_counts[3]
    )
    sequences = get_validated_sequences(packed_df, 4096)
    assert len(sequences) <= 1.1 * sum(map(sum, sequences)) / 4096 + 1


def test_all_stages_handle_empty_corpus(spark, tmp_path, monkeypatch):
    assert [
        df.count()
        for df in _capture_stage_outputs(spark, tmp_path, [], [], monkeypatch)
    ] == [0] * 5
