"""Test WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc

import pytest
from pyspark.errors import PythonException

from riskmill.llm import warc
from riskmill.sources import scratch
from tests.llm.corpus import get_executed_plan
from tests.support.compare import to_sorted_rows
from tests.support.rows import create_df

PAGE_SCHEMA = (
    "page_id bigint, url string, html string, record_id string, payload string"
)
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_HTML = "<p>中文</p>" * 30_000


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _create_pages_df(spark, rows):
    return create_df(spark, PAGE_SCHEMA, [(*row, "extra", "extra") for row in rows])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (9, "http://a.example/", LONG_HTML),
        (3, "http://b.example/\r\nWARC-Type: forged", LONG_HTML),
        (4, None, None),
        (5, "", ""),
        (6, "http://c.example/é", FAKE_WARC_HEADER),
        (6, "http://c.example/é", FAKE_WARC_HEADER),
        (7, "http://d.example/", FAKE_WARC_HEADER),
        (None, "http://e.example/", FAKE_WARC_HEADER),
    ]
    path = tmp_path_factory.mktemp("archives")
    warc.write_archives(
        warc.pages_to_chunks(_create_pages_df(spark, rows), chunk_bytes=1000), str(path)
    )
    return path


def test_payloads_are_deduplicated_on_write_and_resolved_on_read(spark, folder):
    index_df = warc.build_page_index(warc.read_archives(spark, str(folder)))
    long_meta, empty_meta, fake_header_meta = (
        (len(t.encode()), _digest(t.encode()))
        for t in (LONG_HTML, "", FAKE_WARC_HEADER)
    )
    assert to_sorted_rows(index_df.select(index_df.columns[:5])) == [
        (None, *fake_header_meta, "response", None),
        (3, *long_meta, "response", None),
        (4, *empty_meta, "response", None),
        (5, *empty_meta, "revisit", 4),
        (6, *fake_header_meta, "response", None),
        (6, *fake_header_meta, "response", None),
        (7, *fake_header_meta, "revisit", 6),
        (9, *long_meta, "revisit", 3),
    ]
    assert all(row.digest_matches for row in index_df.collect())
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("*.warc.gz")
    )
    assert (
        content.count(LONG_HTML.encode()) == 1
        and b"/%0D%0AWARC-Type: forged\r\n" in content
    )


def test_each_chunk_has_cumulative_digest(spark, folder):
    chunks = warc.read_archives(spark, str(folder), chunk_bytes=50_000).collect()
    (record_id,) = {row.record_id for row in chunks if row.chunk_no}
    payload = b""
    for chunk_no, row in enumerate(row for row in chunks if row.record_id == record_id):
        payload += row.data
        assert len(row.data) <= 50_000 and row.chunk_no == chunk_no
        assert (row.bytes_so_far, row.digest_so_far) == (len(payload), _digest(payload))
        assert row.is_last == (payload == LONG_HTML.encode())
    assert payload == LONG_HTML.encode()


def test_shuffled_chunks_round_trip_with_regroup(spark, folder, tmp_path):
    chunks_df = warc.read_archives(spark, str(folder), chunk_bytes=7777).repartition(3)
    warc.write_archives(chunks_df, f"{tmp_path}/copy", regroup=True)
    paths = (str(folder), f"{tmp_path}/copy")
    original_rows, copied_rows = (
        to_sorted_rows(warc.read_archives(spark, path).drop("archive"))
        for path in paths
    )
    assert copied_rows == original_rows
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(
            chunks_df.filter("chunk_no != 2"), f"{tmp_path}/gap", regroup=True
        )


def test_reads_third_party_records_and_reports_truncated_file_name(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: 5\r\n\r\nhello"
    (tmp_path / "whole 100%.warc").write_bytes((record + b"\r\n\r\n") * 2)
    chunks_df = warc.read_archives(spark, str(tmp_path))
    result_df = chunks_df.selectExpr(
        "headers['WARC-Type']", "headers['Note']", "string(data)"
    )
    assert to_sorted_rows(result_df) == [("resource", "a b", "hello")] * 2
    (tmp_path / "cut.warc").write_bytes(record[:-1])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_streams_large_record_with_bounded_memory(tmp_path):
    payload_size = 40 << 20
    header = f"WARC/1.1\r\nContent-Length: {payload_size}\r\n\r\n".encode()
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(header + bytes(payload_size), 1)
    )
    tracemalloc.start()
    bytes_read = sum(
        len(row["data"]) for row in warc._read_file(f"{tmp_path}/big.warc.gz", 1 << 16)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == payload_size and peak_memory < payload_size / 20


def test_payloads_below_revisit_min_bytes_are_not_deduplicated(spark):
    pages_df = _create_pages_df(
        spark,
        [
            (page_id, "http://a.example/", "ab" * (page_id // 2 + 1))
            for page_id in range(4)
        ],
    )
    record_types_df = warc.pages_to_chunks(pages_df, revisit_min_bytes=3).selectExpr(
        "headers['WARC-Type']"
    )
    assert to_sorted_rows(record_types_df) == [("response",)] * 3 + [("revisit",)]


def test_shuffles_payloads_only_above_broadcast_threshold_with_same_result(
    spark, monkeypatch
):
    payloads = ["common"] * 20 + [f"pair {i // 2}" for i in range(10)] + ["single"]
    pages_df = _create_pages_df(
        spark,
        [(page_id, "http://a.example/", html) for page_id, html in enumerate(payloads)],
    )
    expected = [
        (page_id, payloads.index(html) < page_id)
        for page_id, html in enumerate(payloads)
    ]
    select_exprs = "bigint(headers['Page-ID'])", "headers['WARC-Type'] = 'revisit'"

    chunks_df = warc.pages_to_chunks(pages_df)
    assert "Exchange hash" not in get_executed_plan(chunks_df)
    assert to_sorted_rows(chunks_df.selectExpr(*select_exprs)) == expected

    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(scratch, "BUSY_KEYS", 2)
    chunks_df = warc.pages_to_chunks(pages_df)
    assert "SortMergeJoin" in get_executed_plan(chunks_df)
    assert to_sorted_rows(chunks_df.selectExpr(*select_exprs)) == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        warc.pages_to_chunks(_create_pages_df(spark, [])), str(tmp_path)
    )
    assert warc.build_page_index(warc.read_archives(spark, str(tmp_path))).count() == 0
