"""Unit tests for the array kernels and file formats. These run without Spark."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import storage, tallies
from riskmill.llm.arrays import from_binary, mix64, to_binary, rebatch_by_group
from riskmill.llm.hash_arrays import ShardedHashMap
from riskmill.llm.hash_table import HashTable
from riskmill.llm.storage import created, load_array
from riskmill.llm.tallies import Tally
from riskmill.llm.words import Words, slice_text_batches
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé \n\t\x00 ", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    texts = texts + EDGE_CASE_TEXTS
    actual = Words(pa.array(["cut away", *texts], pa.string())[1:])
    expected = [split_words(text, lower=True) for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_span_hash_depends_on_word_order_not_position():
    words = Words(pa.array(["a b c x", "y A b c b a c"]))
    original, shifted, reordered = words.span_hashes(np.array([0, 5, 8]), 3)
    assert original == shifted != reordered


def test_slice_text_batches_keeps_all_rows_and_isolates_oversized_row():
    batch = pa.record_batch({"text": ["a", None, "b" * 900, "c"]})
    assert [chunk.num_rows for chunk in slice_text_batches([batch], 200)] == [2, 1, 1]


def test_lists_round_trip_through_binary_column():
    column = to_binary(np.arange(5, dtype=np.uint64), np.array([0, 2, 2, 5]))
    values, offsets = from_binary(column[1:], np.uint64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_rebatch_by_group_does_not_split_groups():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4])]
    assert [b["key"].to_pylist() for b in rebatch_by_group(batches, "key")] == [
        [1],
        [2] * 4 + [3],
        [4],
    ]


def test_hash_table_retains_entries_after_resize():
    keys = mix64(np.arange(5000, dtype=np.uint64))
    table = HashTable(np.int64)
    for indices in np.array_split(np.arange(4000), 7):
        table.add(keys[indices], indices + 1)
    values, missing_indices = table.get(keys)
    assert values.tolist() == [*range(1, 4001), *[0] * 1000]
    assert missing_indices.tolist() == list(range(4000, 5000))


@pytest.mark.parametrize("shards, entries", [(1, 3000), (7, 3000), (5, 2)])
def test_sharded_lookup_returns_stored_values_or_zeros(tmp_path, shards, entries):
    keys = mix64(np.arange(2 * entries, dtype=np.uint64))
    keys[1] = 2**64 - 1
    stored_keys = np.sort(keys[:entries])
    hash_map = ShardedHashMap(f"{tmp_path}/map", shards, 2)
    for shard in range(shards):
        shard_keys = stored_keys[hash_map.shard_of(stored_keys) == shard]
        hash_map.write_shard(
            shard, shard_keys, [shard_keys % 1000 + 1, shard_keys >> 20]
        )
    actual = hash_map.lookup(keys)
    assert actual[:entries].tolist() == [
        [k % 1000 + 1, k >> 20] for k in keys[:entries].tolist()
    ]
    assert not actual[entries:].any()


def test_merge_blocks_sums_values_by_key(monkeypatch):
    monkeypatch.setattr(tallies, "ROWS_AT_ONCE", 2)
    ids = [
        np.array([2**64 - 1, 5, 5, 2**30], np.uint64),
        np.array([1, 300, 300, 0], np.uint16),
    ]
    tally = Tally(ids, [np.array([1, 200, 200, 7], np.uint8)])
    merged = tallies.merge_blocks([tally.blocks(tally.keys() % 2)] * 2, ids=2, values=1)
    rows = sorted(zip(*(column.tolist() for column in merged.ids + merged.values)))
    assert rows == [(5, 300, 800), (2**30, 0, 14), (2**64 - 1, 1, 2)]


def test_interrupted_write_leaves_no_file_at_target_path(tmp_path):
    with pytest.raises(InterruptedError), created(f"file:{tmp_path}/data") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "data").exists()
    with created(f"file://{tmp_path}/data") as stream:
        stream.write(b"whole")
    assert load_array(f"{tmp_path}/data").tobytes() == b"whole"


def test_remote_file_is_downloaded_once_then_memory_mapped(tmp_path, monkeypatch):
    # Mock the bucket with a local directory.
    opened_stores = []

    def from_uri(uri: str):
        opened_stores.append(uri)
        return pyarrow.fs.LocalFileSystem(), f"{tmp_path}/bucket/"

    monkeypatch.setattr(storage.fs, "FileSystem", Mock(from_uri=from_uri))
    monkeypatch.setattr(
        storage.SparkFiles, "get", lambda name: f"{tmp_path}/executor/{name}"
    )
    with created(uri := "s3a://bucket/model/shard") as stream:
        stream.write(b"content")
    assert (
        load_array(uri).tobytes()
        == load_array(storage.ensure_local_copy(uri)).tobytes()
        == b"content"
    )
    assert storage.ensure_local_copy(uri).startswith(f"{tmp_path}/executor/")
    assert opened_stores == ["s3://bucket/"] * 3
