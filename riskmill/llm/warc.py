"""Read and write web archives (WARC 1.1) as DataFrames of payload chunks.

Each record has one row per payload chunk, or a single row if the payload is empty:

- ``record_id`` and ``chunk_no`` (zero-based) identify the row; ``is_last`` marks the final chunk
- ``headers`` (a map of the WARC fields) is set on the first and last rows, and ``http_head`` (the
  bytes before the payload of an HTTP message) on the first row only
- ``data`` holds the chunk's bytes
- ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are added by the reader; they are cumulative
  through the end of the chunk, so on the last row they cover the whole payload

Records are streamed one chunk at a time on read and write, so a record may be larger than memory.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from riskmill.functions.sql import EPOCH, aggregate, with_columns, literal, project
from riskmill.llm.frames import stored
from riskmill.llm.storage import created, open_input_stream
from riskmill.sources.files import qualify_path, validate_safe_to_overwrite, write_text
from riskmill.sources.scratch import checkpoint_with_stats
from riskmill.workers import Batches, map_batches

CHUNK_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 500
_RECORD_END = b"\r\n\r\n"
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
# Field names are case-insensitive; these are normalised to their standard casing on read.
_STANDARD_FIELD_NAMES = {
    name.lower(): name
    for name in (
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        "WARC-Refers-To",
        "Content-Type",
        "Content-Length",
    )
}


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime = EPOCH,
    revisit_min_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``pages`` (``page_id``, ``url``, ``html``) to a chunked WARC record.

    The payload is the UTF-8 encoded HTML, and the ``Page-ID`` field holds the page id. Payloads of
    at least ``revisit_min_bytes`` are deduplicated: the page with the smallest id becomes a
    response, and the others become revisits that refer to it and store no payload. No payload is
    shuffled if the duplicate digests fit in a broadcast; otherwise, the most common payloads
    still avoid the shuffle.

    Null ``html`` is treated as empty, and a null ``url`` defaults to the record id. A page without
    an id becomes a response that is never referenced. Duplicate rows produce duplicate records,
    and rows that tie for the smallest id all become responses. Other columns are ignored.
    """
    payloads = _prepare_payloads(pages)
    dedup_condition = (
        f"page_id IS NOT NULL AND octet_length(payload) >= {revisit_min_bytes}"
    )
    originals = aggregate(
        payloads.where(dedup_condition),
        "identity",
        original_page="min(page_id)",
        last_page="max(page_id)",
    )
    duplicates = checkpoint_with_stats(
        originals.where("original_page < last_page").drop("last_page")
    )
    records = with_columns(
        duplicates.looked_up_by(payloads, ["identity"], "left"),
        is_revisit="coalesce(page_id > original_page, false)",
        record_id=_record_id("coalesce(string(page_id), url)"),
    )
    records = with_columns(
        records,
        body="IF(is_revisit, X'', payload)",
        http_head=r"""binary(concat(
            'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',
            octet_length(payload), '\r\n\r\n'))""",
    )
    fields = {
        "WARC-Type": "IF(is_revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": literal(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": "coalesce(nullif(url, ''), btrim(record_id, '<>'))",
        "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('sha1')})",
        "WARC-Profile": f"IF(is_revisit, '{REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(is_revisit, {_record_id('string(original_page)')}, NULL)",
        "Page-ID": "string(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "string(octet_length(http_head) + bigint(octet_length(body)))",
    }
    headers = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    last_chunk = f"int(greatest(octet_length(body) - 1, 0) DIV {chunk_bytes})"
    records = with_columns(records, headers=f"map({headers})", last_chunk=last_chunk)
    return project(
        with_columns(records, chunk_no="explode(sequence(0, last_chunk))"),
        "record_id",
        "chunk_no",
        is_last="chunk_no = last_chunk",
        headers="IF(chunk_no IN (0, last_chunk), headers, NULL)",
        http_head="IF(chunk_no = 0, http_head, NULL)",
        data=f"substring(body, chunk_no * {chunk_bytes} + 1, {chunk_bytes})",
    )


def _prepare_payloads(pages: DataFrame) -> DataFrame:
    payloads = project(
        pages,
        page_id="bigint(page_id)",
        url="string(url)",
        payload="binary(coalesce(html, ''))",
    )
    # Archives record SHA-1, but it has known collisions, so deduplicate on SHA-256.
    return with_columns(
        payloads, identity="unhex(sha2(payload, 256))", sha1="sha1(payload)"
    )


def _record_id(page_expr: str) -> str:
    """Build SQL for a name-based UUID from the page and its payload hash.

    The id is deterministic, so a revisit can derive the id of the record it refers to.
    """
    md5_hex = f"md5(concat_ws(' ', {page_expr}, hex(identity)))"
    uuid = f"regexp_replace({md5_hex}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '$1-$2-3$3-8$4-$5')"
    return f"concat('<urn:uuid:', {uuid}, '>')"


def _hex_to_base32(sha1_hex: str) -> str:
    """Build SQL that converts 40 hex digits to RFC 4648 base32, 40 bits at a time."""
    groups = [
        f"lpad(conv(substr({sha1_hex}, {pos}, 10), 16, 32), 8, '0')"
        for pos in (1, 11, 21, 31)
    ]
    return f"""translate(concat({", ".join(groups)}),
        '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"""


def write_archives(
    chunks: DataFrame, folder: str, regroup: bool = False, level: int = 6
) -> DataFrame:
    """Write one archive per partition, with one gzip member per record, and return their paths.

    ``folder`` must be new or empty. A ``_SUCCESS`` marker is written last, even for empty input.
    A record's chunks must be contiguous and in order, as produced by ``pages_to_chunks`` and
    ``read_archives``. After a shuffle, set ``regroup``, which requires unique record ids.
    Null fields are omitted, and control characters in fields are percent-encoded.
    """
    spark = chunks.sparkSession
    validate_safe_to_overwrite(spark, folder)
    chunks = chunks.select(
        "record_id", "chunk_no", "is_last", "headers", "http_head", "data"
    )
    if regroup:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    write_partition = partial(_write_archive, qualify_path(spark, folder), level)
    archives = stored(
        map_batches(chunks, write_partition, "archive string, records long")
    )
    write_text(spark, f"{folder}/_SUCCESS", "")
    return archives


def _write_archive(folder: str, level: int, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, _BATCH_ROWS)
        for row in batch.slice(start, _BATCH_ROWS).to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with created(path) as stream:
        for first_chunk in chain([first_row], rows):
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for part in _serialise_record(first_chunk, rows):
                stream.write(compressor.compress(part))
            stream.write(compressor.flush())
            record_count += 1
    yield pa.record_batch({"archive": [path], "records": [record_count]})


def _serialise_record(first_chunk: dict, rows: Iterator[dict]) -> Iterator[bytes]:
    """Yield the bytes of the record starting at ``first_chunk``, reading the rest from ``rows``."""
    fields = {
        name: value for name, value in first_chunk["headers"] or () if value is not None
    }
    lines = (f"{name}: {value}" for name, value in fields.items())
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    yield "\r\n".join(["WARC/1.1", *escaped, "", ""]).encode()
    yield (http_head := first_chunk["http_head"] or b"")
    bytes_written = len(http_head)
    for chunk_no, row in enumerate(chain([first_chunk], rows)):
        if (row["record_id"], row["chunk_no"]) != (first_chunk["record_id"], chunk_no):
            break
        yield (data := row["data"] or b"")
        bytes_written += len(data)
        if row["is_last"] and bytes_written == int(fields["Content-Length"]):
            yield _RECORD_END
            return
    raise ValueError(
        f"the chunks of record {first_chunk['record_id']} are incomplete or out of order"
    )


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the .warc and .warc.gz files at ``path`` as chunks, each with its source ``archive``.

    Each file is streamed by one task. Payloads are returned as stored, without any HTTP
    decoding. A truncated or corrupt file raises an error that includes its path.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    read_partition = partial(_read_files, chunk_bytes)
    return map_batches(
        files.select("path"), read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def _read_files(chunk_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_file(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"])
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with open_input_stream(path) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            while (fields := _read_header_fields(stream)) is not None:
                for row in _read_block(stream, fields, chunk_bytes):
                    yield {"archive": path, **row}
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's header, or return None at EOF. Repeated fields are comma-joined."""
    while (version := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {version[:20]!r}")
    header = _read_header(stream, _MAX_HEADER_BYTES).decode(errors="replace")
    fields: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", header).rstrip("\r\n").split("\n"):
        name, _, value = line.partition(":")
        name = _STANDARD_FIELD_NAMES.get(name.lower(), name)
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("Content-Length", "").isdigit():
        raise ValueError("a record states no length")
    return fields


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_block(
    stream: BinaryIO, fields: Mapping[str, str], chunk_bytes: int
) -> Iterator[dict]:
    length = int(fields["Content-Length"])
    is_http = fields.get("Content-Type", "").lower().startswith("application/http")
    http_head = _read_header(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
    length -= len(http_head)
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, length - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError("it ends inside a record")
        digest.update(data)
        bytes_read += read_size
        yield {
            "record_id": fields.get("WARC-Record-ID"),
            "chunk_no": chunk_no,
            "is_last": bytes_read == length,
            "headers": fields if chunk_no == 0 or bytes_read == length else None,
            "http_head": http_head if chunk_no == 0 else None,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        if bytes_read == length:
            return


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of ``read_archives``.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. For a revisit,
    they come from the response it ``refers_to``, and are null if that is not in ``chunks``.
    ``digest_matches`` compares the computed digest with the one in the record's header.
    """
    records = project(
        chunks.where("is_last AND headers['WARC-Type'] IN ('response', 'revisit')"),
        "record_id",
        page_id="try_cast(headers['Page-ID'] AS bigint)",
        payload_bytes="bytes_so_far",
        payload_digest="digest_so_far",
        record_type="headers['WARC-Type']",
        target="headers['WARC-Refers-To']",
        url="headers['WARC-Target-URI']",
        stated_digest="headers['WARC-Payload-Digest']",
        n_chunks="chunk_no + 1",
    )
    records = stored(records)
    payload_columns = ("payload_bytes", "payload_digest")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    originals = project(
        responses, *payload_columns, target="record_id", refers_to="page_id"
    )
    referenced = originals.join(revisits.select("target").distinct(), "target")
    # Materialise both sides so Spark can split a skewed key (a very common payload) across tasks.
    resolved = revisits.join(
        stored(referenced.dropDuplicates(["target"])), "target", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        *payload_columns,
        "record_type",
        "refers_to",
        "url",
        "record_id",
        "n_chunks",
        expr("stated_digest = concat('sha1:', payload_digest)").alias("digest_matches"),
    )
