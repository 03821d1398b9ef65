"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def iter_matching_paths(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Lazily yield the paths in ``directory`` matching a glob ``pattern``, in reverse name order."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{glob_escaped(directory)}/{pattern}"
    )
    for status in reversed(file_system.globStatus(hadoop_path) or ()):
        yield status.getPath().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the subdirectories of ``parent`` that contain a completed Spark write."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in iter_matching_paths(spark, parent, "*/_SUCCESS")
    ]


def compute_fingerprint(spark: SparkSession, pattern: str) -> str:
    """Compute a digest that changes when files under ``pattern`` are added, resized or replaced."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    digest = hashlib.sha256()
    for status in file_system.globStatus(hadoop_path) or ():
        path = status.getPath()
        summary = file_system.getContentSummary(path)
        metadata = (
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        digest.update(f"{path.toString()} {metadata}".encode())
    return digest.hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def _open_decompressed(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(file_system.getConf()).getCodec(
        hadoop_path
    )
    stream = file_system.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        yield stream
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty line of a possibly compressed UTF-8 file, or ``None``."""
    hadoop = spark._jvm.org.apache.hadoop
    with _open_decompressed(spark, path) as stream:
        reader = hadoop.util.LineReader(stream)
        line = hadoop.io.Text()
        while reader.readLine(line):
            if text := line.toString().removeprefix("\ufeff"):
                return text
        return None


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return the first line ending in a possibly compressed file, defaulting to a line feed."""
    with _open_decompressed(spark, path) as stream:
        while chunk := bytes(stream.readNBytes(4096)):
            if match := re.search(rb"\r\n?|\n", chunk):
                ending = (chunk + bytes(stream.readNBytes(1)))[match.start() :]
                return "\r\n" if ending.startswith(b"\r\n") else match[0].decode()
        return "\n"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def validate_no_input_overwrite(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise if an output path equals or contains the input, which an overwrite would delete."""
    for output_path in output_paths:
        if is_within(spark, input_path, output_path):
            raise ValueError(
                f"writing to {output_path} would replace the input {input_path}"
            )


def validate_safe_to_overwrite(spark: SparkSession, path: str, *markers: str) -> None:
    """Raise unless ``path`` is missing, empty or contains a marker of previous output.

    Spark's overwrite mode deletes everything at the target, so mistyped paths must be caught first.
    """
    has_content = is_file(spark, path) or any(iter_matching_paths(spark, path, "*"))
    if has_content and not any(
        match
        for marker in markers
        for match in iter_matching_paths(spark, path, marker)
    ):
        raise FileExistsError(
            f"{path} exists and is not earlier output, so it is left alone"
        )


def validate_table_location(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or an existing table. Long jobs call this to fail fast."""
    validate_safe_to_overwrite(spark, path, "_SUCCESS", "_temporary", "part-*")


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
