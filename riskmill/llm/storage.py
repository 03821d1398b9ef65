"""Direct file I/O from tasks, on a mounted filesystem, HDFS or an object store."""

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

_REMOTE_URI_PATTERN = re.compile(r"(?!file:)(\w+)://([^/]*)(/.*)")
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_local(uri: str) -> bool:
    """Return whether ``uri`` is on the local filesystem and can therefore be memory-mapped."""
    return not _REMOTE_URI_PATTERN.fullmatch(uri)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if is_local(uri):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    scheme, authority, path = _REMOTE_URI_PATTERN.fullmatch(uri).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open ``uri`` for reading as a raw byte stream."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_stream(path, compression=None)


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``uri`` on success.

    A failed task leaves at most a hidden temporary file, and its retry rewrites the whole file.
    """
    filesystem, path = _locate(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def load_array(uri: str, dtype: type | str = np.uint8) -> np.ndarray:
    """Load a file as a read-only array, memory-mapped if local and downloaded otherwise."""
    with (
        pa.memory_map(_locate(uri)[1]) if is_local(uri) else open_input_stream(uri)
    ) as source:
        return np.frombuffer(
            source.read_buffer() if is_local(uri) else source.read(), dtype
        )


def ensure_local_copy(uri: str) -> str:
    """Return a local path to the contents of ``uri``, which must be immutable.

    A remote file is downloaded once per executor into the application's ``SparkFiles`` directory.
    The copy is only a cache: a replacement executor downloads its own.
    """
    if is_local(uri):
        return uri
    cache_path = os.path.abspath(
        SparkFiles.get(hashlib.sha256(uri.encode()).hexdigest())
    )
    if not os.path.exists(cache_path):
        with open_input_stream(uri) as source, created(cache_path) as sink:
            sink.upload(source)
    return cache_path
