"""Files in the shared folder that Python tasks write and read themselves.

Spark's own readers and writers cover tables. Archives and memory-mapped models are plain files, so
tasks open them through Arrow's file systems, which take the same ``file:``, ``hdfs:`` and ``s3:``
addresses as Spark.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
from pyarrow import fs


def locate(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if ":" in address else (fs.LocalFileSystem(), address)


def write_file(address: str, parts: Iterable[bytes | np.ndarray]) -> int:
    """Write a file under a name of its own, then move it into place; returns its size.

    Two attempts at one task may write the same file. Readers see one whole version.
    """
    store, path = locate(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    own = f"{path}.{uuid.uuid4().hex}"
    size = 0
    with store.open_output_stream(own) as out:
        for part in parts:
            out.write(part)
            size += memoryview(part).nbytes
    store.move(own, path)
    return size


def map_file(address: str) -> np.ndarray:
    """The bytes of a file, memory-mapped; a file that is not on a mounted disk is copied to one first."""
    store, path = locate(address)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=np.uint8, mode="r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, dtype=np.uint8, mode="r")
