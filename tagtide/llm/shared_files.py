"""Plain files in the shared work folder, opened by tasks and by the driver alike.

Paths may name any store that pyarrow can open (a mounted folder, HDFS, S3, ...). Local ones can be
memory-mapped.
"""

from __future__ import annotations

from typing import IO
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    found = urlparse(path)
    if found.scheme in ("", "file"):
        return fs.LocalFileSystem(), found.path
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    store, place = _resolve(path)
    store.create_dir(place, recursive=True)


def open_for_writing(path: str) -> IO[bytes]:
    store, place = _resolve(path)
    return store.open_output_stream(place, compression=None)


def open_for_reading(path: str) -> IO[bytes]:
    store, place = _resolve(path)
    return store.open_input_file(place)


def mapped_array(path: str, dtype: str) -> np.ndarray:
    """The file as one flat array: memory-mapped when it is local, read whole otherwise."""
    store, place = _resolve(path)
    if isinstance(store, fs.LocalFileSystem):
        if not store.get_file_info(place).size:
            return np.zeros(0, dtype)
        return np.memmap(place, dtype=dtype, mode="r")
    with store.open_input_file(place) as f:
        return np.frombuffer(f.readall(), dtype)
