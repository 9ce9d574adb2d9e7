"""Files that tasks write and read by themselves, in any store that Arrow knows by its URI."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """URI and output stream of a new file.

    Each attempt of a task writes files of its own. Only those named in the rows that
    Spark keeps from it belong to the result.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str) -> BinaryIO:
    store, path = _located(uri)
    return store.open_input_file(path)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:///", "/") if uri.startswith("file:") else uri)
