"""Writing and reading whole files from tasks, in any storage that pyarrow knows."""

from __future__ import annotations

import posixpath
from typing import BinaryIO

from pyarrow import fs


def write_file(path: str, data: bytes) -> None:
    """Write ``data`` to ``path``, making its folder if need be."""
    storage, place = fs.FileSystem.from_uri(path)
    storage.create_dir(posixpath.dirname(place), recursive=True)
    with storage.open_output_stream(place, compression=None) as file:
        file.write(data)


def open_file(path: str) -> BinaryIO:
    """The bytes in ``path``, as they are."""
    storage, place = fs.FileSystem.from_uri(path)
    return storage.open_input_stream(place, compression=None)


def open_at_any_place(path: str) -> BinaryIO:
    """As ``open_file``, but the caller may seek, so only parts need be read."""
    storage, place = fs.FileSystem.from_uri(path)
    return storage.open_input_file(place)
