"""Binary files on shared storage, opened from inside tasks."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_uri(address: str) -> tuple[FileSystem, str]:
    """An address as Hadoop writes it, with a scheme and without escapes, as Arrow needs it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@"))


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(address)
    return filesystem.open_input_file(path)


def create_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(address)
    return filesystem.open_output_stream(path, compression=None)
