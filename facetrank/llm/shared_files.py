"""Task-side file I/O in a shared folder accessible to all executors."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from facetrank.runtime import files

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI in a form that Arrow file systems accept."""
    file_system, path = files.locate(spark, folder)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress `data` as a gzip member. Concatenated members form a gzip file and remain individually readable."""
    return zlib.compress(data, level, _GZIP_WBITS)


class SharedFolder:
    """Reader and writer for a shared folder. Use as a context manager to close the most recently read file."""

    def __init__(self, uri: str) -> None:
        self._file_system, self._path = FileSystem.from_uri(uri)
        self._open: dict[str, NativeFile] = {}

    def __enter__(self) -> SharedFolder:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def publish(self, members: Iterable[bytes], suffix: str) -> str:
        """Write a content-addressed file and return its name.

        The file is moved into place only once complete, so failed or duplicate task attempts are safe.
        """
        self._file_system.create_dir(self._path)
        temp_path = f"{self._path}/.draft-{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        with self._file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for member in members:
                file.write(member)
                digest.update(member)
        name = digest.hexdigest()[:32] + suffix
        self._file_system.move(temp_path, f"{self._path}/{name}")
        return name

    def read_member(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress one gzip member, fetching only its byte range."""
        if name not in self._open:
            self._close()
            self._open[name] = self._file_system.open_input_file(f"{self._path}/{name}")
        return zlib.decompress(self._open[name].read_at(length, offset), _GZIP_WBITS)

    def _close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()
