"""File I/O for Python tasks, which cannot use the JVM's file systems."""

from __future__ import annotations

import contextlib
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem

CHUNK_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


class StorageError(Exception):
    """A storage read failed. This does not imply that the file is corrupt, so the task must be retried."""


class _StoredFile(io.RawIOBase):
    """Seekable reader that distinguishes storage failures from a decoder's ``OSError`` for corrupt content."""

    def __init__(self, path: str):
        self._path = path
        self._position = 0
        self._file = None
        with self._access():
            file_system, fs_path = _resolve_filesystem(path)
            self._file = file_system.open_input_file(fs_path)
            self._size = self._file.size()

    @contextlib.contextmanager
    def _access(self) -> Iterator[None]:
        try:
            yield
        except (OSError, ValueError) as error:
            raise StorageError(f"Cannot read {self._path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        with self._access():
            data = self._file.read_at(len(buffer), min(self._position, self._size))
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def open_file(path: str) -> io.BufferedReader:
    """Open a file for random access. Storage failures raise ``StorageError``."""
    return io.BufferedReader(_StoredFile(path), CHUNK_BYTES)


def list_files(folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path and size, skipping names that start with ``.`` or ``_``."""
    file_system, fs_path = _resolve_filesystem(folder)
    for info in file_system.get_file_info(
        FileSelector(fs_path, allow_not_found=True, recursive=True)
    ):
        relative_path = posixpath.relpath(info.path, fs_path)
        if info.is_file and not re.search(r"(^|/)[._]", relative_path):
            yield relative_path, info.size


def store_file(path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write a file and return its size and SHA-256 digest.

    The write is atomic, so failed or duplicate task attempts are safe.
    """
    file_system, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    file_system.create_dir(folder)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.partial")
    digest, size = hashlib.sha256(), 0
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
    except Exception:
        with contextlib.suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, fs_path)
    return size, digest.hexdigest()
