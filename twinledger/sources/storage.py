"""File system access from Python, including inside tasks. PyArrow supports shared mounts, HDFS, S3 and GCS.

File names on a mount can be arbitrary bytes, but PyArrow accepts only UTF-8. Mounts are therefore read without
PyArrow, and their file names are decoded with `Charset.mark`.
"""

from __future__ import annotations

import errno
import io
import os
import stat
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

from pyarrow import fs

from twinledger.sources.charsets import UTF8

BUFFER_BYTES = 1 << 18

_BROKEN_LINK_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ELOOP)


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_for_reading(uri: str) -> io.BufferedReader:
    """Open a file as a seekable stream of raw bytes."""
    filesystem, path = open_storage(uri)
    file = (
        io.FileIO(UTF8.unmark(path))
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    return io.BufferedReader(file, BUFFER_BYTES)


def scan_folder(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` for each file in a folder and ``(name, None)`` for each subfolder.

    Mounts are scanned lazily. Symlinks are followed unless they are broken or point back to an ancestor folder, which
    would list the same files repeatedly.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        yield from _scan_mounted_folder(UTF8.unmark(folder))
        return
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        if entry.is_file or entry.type == fs.FileType.Directory:
            yield entry.base_name, entry.size if entry.is_file else None


def _scan_mounted_folder(folder: bytes) -> Iterator[tuple[str, int | None]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            try:
                stat_result = entry.stat()
            except OSError as error:
                if error.errno in _BROKEN_LINK_ERRNOS:
                    continue
                raise
            if stat.S_ISREG(stat_result.st_mode):
                yield UTF8.mark(entry.name), stat_result.st_size
            elif stat.S_ISDIR(stat_result.st_mode) and not (
                entry.is_symlink() and _is_symlink_cycle(entry.path)
            ):
                yield UTF8.mark(entry.name), None


def _is_symlink_cycle(link: bytes) -> bool:
    path = Path(os.fsdecode(link))
    target = path.resolve()
    return any(ancestor.resolve().is_relative_to(target) for ancestor in path.parents)
