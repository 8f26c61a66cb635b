"""Filesystem access for tasks and planning: listing, reading and writing bytes through pyarrow.

Paths may be local paths, ``file:`` URIs or any URI pyarrow can open (``hdfs://``, ``s3://``,
``gs://``). Spark reads and writes data files itself; this module is for the byte-level work
that Spark's sources do not cover (record files, chunked copies, batch folders).
"""

from __future__ import annotations

import os
import posixpath

import pyarrow.fs as pafs


def resolve(path: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and in-filesystem path for ``path``."""
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def as_uri(path: str) -> str:
    """A URI Spark accepts for ``path``."""
    if path.startswith("file:") or "://" in path:
        return path
    return "file://" + os.path.abspath(path)


def exists(path: str) -> bool:
    fs, p = resolve(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_dir(path: str) -> list[pafs.FileInfo]:
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.NotFound:
        return []
    return fs.get_file_info(pafs.FileSelector(p, recursive=False))


def list_files(path: str, recursive: bool = True) -> list[pafs.FileInfo]:
    """All regular files below ``path`` (hidden names included)."""
    fs, p = resolve(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.File:
        return [info]
    if info.type == pafs.FileType.NotFound:
        return []
    return [i for i in fs.get_file_info(pafs.FileSelector(p, recursive=recursive)) if i.type == pafs.FileType.File]


def make_dirs(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def write_bytes(path: str, data: bytes) -> None:
    fs, p = resolve(path)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    with fs.open_output_stream(p, compression=None) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    fs, p = resolve(path)
    with fs.open_input_stream(p, compression=None) as inp:
        return inp.read()
