"""Byte ranges of files, folder names that look encoded, and files written by tasks."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyarrow.fs import LocalFileSystem
from millrace.plans import files as jobs


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def _lines(data: bytes) -> list[bytes]:
    parts = re.split(rb"\r\n|\r|\n", data)
    return parts[:-1] if parts[-1] == b"" else parts


def test_archived_feeds_are_told_apart_by_plus_space_and_percent(spark, scratch):
    want = {"a+b": 1, "a b": 2, "a%20b": 3, "": 4, "deep/a+b": 5}
    for feed, n in want.items():
        _write(f"{scratch}/feeds/{feed}/file+1 2.txt", b"".join(b"%d\n" % i for i in range(n)))
    found = jobs.feed_archive(spark, f"{scratch}/feeds", f"{scratch}/feed-store", "box", "top", f"{scratch}/feed-work", block_bytes=1 << 20)
    assert {r.feed: r.n_lines for r in found.collect()} == want


@pytest.mark.parametrize("target, low, high", [(1 << 20, 1, 1), (10_000, 8, 13)])
def test_compaction_packs_files_by_size(spark, scratch, target, low, high):
    rows = [[f"{i} {k}" * 9 for k in range(i * 3)] for i in range(40)]
    for i, lines in enumerate(rows):
        _write(f"{scratch}/small-{target}/d{i % 3}/{i}.txt", "".join(line + "\n" for line in lines).encode())
    out = f"{scratch}/compacted-{target}"
    found = jobs.compact_small_files(spark, f"{scratch}/small-{target}", out, target_bytes=target, block_bytes=1 << 20)
    assert Counter(r.value for r in found.collect()) == Counter(line for lines in rows for line in lines)
    assert low <= sum(name.startswith("part-") for name in os.listdir(out)) <= high
