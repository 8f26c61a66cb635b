"""Small end-to-end examples and boundary cases, on files and messages built by the tests."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Row

from millrace.operators import timeseries as tsr
from millrace.plans import files as jobs
from millrace.sources.schemas import SENSOR_SAMPLE, TOPIC_MESSAGES


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_compaction_example(spark, scratch):
    root = f"{scratch}/small-files"
    _write(f"{root}/file_1.csv", b"1\n2")
    _write(f"{root}/file_2.csv", b"3\n4")
    out = jobs.compact_small_files(spark, root, f"{scratch}/small-files-out")
    assert sorted(r.value for r in out.collect()) == ["1", "2", "3", "4"]
    assert os.path.exists(f"{root}/file_1.csv") and os.path.exists(f"{root}/file_2.csv")


def test_nested_files_are_published(spark, scratch):
    root = f"{scratch}/nested"
    _write(f"{root}/dir/file1.txt", b"SOMESTRING1")
    _write(f"{root}/dir/intdir/file2.txt", b"SOMESTRING2")
    sent = jobs.publish_lines(spark, root, "lines", f"{scratch}/nested-topic").collect()
    assert sorted(r.value.split(";Line-")[1] for r in sent) == ["SOMESTRING1", "SOMESTRING2"]
    assert {r.line: r.key for r in sent}["SOMESTRING1"] == "-71792948"


def _topic(spark, values, topic="docs"):
    rows = [Row(key=v, value=v, topic=topic, partition=0, offset=i, timestamp=None, timestampType=0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_copy_keeps_every_file(spark, scratch):
    root = f"{scratch}/tree"
    # File names and bytes are made up for the test; c.gz is a truncated gzip header, copied as stored.
    contents = {"empty.txt": b"", "_name.txt": b"underscore", "root.txt": b"top", "a/b/.hidden": b"dot", "a/b/c.gz": b"\x1f\x8b raw"}
    for rel, data in contents.items():
        _write(f"{root}/{rel}", data)
    out = {r.src[len(root) + 1:]: r for r in jobs.copy_tree(spark, root, f"{scratch}/tree-copy").collect()}
    assert out.keys() == contents.keys()
    for rel, data in contents.items():
        assert open(f"{scratch}/tree-copy/{rel}", "rb").read() == data
        assert out[rel].md5 == hashlib.md5(data).hexdigest() and out[rel].length == len(data)


def test_legacy_edge_sample_counts_nowhere(spark):
    """A sample exactly on a legacy window edge belongs to no window; the default puts it in the later one."""
    stamps = [i * 50_000_000 for i in range(201)]  # one session of 10 s: two windows
    rows = [Row(user_id=1, activity="Walking", timestamp=t, acc_x=1.0, acc_y=1.0, acc_z=1.0) for t in stamps]
    sessioned = tsr.sessionize(tsr.series_rows(spark.createDataFrame(rows, SENSOR_SAMPLE)))
    legacy = {r.window_idx: r.n_samples for r in tsr.legacy_session_windows(tsr.legacy_windowed_samples(sessioned)).collect()}
    # Window 0 is the open range (5 s, 10 s): samples at 5 s and 10 s are on its edges.
    assert legacy == {0: 99}
    default = {r.window_idx: r.n_samples for r in tsr.session_windows(tsr.windowed_samples(sessioned)).collect()}
    assert default == {0: 100, 1: 100}


def test_compaction_with_other_separators(spark, scratch):
    root = f"{scratch}/semicolons"
    _write(f"{root}/a.txt", b"1;2;")
    _write(f"{root}/b.txt", b"3")
    out = jobs.compact_small_files(spark, root, f"{scratch}/semicolons-out", input_line_sep=";", line_sep="|")
    assert sorted(r.value for r in out.collect()) == ["1", "2", "3"]
    written = b"".join(open(os.path.join(dp, f), "rb").read() for dp, _, fs in os.walk(f"{scratch}/semicolons-out")
                       for f in fs if f.startswith("part-") and not f.endswith(".crc"))
    assert sorted(written.split(b"|")[:-1]) == [b"1", b"2", b"3"] and written.endswith(b"|")
