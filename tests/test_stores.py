"""Stores over many batches, record files with left-overs, and values at the edge of their text forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from millrace.functions.text import render_double
from millrace.operators.sorting import sort_records
from millrace.plans.tables import export_keyed_table, export_report
from millrace.sources.batch_store import BatchFolder, DocumentIndex, KeyedTable, stream_keys
from millrace.sources.records import read_records, write_records


def _docs(spark, *ids):
    return spark.createDataFrame([(i, f'{{"word": "{i}"}}') for i in ids], "_id string, _source string")


def test_index_keeps_three_batches(spark, scratch):
    index = DocumentIndex(f"{scratch}/index3")
    for ids in (["a", "b"], ["c"], ["b", "d"]):
        index.index(_docs(spark, *ids))
    assert sorted(r.word for r in index.read(spark, _docs(spark).select(F.lit("").alias("word")).schema).collect()) == list("abcd")


def test_plain_upserts_both_remain_and_the_later_wins(spark, scratch):
    table = KeyedTable(f"{scratch}/upserts", key=["k"])
    rows = lambda *r: spark.createDataFrame(r, "k int, v string")
    table.upsert(rows((1, "old"), (2, "kept")))
    table.upsert(rows((1, "new")))
    assert sorted(map(tuple, table.read(spark, rows((0, "")).schema).collect())) == [(1, "new"), (2, "kept")]


def _messages(spark, scratch, name, values):
    """A topic read as one file, and so one micro-batch, per value."""
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    path = f"{scratch}/{name}"
    for i, (value, seconds) in enumerate(values):
        row = [(None, value.encode(), "words", 0, i)]
        one = spark.createDataFrame(row, schema.rsplit(",", 1)[0]).withColumn("timestamp", F.timestamp_seconds(F.lit(seconds)))
        one.coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_writers_that_begin_at_once_keep_their_batches(scratch):
    folder = BatchFolder(f"{scratch}/at-once")
    commit = lambda path: (os.makedirs(path), open(f"{path}/_SUCCESS", "w").close())

    def slow(path):  # another writer begins and ends while this one writes
        folder.write(stream_keys(f"{scratch}/at-once-b")(0), commit)
        commit(path)

    folder.write(stream_keys(f"{scratch}/at-once-a")(0), slow)
    folder.write(stream_keys(f"{scratch}/at-once-a")(0), lambda path: pytest.fail("written twice"))
    assert len(folder.committed_paths()) == 2


def test_record_files_ignore_attempts_and_refuse_a_second_write(spark, scratch):
    root = f"file://{scratch}/safe-records"
    records = spark.range(3).select(
        F.lpad(F.col("id").cast("string"), 10, "0").cast("binary").alias("key"), F.repeat(F.lit("v"), 90).cast("binary").alias("value")
    )
    write_records(records.coalesce(1), root)
    os.makedirs(f"{scratch}/safe-records/_temporary", exist_ok=True)
    with open(f"{scratch}/safe-records/_temporary/left.rec", "wb") as left:
        left.write(b"x" * 200)
    rows = read_records(spark, root).collect()
    assert len(rows) == 3 and {os.path.dirname(r.path) for r in rows} == {root}
    with pytest.raises(FileExistsError):
        write_records(records, root)


def test_records_of_one_key_are_ordered_by_value(spark):
    rows = spark.createDataFrame([(b"k", bytes([v])) for v in (3, 1, 2)], "key binary, value binary")
    assert [r.value[0] for r in sort_records(rows).collect()] == [1, 2, 3]


def test_doubles_keep_every_digit_in_plain_notation(spark):
    values = [-3.014435335948845e-05, 1e-20, 1e20, 1.5e7, -1.2345678912345e10, 0.001, 10.0, 0.0, 4.9e-324, 1.7976931348623157e308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", render_double(F.col("v")).alias("t")).collect()
    assert all("E" not in r.t and "." in r.t and float(r.t) == r.v for r in rows)
    assert [r.t for r in rows][:4] == ["-0.00003014435335948845", "0.00000000000000000001", "100000000000000000000.0", "15000000.0"]


def test_export_job_and_report(spark, sf001):
    summary = export_keyed_table(spark, sf001).first()
    assert summary.branch == "partitioned" and summary.partitions > 0
    assert export_report(spark, sf001).first().partitions == summary.partitions


def test_compaction_leaves_the_table_as_it_was(spark, scratch):
    table = KeyedTable(f"{scratch}/compacted", key=["k"], version=["v"])
    rows = lambda *r: spark.createDataFrame(r, "k int, v int, data string")
    schema = rows((0, 0, "")).schema
    read = lambda: sorted(map(tuple, table.read(spark, schema).collect()))
    table.upsert(rows((1, 1, "old"), (2, 5, None)), batch_id=0)
    table.upsert(rows((1, 2, "new"), (3, 1, "same")))
    with pytest.raises(RuntimeError):
        table.folder.compact(table.folder.batches(), lambda path: (_ for _ in ()).throw(RuntimeError("disk full")))
    before = read()
    folder = table.compact(spark, schema)
    assert read() == before == sorted(map(tuple, spark.read.parquet(folder).select("k", "v", "data").collect()))
    table.upsert(rows((1, 1, "late"), (2, 6, "won"), (3, 1, "tie")))
    table.upsert(rows((9, 9, "replayed")), batch_id=0)
    after = [(1, 2, "new"), (2, 6, "won"), (3, 1, "tie")]
    assert read() == after
    table.compact(spark, schema)
    assert read() == after and table.folder.committed_paths() == []
