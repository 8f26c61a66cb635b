"""Sort records: generator golden values, checksums, buckets, bounds, sort and validation."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from millrace.operators import sorting as srt
from millrace.plans import sorting as plans
from millrace.sources.records import FixedRecordReader, read_records
from millrace.sources.tables import read_table

from oracle import assert_same_rows

GOLDEN_KEYS = {0: "4a696d47726179524950", 1: "95e0e48262b3edfe0447", 2: "45979353dbed5329365c", 3: "882a02c315362b60765f"}


def test_generator_golden_keys(spark):
    rows = {r.rec: r for r in srt.generate_records(spark, 4, partitions=3).collect()}
    assert {k: bytes(r.key).hex() for k, r in rows.items()} == GOLDEN_KEYS
    v = bytes(rows[1].value)
    assert len(v) == 90 and v[:2] == b"\x00\x11" and v[2:34] == b"%032X" % 1 and v[34:38] == b"\x88\x99\xaa\xbb"
    assert v[-4:] == b"\xcc\xdd\xee\xff"


def test_generator_checksum_and_partition_independence(spark):
    one = srt.generate_records(spark, 1000, partitions=1)
    many = srt.generate_records(spark, 1000, partitions=7)
    assert one.exceptAll(many).count() == 0
    (row,) = srt.key_checksum(one).collect()
    assert row.n == 1000 and int(row.checksum) == 2124476398575 and row.checksum_hex == "1eea4a93bef"


def test_key_checksum_matches_zlib(spark, sf001):
    keys = [bytes(r.key) for r in read_table(spark, sf001, "sort_records").collect()]
    (row,) = plans.key_checksum(spark, sf001).collect()
    total = sum(zlib.crc32(k) for k in keys)
    assert row.n == len(keys) and int(row.checksum) == total and row.checksum_hex == format(total, "x")


def test_prefix_buckets(spark, sf001):
    assert_same_rows(plans.prefix_range_partition(spark, sf001), sf001, plans.PREFIX_RANGE_PARTITION_SQL)
    edge = spark.createDataFrame([(b"\xff" * 10,), (b"\x00" * 10,)], "key binary")
    assert sorted((r.bucket, r.n_records) for r in srt.prefix_buckets(edge, 64).collect()) == [(0, 1), (63, 1)]


def test_range_bounds_are_balanced(spark, sf001):
    bounds = plans.sort_range_bounds(spark, sf001, n=64).orderBy("bucket").collect()
    total = read_table(spark, sf001, "sort_records").count()
    assert sum(b.n_records for b in bounds) == total
    lowers = [bytes(b.lower_key) for b in bounds[1:]]
    assert bounds[0].lower_key is None and lowers == sorted(set(lowers))
    keys = sorted(bytes(r.key) for r in read_table(spark, sf001, "sort_records").collect())
    biggest = max(Counter(keys).values())
    for b in bounds:
        assert b.n_records <= max(1.5 * total / 64, biggest) and b.n_records >= 0.5 * total / 64 or biggest > total / 64


def test_global_sort(spark, sf001):
    out = plans.global_sort(spark, sf001).orderBy("position").collect()
    src = [r for r in read_table(spark, sf001, "sort_records").collect() if len(r.value) == 90]
    assert [r.position for r in out] == list(range(len(src)))
    keys = [bytes(r.key) for r in out]
    assert keys == sorted(keys)
    assert Counter((bytes(r.key), bytes(r.value)) for r in out) == Counter((bytes(r.key), bytes(r.value)) for r in src)
    edge = spark.createDataFrame([(bytes([b]) + b"\x00" * 9, b"v" * 90) for b in (0xFF, 0x80, 0x7F, 0x00)], "key binary, value binary")
    assert [bytes(r.key)[0] for r in srt.sort_records(edge).collect()] == [0x00, 0x7F, 0x80, 0xFF]


def test_record_write_and_scan_round_trip(spark, sf001, scratch):
    records = read_table(spark, sf001, "sort_records")
    back = plans.run_fixed_record_write(spark, records, f"{scratch}/records-rt")
    valid = [r for r in records.collect() if len(r.key) == 10 and len(r.value) == 90]
    assert Counter((bytes(r.key), bytes(r.value)) for r in back.collect()) == Counter((bytes(r.key), bytes(r.value)) for r in valid)
    assert all(r.offset % 100 == 0 for r in back.collect())
    small = read_records(spark, f"{scratch}/records-rt/records", split_records=3)
    assert sorted(small.select("path", "offset").collect()) == sorted(back.select("file", "offset").collect())


def test_scan_rejects_truncated_file(spark, scratch):
    import os
    os.makedirs(f"{scratch}/bad-records", exist_ok=True)
    with open(f"{scratch}/bad-records/part-0", "wb") as f:
        f.write(b"x" * 150)
    with pytest.raises(Exception, match="part-0"):
        read_records(spark, f"{scratch}/bad-records").collect()


def _validate_brute(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append((r.pos, bytes(r.key)))
    out, prev_last = {}, None
    for f in sorted(by_file):
        recs = [k for _, k in sorted(by_file[f])]
        inv = sum(1 for a, b in zip(recs, recs[1:]) if b < a)
        ok = None if prev_last is None else recs[0] >= prev_last
        out[f] = (recs[0], recs[-1], len(recs), inv, ok, sum(zlib.crc32(k) for k in recs))
        prev_last = recs[-1]
    return out


def test_sort_validate_matches_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "sort_records").collect()
    want = _validate_brute(rows)
    got = {r.file: (bytes(r.first_key), bytes(r.last_key), r.n_records, r.inversions, r.boundary_ok, int(r.checksum))
           for r in plans.sort_validate(spark, sf001).collect()}
    assert got == want


def test_validator_catches_a_swap(spark):
    keys = [bytes([i]) * 10 for i in range(10)]
    keys[4], keys[5] = keys[5], keys[4]
    df = spark.createDataFrame([("f", i * 100, k) for i, k in enumerate(keys)], "file string, pos long, key binary")
    (row,) = srt.validate_order(df, chunk_records=3).collect()
    assert row.inversions == 1


def test_benchmark_run(spark):
    (row,) = plans.run_sort_benchmark(spark, 2000).collect()
    assert row.n_records == 2000 and row.checksums_match and row.sorted


def test_prefix_range_sort(spark, sf001, scratch):
    out = plans.run_global_sort(spark, read_table(spark, sf001, "sort_records"), f"{scratch}/prefix-sorted", method="prefix",
                                partitions=16).orderBy("position").collect()
    keys = [bytes(r.key) for r in out]
    src = [r for r in read_table(spark, sf001, "sort_records").collect() if len(r.value) == 90]
    assert keys == sorted(keys) and len(out) == len(src)


def test_large_record_files_are_read_in_small_batches(scratch):
    path = f"{scratch}/large-part.rec"
    with open(path, "wb") as file:
        file.write(b"k" * 100 * 50_000)
    reader = FixedRecordReader({"path": path})
    batches = [batch for part in reader.partitions() for batch in reader.read(part)]
    assert sum(len(b) for b in batches) == 50_000 and max(len(b) for b in batches) <= 11_000
    assert [i for b in batches for i in b["record_index"].to_pylist()] == list(range(50_000))
    assert {p for b in batches for p in b["path"].to_pylist()} == {f"file://{path}"}
