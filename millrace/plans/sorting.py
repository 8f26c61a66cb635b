"""Sort benchmark jobs: generate, write, scan, sort, validate and checksum 100-byte records."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import sorting as srt
from millrace.session import fresh_dir
from millrace.sources import files
from millrace.sources.records import read_records, write_records
from millrace.sources.tables import read_table


def _records(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "sort_records")


def run_sort_records_generate(spark: SparkSession, n: int, output: str | None = None) -> DataFrame:
    """Generate records 0..n-1, write them as unframed record files and return them with ``rec``."""
    out = (output or fresh_dir(spark, "sort_records_generate")).rstrip("/")
    records = srt.generate_records(spark, n)
    write_records(records, out)
    scanned = read_records(spark, out)
    return scanned.select(F.col("record_index").alias("rec"), "key", "value")


def sort_records_generate(spark: SparkSession, warehouse: str) -> DataFrame:
    """As many generated records as the sort_records table has rows."""
    return run_sort_records_generate(spark, _records(spark, warehouse).count())


def run_fixed_record_write(spark: SparkSession, records: DataFrame, output: str | None = None) -> DataFrame:
    """Write valid records (10-byte key, 90-byte value) as record files; report rejects; read back."""
    out = (output or fresh_dir(spark, "fixed_record_write")).rstrip("/")
    ok = srt.valid_records(records)
    records.where(~ok).write.parquet(files.as_uri(f"{out}/rejected"))
    write_records(records.where(ok), f"{out}/records")
    return read_records(spark, f"{out}/records").select(F.col("path").alias("file"), "offset", "key", "value")


def fixed_record_write(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_fixed_record_write(spark, _records(spark, warehouse))


def fixed_record_scan(spark: SparkSession, path: str, split_records: int = 1 << 20) -> DataFrame:
    """Records of the files below ``path``: path, offset, key and value."""
    return read_records(spark, path, split_records).select("path", "offset", "key", "value")


def run_global_sort(spark: SparkSession, records: DataFrame, output: str | None = None, method: str = "sampled",
                    partitions: int = 64) -> DataFrame:
    """Sort valid records by key into part files and return them with their global position.

    ``method="sampled"`` (default) lets Spark's range partitioner sample the keys; ``"prefix"``
    uses ``partitions`` fixed ranges of the key prefix, as the classic benchmark partitioner does.
    """
    out = (output or fresh_dir(spark, "global_sort")).rstrip("/")
    valid = records.where(srt.valid_records(records)).select("key", "value")
    ordered = srt.sort_by_prefix_ranges(valid, partitions) if method == "prefix" else srt.sort_records(valid)
    write_records(ordered, out)
    return read_records(spark, out).select(F.col("record_index").alias("position"), "key", "value")


def global_sort(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_global_sort(spark, _records(spark, warehouse))


def sort_validate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Order check of the stored records, per file: first and last key, inversions, boundary, checksum."""
    return srt.validate_order(_records(spark, warehouse), "file", "pos")


def key_checksum(spark: SparkSession, warehouse: str) -> DataFrame:
    return srt.key_checksum(_records(spark, warehouse))


def prefix_range_partition(spark: SparkSession, warehouse: str, n: int = 64) -> DataFrame:
    return srt.prefix_buckets(_records(spark, warehouse), n)


def sort_range_bounds(spark: SparkSession, warehouse: str, n: int = 64) -> DataFrame:
    return srt.range_bounds(_records(spark, warehouse), n)


BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("n_records", T.LongType()),
        T.StructField("checksum_in", T.StringType()),
        T.StructField("checksum_out", T.StringType()),
        T.StructField("checksums_match", T.BooleanType()),
        T.StructField("sorted", T.BooleanType()),
        T.StructField("gen_ms", T.LongType()),
        T.StructField("sort_ms", T.LongType()),
        T.StructField("validate_ms", T.LongType()),
    ]
)


def run_sort_benchmark(spark: SparkSession, n: int, output: str | None = None) -> DataFrame:
    """Generate n records, sort them, validate the result and compare checksums, timing each stage."""
    out = (output or fresh_dir(spark, "sort_benchmark")).rstrip("/")
    t0 = time.perf_counter()
    write_records(srt.generate_records(spark, n), f"{out}/input")
    t1 = time.perf_counter()
    write_records(srt.sort_records(read_records(spark, f"{out}/input").select("key", "value")), f"{out}/sorted")
    t2 = time.perf_counter()
    sorted_records = read_records(spark, f"{out}/sorted")
    report = srt.validate_order(sorted_records, "path", "offset")
    report.write.parquet(files.as_uri(f"{out}/validation"))
    validation = spark.read.parquet(files.as_uri(f"{out}/validation"))
    ok = validation.agg(srt.is_sorted(validation).alias("ok")).first().ok
    t3 = time.perf_counter()
    before = srt.key_checksum(read_records(spark, f"{out}/input")).first()
    after = srt.key_checksum(sorted_records).first()
    row = (
        after.n,
        before.checksum_hex,
        after.checksum_hex,
        before.checksum_hex == after.checksum_hex and before.n == after.n,
        bool(ok) if ok is not None else True,
        int((t1 - t0) * 1000),
        int((t2 - t1) * 1000),
        int((t3 - t2) * 1000),
    )
    return spark.createDataFrame([row], BENCHMARK_SCHEMA)


def sort_benchmark_run(spark: SparkSession, warehouse: str) -> DataFrame:
    return run_sort_benchmark(spark, _records(spark, warehouse).count())


# DuckDB statements stating what the jobs above return.
PREFIX_RANGE_PARTITION_SQL = """
SELECT CAST(least(63, CAST(('0x' || substr(hex(key), 1, 14))::UBIGINT // (((CAST(1 AS UBIGINT) << 56) - 1) // 64) AS BIGINT)) AS INTEGER) AS bucket,
       count(*) AS n_records
FROM sort_records GROUP BY 1
"""
