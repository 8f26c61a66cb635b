"""Sort benchmark operators: record generation, key checksums, range buckets, sort and validation.

Keys are ``BINARY``, which Spark orders as unsigned bytes left to right, so ``orderBy("key")`` and
``repartitionByRange`` give the required order directly.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import ship_package, tasks_for

# The generator's 128-bit linear congruential recurrence X(i+1) = (a * X(i) + c) mod 2^128.
LCG_MULTIPLIER = 0x2360ED051FC65DA44385DF649FCCF645
LCG_INCREMENT = 0x4A696D47726179524950202020202001
_MASK128 = (1 << 128) - 1
_MASK64 = (1 << 64) - 1

KEY_BYTES = 10
VALUE_BYTES = 90
RECORD_BYTES = KEY_BYTES + VALUE_BYTES


def lcg_state(k: int) -> int:
    """X(k), reached in O(log k) steps by squaring the affine map x -> a*x + c."""
    mult, inc = 1, 0
    a, c = LCG_MULTIPLIER, LCG_INCREMENT
    while k:
        if k & 1:
            mult, inc = (a * mult) & _MASK128, (a * inc + c) & _MASK128
        a, c = (a * a) & _MASK128, (a * c + c) & _MASK128
        k >>= 1
    return inc


def _step(hi: np.ndarray, lo: np.ndarray, mult: int, inc: int) -> tuple[np.ndarray, np.ndarray]:
    """mult * x + inc mod 2^128 for numbers x given as 64-bit halves."""
    half, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    m_hi, m_lo, i_hi, i_lo = (np.uint64(v) for v in (mult >> 64, mult & _MASK64, inc >> 64, inc & _MASK64))
    m1, m0, x1, x0 = m_lo >> half, m_lo & low, lo >> half, lo & low
    middle = x1 * m0 + (x0 * m0 >> half)
    above = x1 * m1 + (middle >> half) + ((middle & low) + x0 * m1 >> half)  # the upper half of lo * m_lo
    new_lo = lo * m_lo + i_lo
    return above + hi * m_lo + lo * m_hi + i_hi + (new_lo < i_lo), new_lo


def lcg_states(first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit halves of X(first) .. X(first + n - 1). Each step doubles how many are known."""
    x = lcg_state(first)
    hi, lo = np.array([x >> 64], np.uint64), np.array([x & _MASK64], np.uint64)
    mult, inc = LCG_MULTIPLIER, LCG_INCREMENT
    while len(hi) < n:
        more_hi, more_lo = _step(hi, lo, mult, inc)
        hi, lo = np.concatenate([hi, more_hi])[:n], np.concatenate([lo, more_lo])[:n]
        mult, inc = mult * mult & _MASK128, (mult * inc + inc) & _MASK128
    return hi, lo


def _states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each Arrow batch of consecutive record numbers: the two 64-bit halves of X(rec + 1)."""
    for batch in batches:
        recs = batch["rec"]
        halves = lcg_states(recs[0].as_py() + 1, len(recs)) if len(recs) else (np.zeros(0, np.uint64),) * 2
        yield pa.RecordBatch.from_arrays([recs, *(pa.array(h.view(np.int64)) for h in halves)], names=["rec", "x_hi", "x_lo"])


def _hex16(c: Column) -> Column:
    return F.lpad(F.hex(c), 16, "0")


def generate_records(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Records 0..n-1 as ``rec, key, value``; the same for any number of partitions.

    Only the 128-bit state is computed in Python, on arrays (one jump per Arrow batch, then doubling);
    key and value are assembled by Spark expressions from its two 64-bit halves.
    """
    ship_package(spark)
    ids = spark.range(0, n, numPartitions=partitions or tasks_for(spark, n))
    states = ids.select(F.col("id").alias("rec")).mapInArrow(_states, "rec long, x_hi long, x_lo long")
    hi, lo = _hex16(F.col("x_hi")), _hex16(F.col("x_lo"))
    key = F.unhex(F.concat(hi, F.substring(lo, 1, 4)))
    tail = F.regexp_replace(F.substring(lo, 5, 12), "(.)", "$1$1$1$1")
    value = F.concat(
        F.unhex(F.lit("0011")),
        F.encode(F.lpad(F.hex(F.col("rec")), 32, "0"), "US-ASCII"),
        F.unhex(F.lit("8899AABB")),
        F.encode(tail, "US-ASCII"),
        F.unhex(F.lit("CCDDEEFF")),
    )
    return states.select("rec", key.alias("key"), value.alias("value"))


def valid_records(records: DataFrame) -> Column:
    return (F.length("key") == KEY_BYTES) & (F.length("value") == VALUE_BYTES)


def decimal_hex(c: Column) -> Column:
    """Lower-case hex of a non-negative DECIMAL(38,0) below 2^95, without leading zeros."""
    low = F.pmod(c, F.lit(4294967296).cast("decimal(38,0)"))
    high = ((c - low) / F.lit(4294967296)).cast("long")
    text = F.lower(F.concat(F.hex(high), F.lpad(F.hex(low.cast("long")), 8, "0")))
    return F.regexp_replace(text, "^0+(?=.)", "")


def key_checksum(records: DataFrame) -> DataFrame:
    """Record count and the exact sum of CRC-32 over the keys, also as lower-case hex."""
    total = records.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.crc32("key").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("checksum"),
    )
    return total.select("n", F.col("checksum").cast("decimal(38,0)").alias("checksum"), decimal_hex(F.col("checksum")).alias("checksum_hex"))


def prefix_buckets(records: DataFrame, n: int) -> DataFrame:
    """Bucket = min(N - 1, prefix div ((2^56 - 1) div N)), counted per non-empty bucket."""
    return records.select(prefix_bucket(n).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n_records"))


def prefix_bucket(n: int) -> Column:
    """The fixed key range of a record: min(N - 1, first 7 key bytes div ((2^56 - 1) div N))."""
    width = ((1 << 56) - 1) // n
    return F.least(F.lit(n - 1).cast("long"), F.expr(f"cast(conv(hex(substring(key, 1, 7)), 16, 10) as bigint) div {width}")).cast("int")


def sort_by_prefix_ranges(records: DataFrame, n: int) -> DataFrame:
    """Global sort with fixed prefix ranges: bucket b goes straight to partition b, then each
    partition is sorted. Needs no sampling pass; balanced only when key prefixes are uniform (the
    sampled ``sort_records`` is the default for skewed keys)."""
    return records.repartitionById(n, prefix_bucket(n)).sortWithinPartitions("key")


def range_bounds(records: DataFrame, n: int) -> DataFrame:
    """Balanced key ranges: Spark's sampling range partitioner picks the boundaries.

    Equal keys always fall in one range. Each non-empty range reports its smallest key as the
    inclusive lower bound (NULL for the first) and its record count.
    """
    ranged = records.select("key").repartitionByRange(n, "key")
    per_range = ranged.groupBy(F.spark_partition_id().alias("_p")).agg(
        F.min("key").alias("lower_key"), F.count("*").alias("n_records")
    )
    order = Window.orderBy("_p")
    numbered = per_range.withColumn("bucket", (F.row_number().over(order) - 1).cast("int"))
    return numbered.select(
        "bucket", F.when(F.col("bucket") == 0, F.lit(None).cast("binary")).otherwise(F.col("lower_key")).alias("lower_key"), "n_records"
    )


def sort_records(records: DataFrame) -> DataFrame:
    """All records in ascending unsigned key order (a range-partitioned global sort).

    Records of one key follow their values, so a frequent key is spread over several tasks.
    """
    return records.orderBy("key", "value")


def validate_order(records: DataFrame, file_col: str = "file", pos_col: str = "pos", chunk_records: int = 1 << 20) -> DataFrame:
    """Per non-empty file in storage order (files by name, records by position): first and last key,
    count, inversions between adjacent records, whether the first key is not below the previous
    file's last key, and the CRC-32 checksum of its keys.

    Adjacent pairs are found within fixed chunks of a file (so a large file is spread over many
    tasks) and across chunk edges from a small per-chunk table.
    """
    span = chunk_records * RECORD_BYTES
    rows = records.select(F.col(file_col).alias("file"), F.col(pos_col).alias("pos"), "key").withColumn(
        "_chunk", F.expr(f"(pos - pmod(pos, {span})) div {span}")
    )
    in_chunk = Window.partitionBy("file", "_chunk").orderBy("pos")
    stepped = rows.withColumn("_prev", F.lag("key").over(in_chunk))
    chunks = stepped.groupBy("file", "_chunk").agg(
        F.min_by("key", "pos").alias("_first"),
        F.max_by("key", "pos").alias("_last"),
        F.count("*").alias("_n"),
        F.count(F.when(F.col("key") < F.col("_prev"), 1)).alias("_inv"),
        F.sum(F.crc32("key").cast("decimal(38,0)")).alias("_crc"),
    )
    by_chunk = Window.partitionBy("file").orderBy("_chunk")
    edges = chunks.withColumn("_edge_inv", F.when(F.col("_first") < F.lag("_last").over(by_chunk), 1).otherwise(0))
    per_file = edges.groupBy("file").agg(
        F.min_by("_first", "_chunk").alias("first_key"),
        F.max_by("_last", "_chunk").alias("last_key"),
        F.sum("_n").alias("n_records"),
        (F.sum("_inv") + F.sum("_edge_inv")).cast("long").alias("inversions"),
        F.sum("_crc").cast("decimal(38,0)").alias("checksum"),
    )
    # One row per file: ordering the file table itself is a small, single-task window.
    by_file = Window.orderBy("file")
    return per_file.select(
        "file", "first_key", "last_key", "n_records", "inversions",
        (F.col("first_key") >= F.lag("last_key").over(by_file)).alias("boundary_ok"),
        "checksum",
    )


def is_sorted(validation: DataFrame) -> Column:
    return (F.sum("inversions") == 0) & ~F.coalesce(F.max(~F.col("boundary_ok")), F.lit(False))


RECORD_SCHEMA = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
