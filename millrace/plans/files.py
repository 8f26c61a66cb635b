"""File-tree jobs: scans, compaction, line publishing, copies and bulk throughput tests.

Roots are paths or URIs of a file tree. The jobs read the tree itself; file contents pass through
Spark's text source or through chunked reads inside tasks, never through the driver.
"""

from __future__ import annotations

import json
import logging
import math
import time

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import transfer as tr
from millrace.session import fresh_dir, settings
from millrace.sources import files
from millrace.sources.batch_store import DocumentIndex
from millrace.sources.schemas import TOPIC_MESSAGES
from millrace.sources.tables import read_table
from millrace.streaming.jobs import topic_lines_to_index

COMPACT_TARGET_BYTES = 128 << 20
LOG = logging.getLogger("millrace.bulk_io")


def text_scan_combined(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a tree of small files, packed into large splits; file identity dropped."""
    return tr.text_lines(spark, root).select("value")


def text_scan_compressed(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a mix of plain and .gz files, decompressed by extension, with its file's path."""
    return tr.text_lines(spark, root)


def compact_small_files(spark: SparkSession, root: str, out: str, target_bytes: int = COMPACT_TARGET_BYTES,
                        line_sep: str = "\n", input_line_sep: str | None = None, block_bytes: int | None = None) -> DataFrame:
    """Rewrite the tree's lines as about ceil(total bytes / target) files; return the lines read back.

    Total bytes are those of the input files, compressed ones as they are. Files are packed into tasks by size and
    large ones are split, so lines are read once and never shuffled. ``block_bytes`` is the block size of
    the new files on HDFS. The input files stay in place.
    """
    shown = tr.list_tree(spark, root).where(~F.col("rel").rlike("(^|/)[_.]"))
    total = shown.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    packing = {"spark.sql.files.maxPartitionBytes": max(1, target_bytes // 8), "spark.sql.files.openCostInBytes": 0}
    with settings(spark, packing):
        lines = tr.text_lines(spark, root, line_sep=input_line_sep).select("value").coalesce(max(1, math.ceil(total / target_bytes)))
        _text_writer(lines, line_sep, block_bytes).text(files.as_uri(out))
    return spark.read.option("lineSep", line_sep).text(files.as_uri(out))


def _text_writer(lines: DataFrame, line_sep: str, block_bytes: int | None) -> DataFrameWriter:
    writer = lines.write.option("lineSep", line_sep)
    return writer.option("dfs.blocksize", block_bytes) if block_bytes else writer


def message_envelope(spark: SparkSession, root: str, worker: int = 1, nanos: int = 0) -> DataFrame:
    """Every raw line of the tree as a message: key = 32-bit string hash, value = the envelope."""
    return tr.envelope(tr.raw_lines(spark, root), F.lit(worker), F.lit(nanos)).select("key", "value")


def _place_in_topic() -> list[Column]:
    """What a broker adds to a message: partition, offset and time. Each task writes a partition of its own."""
    return [F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")]


def publish_lines(spark: SparkSession, root: str, topic: str, topic_path: str | None = None,
                  brokers: str | None = None) -> DataFrame:
    """Send every raw line of the tree to a topic, keyed by its hash, in a worker-and-clock envelope.

    With ``brokers`` the messages go to Kafka; otherwise to a topic folder of Parquet files with the
    Kafka columns. The worker is the sending task's partition, the clock its time in nanoseconds.
    Returns key, line and value of what was sent.
    """
    clock = (F.unix_micros(F.current_timestamp()) * F.lit(1000))
    messages = tr.envelope(tr.raw_lines(spark, root), F.spark_partition_id(), clock)
    out = (topic_path or fresh_dir(spark, "publish_lines")).rstrip("/")
    sent = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"),
                           "line", *_place_in_topic())
    if brokers:
        sent.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
    sent.write.parquet(files.as_uri(out))
    back = spark.read.parquet(files.as_uri(out))
    return back.select(F.col("key").cast("string").alias("key"), "line", F.col("value").cast("string").alias("value"))


def copy_tree(spark: SparkSession, src_root: str, dst_root: str) -> DataFrame:
    """Copy a tree byte for byte and return the verified manifest (materialised once)."""
    manifest = tr.copy_tree(spark, src_root, dst_root)
    out = fresh_dir(spark, "copy_tree_manifest")
    manifest.write.parquet(files.as_uri(out))
    return spark.read.parquet(files.as_uri(out))


def copy_from_object_store(spark: SparkSession, store_root: str, container: str, dst_root: str, prefix: str = "") -> DataFrame:
    result = tr.copy_from_object_store(spark, store_root, container, dst_root, prefix)
    out = fresh_dir(spark, "download_manifest")
    result.write.parquet(files.as_uri(out))
    return spark.read.parquet(files.as_uri(out))


def copy_to_object_store(spark: SparkSession, src_root: str, store_root: str, container: str, prefix: str,
                         manifest: DataFrame | None = None) -> DataFrame:
    result = tr.copy_to_object_store(spark, src_root, store_root, container, prefix, manifest)
    out = fresh_dir(spark, "upload_manifest")
    result.write.parquet(files.as_uri(out))
    return spark.read.parquet(files.as_uri(out))


def files_to_store(spark: SparkSession, root: str, store: DocumentIndex, work: str) -> DataFrame:
    """Publish the tree's lines to a topic, stream them into ``store`` and count each line on both sides.

    ``work`` holds the topic and the stream's checkpoint. A second run with the same folder publishes
    nothing again and goes on where the stream stopped.
    """
    topic = f"{work.rstrip('/')}/topic"
    if not files.exists(f"{topic}/_SUCCESS"):
        publish_lines(spark, root, "lines", topic)
    messages = spark.readStream.schema(TOPIC_MESSAGES).parquet(files.as_uri(topic))
    topic_lines_to_index(messages, store, f"{work.rstrip('/')}/checkpoint", {"availableNow": True})
    sent = spark.read.schema(TOPIC_MESSAGES).parquet(files.as_uri(topic)).select(tr.enveloped_line(F.col("value").cast("string")).alias("line"))
    kept = store.read(spark, T.StructType([T.StructField("line", T.StringType())]))
    both = sent.withColumn("sent", F.lit(1)).union(kept.withColumn("sent", F.lit(0)))
    return both.groupBy("line").agg(F.sum("sent").alias("published"), F.sum(1 - F.col("sent")).alias("stored"))


def feed_archive(spark: SparkSession, root: str, store_root: str, container: str, prefix: str, work: str,
                 target_bytes: int = COMPACT_TARGET_BYTES, block_bytes: int | None = None) -> DataFrame:
    """Merge the small files of each directory into large ones, upload these and count what arrived.

    A feed is a directory that holds files. Its lines are dealt to files of about ``target_bytes`` below
    ``work`` and uploaded below ``prefix`` and the feed's path. ``block_bytes`` is the block size of merged
    files on HDFS. Lines, bytes and checksum come from the uploaded objects. The source stays as it is.
    """
    tree = tr.list_tree(spark, root).where(~F.col("rel").rlike("(^|/)[_.]"))
    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    feeds = tree.groupBy(folder(F.col("rel")).alias("feed")).agg(F.count("*").alias("n_files"))

    start = F.char_length(F.lit(files.resolve(root)[1].rstrip("/"))) + 2
    inside = lambda path: F.substring(F.regexp_replace(path, "^[a-z0-9]+:(//[^/]*(?=/))?", ""), start, F.lit(2**31 - 1))
    lines = tr.text_lines(spark, root).select(folder(inside(F.col("path"))).alias("feed"), "value")
    lines = lines.withColumn("row", F.monotonically_increasing_id())
    size = F.sum(F.octet_length("value") + 1)
    parts = lines.groupBy("feed").agg(F.ceil(size / target_bytes).alias("parts"))
    dealt = lines.join(parts, "feed").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
    merged = f"{work.rstrip('/')}/merged"
    # The slash keeps the name of the root's feed from being empty.
    named = dealt.select(F.concat(F.lit("/"), "feed").alias("feed"), "part", "value").repartition("feed", "part")
    _text_writer(named, "\n", block_bytes).partitionBy("feed", "part").text(files.as_uri(merged))

    written = tr.list_tree(spark, merged).where(~F.col("rel").rlike("(^|/)[_.]"))
    feed = F.ltrim(tr.decoded_path(F.regexp_extract("rel", "^feed=([^/]*)/", 1)), F.lit("/"))
    name = F.concat_ws("/", F.nullif(feed, F.lit("")), F.regexp_replace(F.regexp_extract("rel", "part=.*$", 0), "/", "-"))
    uploads = copy_to_object_store(spark, merged, store_root, container, prefix, written.select("path", name.alias("rel"), "length"))
    top = f"{prefix.strip('/')}/"
    objects = [] if uploads.isEmpty() else [tr.ObjectStore(store_root).object_path(container, top) + "*"]
    if not objects:
        return feeds.select("feed", "n_files", *[F.lit(0).cast(t).alias(c) for c, t in ARCHIVE_COUNTS.items()])
    stored = tr.text_lines(spark, objects[0], line_sep="\n")
    key = tr.decoded_path(F.regexp_extract("path", "[^/]*$", 0))
    counts = stored.groupBy(folder(F.substring(key, F.lit(len(top) + 1), F.lit(2**31 - 1))).alias("feed")).agg(
        F.count("*").alias("n_lines"), size.alias("n_bytes"), F.sum(F.crc32(F.col("value").cast("binary")).cast("decimal(20,0)")).alias("line_checksum")
    )
    found = feeds.join(counts, "feed", "left")
    return found.select("feed", "n_files", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in ARCHIVE_COUNTS.items()])


ARCHIVE_COUNTS = {"n_lines": "long", "n_bytes": "long", "line_checksum": "decimal(38,0)"}

THROUGHPUT = T.StructType(
    [
        T.StructField("files", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("bytes_per_s", T.DoubleType()),
    ]
)

LINE_CHARS = 999  # '0' characters per line before the line break


def bulk_write(spark: SparkSession, out: str, n_files: int, file_size: int, replication: int = 1) -> DataFrame:
    """Write n_files files of exactly file_size bytes ('0' characters and line breaks); time the write.

    Each file is one partition: full lines of 999 zeros and a break, then a shorter last line so
    the size is exact. ``dfs.replication`` is passed to the writer for HDFS targets.
    """
    full, rest = divmod(file_size, LINE_CHARS + 1)
    per_file = full + (rest > 0)
    last = F.lit(rest > 0) & (F.col("id") % per_file == per_file - 1)
    lines = spark.range(0, n_files * per_file, numPartitions=n_files).select(
        F.repeat(F.lit("0"), F.when(last, rest - 1).otherwise(LINE_CHARS)).alias("value")
    )
    started = time.perf_counter()
    lines.write.option("dfs.replication", replication).text(files.as_uri(out))
    seconds = time.perf_counter() - started
    written = [i for i in files.list_files(out) if not i.base_name.startswith(("_", "."))]
    total = sum(i.size or 0 for i in written)
    return _report(spark, out, "write", len(written), total, seconds)


def _report(spark: SparkSession, out: str, mode: str, n_files: int, n_bytes: int, seconds: float) -> DataFrame:
    """Log the throughput report, keep it as ``_report-<mode>.json`` beside the files, return it."""
    rate = n_bytes / seconds if seconds else None
    report = {"mode": mode, "files": n_files, "bytes": n_bytes, "seconds": seconds, "bytes_per_s": rate}
    LOG.info("bulk %s: %s", mode, json.dumps(report))
    files.write_bytes(f"{out.rstrip('/')}/_report-{mode}.json", json.dumps(report).encode())
    return spark.createDataFrame([(n_files, n_bytes, seconds, rate)], THROUGHPUT)


def bulk_write_throughput(spark: SparkSession, warehouse: str, n_files: int = 10) -> DataFrame:
    """Bulk write of 10 files of max(1, S div 10) bytes, S the total size of source_files."""
    s = read_table(spark, warehouse, "source_files").agg(F.coalesce(F.sum("length"), F.lit(0)).alias("s")).first().s
    return bulk_write(spark, fresh_dir(spark, "bulk_io"), n_files, max(1, s // n_files))


def bulk_read(spark: SparkSession, path: str) -> DataFrame:
    """Read every byte of the files below ``path`` (line text plus breaks) and time the read."""
    started = time.perf_counter()
    lines = spark.read.option("lineSep", "\n").text(files.as_uri(path))
    row = lines.agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.coalesce(F.sum(F.octet_length("value") + F.lit(1)), F.lit(0)).alias("bytes"),
    ).first()
    seconds = time.perf_counter() - started
    return _report(spark, path, "read", row.files, row.bytes, seconds)
