"""Exact deduplication as a stream: texts are compared with all that came before, for good.

The stream keeps one entry of state for each digest: the smallest document id that has it, where
that document's row lies, and the number of rows. State never expires and lives on disk (RocksDB),
so it may outgrow memory, and a new run on the same checkpoint goes on with the files that are new.
A digest seen twice is a hit; hits are confirmed or refuted by comparing the texts' full bytes.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import fresh_dir, settings
from millrace.sources.tables import table_path

#: White space runs other than one space.
_SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",  # an open partition reserves some MB of local disk
}


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACES, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def track_digests(spark: SparkSession, path: str, target: str, digest: Callable[[Column], Column] = sha256,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (``doc_id``, ``text``) through the digest state in ``target``.

    Returns ``digest``, ``keep_id``, ``keep_file``, ``keep_row`` and ``group_size``. Rows are counted
    and compared per digest before the shuffle, so a text that a third of all rows share is no load
    on one task. Every batch adds the entries that it changed in a folder of its own. Ids only fall
    and sizes only rise, so the smallest and largest of an entry are current, also if a batch is
    written twice.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    rows = reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a stream wants a folder or a pattern, not one file's name
    missing = F.col("doc_id").isNull().alias("missing")  # rows without an id come last
    place = F.struct(missing, "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    seen = rows.select(digest(normalized(F.col("text"))).alias("digest"), place.alias("place"))
    state = seen.groupBy("digest").agg(F.min("place").alias("place"), F.count("*").alias("group_size"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.parquet(f"{target}/entries/{number}-{uuid.uuid4().hex}")

    with settings(spark, _STATE_SETTINGS):
        query = state.writeStream.outputMode("update").option("checkpointLocation", f"{target}/checkpoint")
        query.trigger(availableNow=True).foreachBatch(keep).start().awaitTermination()
    entries = spark.read.schema(state.schema).parquet(f"{target}/entries/*")
    current = entries.groupBy("digest").agg(F.min("place").alias("place"), F.max("group_size").alias("group_size"))
    return current.select(
        "digest", F.col("place.doc_id").alias("keep_id"), F.col("place.file").alias("keep_file"),
        F.col("place.row").alias("keep_row"), "group_size",
    )


def exact_duplicates(spark: SparkSession, path: str, target: str | None = None,
                     digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """For each row of the Parquet table ``path``: which row of equal text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Texts are equal if they
    are after ``normalized``; of equal texts the smallest ``doc_id`` stays (of repeated rows with that
    id, all do). A row without ``doc_id`` stays only if no equal text has one. NULL counts as the empty text. An empty table gives an empty result. ``target`` keeps
    the state for later runs and defaults to a new folder.
    """
    work = fresh_dir(spark, "exact-dedup")
    target = target or f"{work}/state"
    repeated = track_digests(spark, path, target, digest, files_per_batch).where("group_size > 1")
    repeated.write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")

    text = normalized(F.col("text"))
    docs = spark.read.parquet(path).select("doc_id", text.alias("text"), digest(text).alias("digest"))
    hits = docs.join(repeated.select("digest").hint("merge"), "digest")  # the same plan at every size
    compared = hits.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
    compared.where("first <> last").select("digest").write.parquet(f"{work}/collisions")
    collisions = spark.read.parquet(f"{work}/collisions")

    known = docs.select("doc_id", "digest")
    confirmed = repeated.join(collisions, "digest", "left_anti").select("digest", "keep_id", "group_size")
    if collisions.isEmpty():
        found = known.join(confirmed, "digest", "left")
    else:  # different texts share a digest: these are told apart by the texts themselves
        mixed = docs.join(collisions, "digest")
        groups = mixed.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        columns = ["digest", "doc_id", "keep_id", "group_size"]
        found = known.join(collisions, "digest", "left_anti").join(confirmed, "digest", "left").select(*columns)
        found = found.union(mixed.join(groups, ["digest", "text"]).select(*columns))
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest",
    )


def exact_duplicate_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """For every document: the document of equal text that stays, and the SHA-256 of its normalised text."""
    found = exact_duplicates(spark, table_path(warehouse, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
