"""From raw documents to token ids in training order.

``STAGES`` lists the steps. Each takes ``(spark, docs, warehouse)``, where ``docs`` has the columns of the
``documents`` table, and returns what the next one works on. ``run`` applies them one after the other and
keeps each result as Parquet in the cluster's shared folder, so a failed stage can start from the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import tokenized
from millrace.llm.line_dedup import delete_repeated_lines
from millrace.llm.mixing import mix_sources, training_order
from millrace.llm.simhash import near_duplicates
from millrace.llm.text import count_words
from millrace.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from millrace.session import fresh_dir
from millrace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Documents that the classifier, trained on them and the ``labels`` table, doesn't take for toxic."""
    model = fit_toxicity(docs, read_table(spark, warehouse, "labels"))
    return docs.where(score_toxicity(F.col("text"), model) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """All documents, without runs of lines that stood in an earlier one; ``n_chars`` follows the text."""
    edited = delete_repeated_lines(docs)
    n_chars = F.when(F.col("n_deleted") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return edited.withColumn("n_chars", n_chars).select(*docs.columns)


def row_key() -> Column:
    """A number for a row's id and text together, as ids may be missing or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so different texts under one id, or without any, are documents of their own. Within
    a class, rows without an id come last.
    """
    keyed = docs.withColumn("_key", row_key())
    classes = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    rows = keyed.select("_key", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_key").alias("row")).distinct()
    first = rows.join(classes.distinct(), "_key").groupBy("component_id").agg(F.min("row").alias("row"))
    return keyed.join(first.select("row._key"), "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def mix(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """The documents of the training mix, repeated as often as the mix takes them.

    ``position`` rises in training order. Files may be read in any order, so it is kept with the rows.
    """
    keyed = docs.withColumns({"_id": F.col("doc_id"), "doc_id": row_key()})
    sized = keyed.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    ordered = training_order(keyed, mix_sources(sized))
    return ordered.withColumn("doc_id", F.col("_id")).select(*docs.columns).withColumn("position", F.monotonically_increasing_id())


def tokenize(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Token ids of each document, its training position, and whether the ids decode to the same text."""
    coded = tokenized(docs, os.environ["TOKENIZER_DIR"])
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("position", "doc_id", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the warehouse; the result is sorted by ``position``."""
    target = fresh_dir(spark, "corpus")
    docs = read_table(spark, warehouse, "documents")
    for name, stage in STAGES:
        stage(spark, docs, warehouse).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs.orderBy("position")
