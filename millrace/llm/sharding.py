"""Sharding: a reproducible shuffle that deals rows to numbered shards and slots.

Rows are numbered from 0, and a keyed Feistel permutation of the numbers gives each row its place
in the shuffled order. Place ``p`` is slot ``p div n`` of shard ``p mod n``, so anyone who knows the
row count and the seed can compute where a row goes, and shard sizes differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.running import PARTS, running_total
from millrace.sources.tables import read_table

SHARDS = 24
ROUNDS = 6
#: The domain exceeds the row count by less than its square root, so a walk hardly ever takes two steps.
MAX_STEPS = 64


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``total - 1``) in the shuffled order, also 0 to ``total - 1``.

    A number is split into a row and a column of a grid just larger than ``total``. Each round adds
    a hash of one half to the other, which can be undone, so no two numbers meet. A place outside
    the table is permuted again until it falls inside (cycle walking). A walk that is still outside after
    ``MAX_STEPS`` steps raises an error; another seed mends that.
    """
    total = max(total, 1)
    width = isqrt(total - 1) + 1
    height = -(-total // width)

    def shift(half: Column, i: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), i, half), F.lit(size).cast("long"))

    def once(x: Column) -> Column:
        column = F.pmod(x, F.lit(width).cast("long"))
        start = F.struct(((x - column) / width).cast("long").alias("a"), column.alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            start,
            lambda s, i: F.when(
                i % 2 == 1,
                F.struct(F.pmod(s["a"] + shift(s["b"], i, height), F.lit(height).cast("long")).alias("a"), s["b"].alias("b")),
            ).otherwise(F.struct(s["a"].alias("a"), F.pmod(s["b"] + shift(s["a"], i, width), F.lit(width).cast("long")).alias("b"))),
            lambda s: s["a"] * width + s["b"],
        )

    lost = F.raise_error(F.lit(f"no place found in {MAX_STEPS} steps; use another seed"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_STEPS)), once(number), lambda x, _: F.when(x >= total, once(x)).otherwise(x),
        lambda x: F.when(x < total, x).otherwise(lost),
    )


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, seed: int = 0, ties: tuple[str, ...] = (),
                  parts: int = PARTS) -> DataFrame:
    """Adds ``place`` (in the whole shuffled order), ``shard`` and ``slot`` (gapless from 0) to each row.

    Rows are numbered in an order fixed by ``key``, then by the ``ties`` columns; rows equal in all
    of them are interchangeable. NULL keys are keys like any other. An empty table stays empty.
    Columns of the same names are replaced.
    """
    total = rows.count()
    plain = rows.drop("place", "shard", "slot", "before", "_one").withColumn("_one", F.lit(1).cast("long"))
    numbered = running_total(plain, "_one", key, ties=ties, seed=seed, parts=parts)
    placed = numbered.withColumn("place", permuted(F.col("before"), total, seed)).drop("before", "_one")
    return placed.withColumns(
        {"shard": (F.col("place") % shards).cast("int"), "slot": F.floor(F.col("place") / shards).cast("long")}
    )


def shuffled_shards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, warehouse, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = assign_shards(docs, "doc_id", ties=("text_crc32", "size"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "place",
    )
