"""SimHash near-duplicate detection over an inverted index of fingerprint bytes.

A text's 64-bit fingerprint has a bit set if most of its word shingles' hashes have it set, so texts
that share most shingles have fingerprints that differ in few bits. Two fingerprints that differ in
``d`` bits share at least ``8 - d`` of their 8 bytes, position by position. The index posts each
fingerprint under every choice of that many positional bytes, so fingerprints meet in a posting list
only if they reach the guaranteed number of shared bytes. Pairs that meet are then checked bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.storage import stored
from millrace.session import ship_package
from millrace.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for texts without words.

    A-Z are lower-cased and words split at ASCII white space. Shingles count as often as they occur;
    a text shorter than a shingle is one shingle. Hashes are XXH64 with seed 42.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i : i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of each text of a column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def close_pairs(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of all pairs of ``prints`` that differ in at most ``max_bits`` bits, in blocks."""
    left, right = [], []
    for i in range(0, len(prints), _BLOCK):
        for j in range(i, len(prints), _BLOCK):
            apart = np.bitwise_count(prints[i : i + _BLOCK, None] ^ prints[None, j : j + _BLOCK])
            a, b = np.nonzero(apart <= max_bits)
            keep = a + i < b + j
            left.append(nodes[a[keep] + i])
            right.append(nodes[b[keep] + j])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one row for each distinct ``fingerprint`` with its ``node``. A posting list fixes
    all but ``max_bits`` bytes, so it holds 65,536 fingerprints at most, and a fingerprint has 2,080
    links at most, however many texts are alike.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("choice", "mask")
    posted = prints.select("fingerprint", "node", choices).select(
        F.col("choice").cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"),
        F.struct("fingerprint", "node").alias("entry"),
    )
    lists = posted.groupBy("choice", "bytes").agg(F.collect_list("entry").alias("entries")).where(F.size("entries") > 1)

    def check(batches):
        for batch in batches:
            found = [close_pairs(np.array([e["fingerprint"] for e in entries], np.int64).view(np.uint64),
                                 np.array([e["node"] for e in entries], np.int64), max_bits)
                     for entries in batch["entries"]]
            if found:
                yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return lists.select("entries").mapInPandas(check, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits, and ``component_id``
    is the smallest ``doc_id`` that links lead to. NULL, empty and blank texts have fingerprint 0 and
    are linked like any other. Repeated rows give repeated rows. Equal fingerprints are one node of
    the graph, so copies are never paired. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(fingerprint_links(nodes, max_bits))
    classes = stored(
        nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_classes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every document's fingerprint and the class of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, warehouse, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
