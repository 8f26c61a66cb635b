"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split by a pattern, and in each piece the neighbouring bytes whose pair has the lowest rank are
merged until no pair has one. ``tiktoken`` does this inside the tasks, on whole texts in Arrow batches.
The ranks come from a tokenizer file, whose size bounds what is sent to the executors.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property
from itertools import chain
from typing import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import ship_package
from millrace.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers, other signs (each with a space before it), and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Texts that a task encodes before it hands them on.
TEXTS_AT_ONCE = 200


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: per line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteCoder:
    """Encodes texts by ranks and the split pattern ``pattern``, whose last parts match white space as in ``PATTERN``.

    The pattern gives a run of white space before a word to one match, but for its last character. Matching
    overflows the stack on runs of about a million, so long ones are cut out at the same places.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks = ranks
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def _whole(self) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self._ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._split(text[start : run.start()]) + self._whole(text[run.start() : end])
            start = end
        return ids + self._split(text[start:])


def tokenized(docs: DataFrame, tokenizer_dir: str, rank_file: str = RANK_FILE, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids`` (array of int, from ``text``) and ``decoded`` (binary, joined from the ids' tokens).

    NULL and empty texts have no ids and decode to no bytes. No token is special: text that looks like one
    is encoded like any other. Columns of these names are replaced, all others pass through. A task holds
    the ids of a few hundred texts at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_ranks(os.path.join(tokenizer_dir, rank_file)))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteCoder(shared.value, pattern)
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [coder.encode(text or "") for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))
                decoded = pa.array([b"".join(map(token, row)) for row in ids], pa.binary())
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends), flat), decoded]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "decoded"])

    plain = docs.drop("ids", "decoded")
    schema = T.StructType([*plain.schema, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])
    return plain.mapInArrow(code, schema)


def token_digests(coded: DataFrame) -> DataFrame:
    """Token count and digests of ``tokenized`` documents, to compare corpora without their ids."""
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file and defaults to the environment's ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    return token_digests(tokenized(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
