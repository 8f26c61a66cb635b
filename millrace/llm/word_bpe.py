"""BPE over words: lower-cased texts to token ids by ranked merges, and ids back to tokens.

A word starts as its characters, the last one marked as the word's end. Its parts' ids and the ranks of
neighbouring parts lie in contiguous arrays. The first pair of the lowest rank is merged: one boundary goes,
and the ranks beside it are looked up again, until no pair has a rank. Words of one length are merged side
by side as the rows of a matrix, since each merge leaves them equally long. A task merges each of its
distinct words once.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from itertools import chain, count
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from millrace.session import ship_package
from millrace.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Texts that a task encodes before it hands them on, and distinct words that it remembers.
TEXTS_AT_ONCE = 500
WORDS_KEPT = 300_000
#: Words of more characters are merged one at a time.
SHORT = 40
_NONE = np.iinfo(np.int32).max
_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")


class Merges:
    """The merge table: ranks of id pairs, and what each rank's pair becomes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; the largest number if they don't merge."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def merge_all(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length, the rows of ``parts``; yields (rows, their final ids) as they finish."""
        rows, ranks = np.arange(len(parts)), self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(rows), int)
            low = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), _NONE)
            done = low == _NONE
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, low = rows[~done], parts[~done], ranks[~done], at[~done], low[~done]
            if not len(rows):
                return
            each = np.arange(len(rows))
            parts[each, at] = self.merged[low]
            parts = parts[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for first in (at - 1, at):  # the pairs that end and start with the merged part
                inside = (first >= 0) & (first < width - 2)
                r, c = each[inside], first[inside]
                ranks[r, c] = self.rank(parts[r, c], parts[r, c + 1])

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, all pairs of the lowest rank at a time.

        That equals one by one from the left, as a pair with a merged part ranks behind the merge that made it.
        """
        ranks = self.rank(parts[:-1], parts[1:])
        while len(ranks) and (low := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == low)
            head = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of pairs that share a part, every second merges
            place = np.arange(len(at)) - np.repeat(head, np.diff(head, append=len(at)))
            at = at[place % 2 == 0]
            parts[at] = self.merged[low]
            parts, ranks = np.delete(parts, at + 1), np.delete(ranks, at)
            at -= np.arange(len(at))
            near = np.unique(np.concatenate([at - 1, at]))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.rank(parts[near], parts[near + 1])
        return parts


class WordCoder:
    """Encodes and decodes texts by a tokenizer file's vocabulary, merges and special tokens.

    The file's own rules normalise and split a word; for plain ASCII, their pattern alone does. White space
    only separates words, so each is coded for itself and remembered.
    """

    def __init__(self, definition: str):
        model, rules = json.loads(definition), Tokenizer.from_str(definition)
        self.normal, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        vocabulary, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        # Words come as characters that stand for bytes; each has an id inside a word and one at its end.
        letters = range(1 + max(ord(token) for token in vocabulary if len(token) == 1))
        self.inner, self.last = (np.array([vocabulary.get(chr(c) + mark, 0) for c in letters], np.int32) for mark in ("", end))
        self.merges = Merges(vocabulary, model["model"]["merges"])
        self.plain = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_ids = set(self.special.values())
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        names = {i: token for token, i in [*vocabulary.items(), *self.special.items()]}
        self.token = names.__getitem__
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _pieces(self, chunk: str) -> list[int | str]:
        """The chunk's special tokens as ids, and what lies between them as normalised words."""
        if chunk.isascii() and chunk.isprintable() and not self.marks.search(chunk):
            return self.plain(chunk.lower())
        found: list[int | str] = []
        for part in self.marks.split(chunk):
            if part in self.special:
                found.append(self.special[part])
            elif part:
                found.extend(word for word, _ in self.split(self.normal(part)))
        return found

    def _merged(self, words: Iterable[str]) -> dict[str, list[int]]:
        by_length, found = defaultdict(list), {}
        for word in words:
            by_length[len(word)].append(word)
        for length, alike in by_length.items():
            characters = np.frombuffer("".join(alike).encode("utf-32-le"), np.uint32).reshape(-1, length)
            symbols = np.hstack([self.inner[characters[:, :-1]], self.last[characters[:, -1:]]])
            if length > SHORT:
                found.update((w, self.merges.merge_long(row).tolist()) for w, row in zip(alike, symbols))
            else:
                for rows, ids in self.merges.merge_all(symbols):
                    found.update(zip(map(alike.__getitem__, rows.tolist()), ids.tolist()))
        return found

    def _learn(self, chunks: set[str]) -> None:
        pieces = list(map(self._pieces, chunks))
        merged = self._merged(set(chain.from_iterable(pieces)) - self.special_ids)
        merged |= {i: [i] for i in self.special_ids}
        ids, ends = [], []
        for found in pieces:
            for piece in found:
                ids += merged[piece]
            ends.append(len(ids))
        self.known.update(zip(chunks, count(len(self.known))))
        self.start = np.concatenate([self.start, self.start[-1] + np.array(ends, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and where each text's ids begin and end."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        chunks = [_CHUNK.findall(text) for text in texts]
        if new := set().union(*chunks) - self.known.keys():
            self._learn(new)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(chunks)), np.int64)
        sizes = self.start[codes + 1] - self.start[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.start[codes] - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0, *map(len, chunks)])].astype(np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens, word ends included, with a space between them."""
        return " ".join(map(self.token, ids))


def word_tokens(docs: DataFrame, tokenizer_dir: str, tokenizer_file: str = TOKENIZER_FILE) -> DataFrame:
    """``docs`` with ``ids`` (array of int, from ``text``) and ``decoded`` (string, from the ids).

    NULL, empty and blank texts have no ids and decode to the empty string. A special token's string inside
    a text becomes that token. Columns of these names are replaced; all others, and repeated rows, pass
    through. A task holds the ids of a few hundred texts at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(os.path.join(tokenizer_dir, tokenizer_file), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, ends = coder.encode([text or "" for text in part["text"].to_pylist()])
                decoded = [coder.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "decoded"])

    plain = docs.drop("ids", "decoded")
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return plain.mapInArrow(code, T.StructType([*plain.schema, *added]))


def word_token_digests(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the tokenizer file and defaults to the environment's ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    coded = word_tokens(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
