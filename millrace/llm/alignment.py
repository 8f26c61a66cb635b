"""Alignment of two tokenizers: which tokens of a text cover the same bytes.

Tokenizer A is byte-level BPE, B a sentence-piece model. A group runs from one byte offset at which tokens of
both end to the next. Groups of a byte range form a fragment: tokens before its first common end (open on the
left), closed groups, and tokens behind its last common end (open on the right). Joining two neighbouring
fragments is associative, so very long documents are cut up, aligned in many tasks, and joined as a tree.

A link is a pair of tokens that share bytes. ``count_links`` counts in how many documents each pair of ids is
linked. Documents are taken in blocks. A block asks for each of its distinct pairs once, so frequent pairs
cost one row a block, and the documents' links themselves are never spread out as rows.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.bpe import ByteCoder
from millrace.llm.storage import stored
from millrace.session import settings, ship_package
from millrace.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Documents of more bytes are cut into pieces of about so many characters, and these into fragments of so many bytes.
LONG_TEXT, PIECE, FRAGMENT = 100_000, 50_000, 20_000
#: Fragments joined in one task.
FAN_IN = 8
#: Text that a task aligns at a time, and links of a block.
TEXT_AT_ONCE, BLOCK_LINKS = 300_000, 500_000
#: A row has thousands of links, so tasks and their Python workers exchange fewer rows at a time.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
#: A single space between other characters. No token goes across its front.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>"
_BLOCK = "block long, codes binary, pairs array<long>, rows array<long>"
_BLOCK_NAMES = ("block", "codes", "pairs", "rows")
_FRAGMENT = "key long, start long, valid boolean, closed boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, " + _ALIGNED


class Groups(NamedTuple):
    """Closed groups: token and group counts, the groups as text, and the id pairs of all links."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: np.ndarray

    def __add__(self, other: "Groups") -> "Groups":
        text = ";".join(filter(None, (self.groups, other.groups)))
        return Groups(*(a + b for a, b in zip(self[:3], other[:3])), text, np.concatenate([self.links, other.links]))

    def columns(self) -> dict:
        return {**self._asdict(), "n_links": len(self.links)}


EMPTY = Groups(0, 0, 0, "", np.zeros(0, np.int64))


class Fragment(NamedTuple):
    """A byte range of one document. Without a common end (not ``closed``) all its tokens are in the head."""

    closed: bool
    head: tuple[np.ndarray, np.ndarray]
    body: Groups
    tail: tuple[np.ndarray, np.ndarray]


def byte_level_ranks(definition: bytes) -> dict[bytes, int]:
    """Each token's bytes and id from a byte-level tokenizer file, which writes bytes as printable characters."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class Aligner:
    """Both tokenizers, from the contents of their files, and the bytes of their tokens."""

    def __init__(self, definition: bytes, model: bytes):
        ranks = byte_level_ranks(definition)
        self.a = ByteCoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b)]
        self.shift = max(len(self.bytes_a), len(self.bytes_b))
        self.shown = [f"{i}{mark}" for mark in ",|;" for i in range(self.shift)]
        self.may_cut = not any("▁" in piece.lstrip("▁") for piece, _ in pieces)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Each text's ids by A and B; none for empty texts and those that either doesn't give back as they are."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, data = self.a.encode(" " + text), b" " + text.encode()
            same = text and all(data == b"".join(map(t.__getitem__, ids)) for t, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            found.append((a, b) if same else ([], []))
        return found

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Byte offsets at which tokens of A and of B end, which of these are common, and all of them."""
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b))]
        here = np.zeros((2, max((e[-1] for e in ends if len(e)), default=0) + 1), bool)
        here[0, ends[0]] = here[1, ends[1]] = True
        return ends[0], ends[1], here[1, ends[0]], here[0, ends[1]], np.flatnonzero(here[0] | here[1])

    def align(self, streams: list[tuple[list[int], list[int]]]) -> list[Groups]:
        """The groups of each pair of id streams. Both of a pair cover the same bytes."""
        counts = np.array([(len(a), len(b)) for a, b in streams], np.int64).reshape(-1, 2)
        a, b = (np.concatenate([np.zeros(0, np.int64), *(s[k] for s in streams)]).astype(np.int64) for k in (0, 1))
        ends_a, ends_b, common_a, common_b, ends = self.ends(a, b)
        last_a, last_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
        # A group shows its A tokens, then its B tokens; each is followed by the mark that belongs there.
        shown = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
        shown[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a + self.shift * common_a
        shown[np.arange(len(b)) + (last_a + 1)[group_b]] = b + 2 * self.shift * common_b
        # Between two neighbouring ends of any token lies one link.
        links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        groups = np.diff(np.searchsorted(last_a, np.cumsum([0, *counts[:, 0]])))
        found, token, link = [], 0, 0
        for (n_a, n_b), n in zip(counts.tolist(), groups.tolist()):
            text = "".join(map(self.shown.__getitem__, shown[token : token + n_a + n_b].tolist()))[:-1]
            found.append(Groups(n_a, n_b, n, text, links[link : link + n_a + n_b - n]))
            token, link = token + n_a + n_b, link + n_a + n_b - n
        return found

    def fragments(self, a: list[int], b: list[int], size: int) -> Iterator[tuple[int, Fragment]]:
        """Fragments of ``size`` bytes each, with their offsets. A token belongs where it ends."""
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        ends_a, ends_b, common_a, common_b, _ = self.ends(a, b)
        for start in range(0, int(ends_a[-1]), size):
            in_a, in_b = (slice(*np.searchsorted(e, [start, start + size], "right")) for e in (ends_a, ends_b))
            last_a, last_b = np.flatnonzero(common_a[in_a]) + 1, np.flatnonzero(common_b[in_b]) + 1
            part = a[in_a], b[in_b]
            if not len(last_a):
                yield start, Fragment(False, part, EMPTY, (a[:0], b[:0]))
                continue
            first, last = (last_a[0], last_b[0]), (last_a[-1], last_b[-1])
            body = self.align([tuple(ids[f:t] for ids, f, t in zip(part, first, last))])[0]
            yield start, Fragment(True, tuple(i[:f] for i, f in zip(part, first)), body, tuple(i[t:] for i, t in zip(part, last)))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        if not left.closed:
            return right._replace(head=_chain(left.head, right.head))
        if not right.closed:
            return left._replace(tail=_chain(left.tail, right.head))
        between = self.align([_chain(left.tail, right.head)])[0]
        return Fragment(True, left.head, left.body + between + right.body, right.tail)

    def finish(self, whole: Fragment) -> Groups:
        """The groups of a document: its start closes the head."""
        return self.align([whole.head])[0] + whole.body


@lru_cache(maxsize=1)
def _aligner(definition: bytes, model: bytes) -> Aligner:
    """One for each worker process, as it takes a second to make."""
    return Aligner(definition, model)


def _chain(left: tuple, right: tuple) -> tuple:
    return tuple(np.concatenate(pair) for pair in zip(left, right))


def _fragment_row(f: Fragment) -> dict:
    sides = {f"{side}_{k}": ids for side, pair in (("head", f.head), ("tail", f.tail)) for k, ids in zip("ab", pair)}
    return {"closed": f.closed, **sides, **f.body.columns()}


def _fragment(row: dict) -> Fragment:
    ids = lambda side: tuple(np.array(row[f"{side}_{k}"], np.int32) for k in "ab")
    return Fragment(row["closed"], ids("head"), Groups(*(row[c] for c in Groups._fields[:-1]), np.array(row["links"], np.int64)), ids("tail"))


def _slices(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows whose texts or arrays in ``column`` are about ``limit`` long together."""
    for batch in batches:
        values = batch[column]
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.utf8_length(values)
        sizes = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _with(batch: pa.RecordBatch, rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    added = pa.RecordBatch.from_pylist(rows, schema)
    return pa.RecordBatch.from_arrays([*batch.columns, *added.columns], [*batch.schema.names, *schema.names])


def _in_blocks(batches: Iterable[pa.RecordBatch], block_links: int) -> Iterator[pa.RecordBatch]:
    """Batches with ``links`` as places in the sorted distinct pairs of a block, which its first row holds."""
    place, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in _slices(batches, "links", block_links):
        held.append(batch)
        size += len(batch["links"].flatten())
        if size >= block_links:
            yield _block(held, place)
            place, held, size = place + 1, [], 0
    if held:
        yield _block(held, place)


def _block(batches: list[pa.RecordBatch], place: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    links = table["links"].combine_chunks()
    counts = np.diff(links.offsets.to_numpy())
    pairs, codes = np.unique(links.flatten().to_numpy(), return_inverse=True)
    wide = max(len(pairs), 1)
    spread = np.sort(np.repeat(np.arange(len(counts)), counts) * wide + codes)
    codes = spread % wide
    rows = np.bincount(codes[np.diff(spread, prepend=-1) > 0], minlength=len(pairs))
    ends = np.cumsum([0, *counts])
    # The high bytes, mostly zero, stand together and so compress well.
    packed = [codes[a:b].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a, b in zip(ends, ends[1:])]
    none = [None] * (len(counts) - 1)
    columns = [
        pa.array([place] * len(counts)), pa.array(packed, pa.binary()),
        pa.array([pairs, *none], pa.list_(pa.int64())), pa.array([rows, *none], pa.list_(pa.int64())),
    ]
    rest = table.drop_columns("links")
    return pa.RecordBatch.from_arrays([*rest.to_batches()[0].columns, *columns], [*rest.column_names, *_BLOCK_NAMES])


def aligned_tokens(docs: DataFrame, tokenizer_dir: str, block_links: int = 0, long_text: int = LONG_TEXT, piece: int = PIECE, fragment: int = FRAGMENT) -> DataFrame:
    """``docs`` with the alignment of both tokenizers on ``text``, after a space before it.

    Adds ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2``: ids in order) and
    ``links`` (id pairs as ``a << 32 | b``, one for each pair of tokens that share bytes). Texts that are NULL or
    empty, or that a tokenizer doesn't give back byte by byte, have no tokens. Columns of these names are
    replaced; all others pass through, and repeated rows stay. Texts of more than ``long_text`` bytes are cut at single spaces into pieces
    of about ``piece`` characters, and their tokens into fragments of ``fragment`` bytes. With ``block_links``, links
    come in blocks of about so many, in columns that only ``count_links`` reads.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(Path(tokenizer_dir, name).read_bytes() for name in (BYTE_FILE, PIECE_FILE)))
    plain = docs.drop("n_a", "n_b", "n_groups", "n_links", "groups", "links", *_BLOCK_NAMES)
    added, state = (spark.createDataFrame([], fields) for fields in (_ALIGNED, _FRAGMENT))
    added_arrow, state_arrow = added.toArrow().schema, state.toArrow().schema

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for part in _slices(batches, "text", TEXT_AT_ONCE):
            found = aligner.align(aligner.encode([t or "" for t in part["text"].to_pylist()]))
            yield _with(part, [g.columns() for g in found], added_arrow)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_cut, key = _aligner(*shared.value).may_cut, TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, text in enumerate(batch["_text"].to_pylist()):
                key, at, offset, row = key + 1, 0, 0, batch["row"].slice(i, 1)
                while at < len(text):
                    space = _CUT.search(text, at + piece) if may_cut else None
                    end = space.start() if space else len(text)
                    columns = [row, pa.array([key]), pa.array([offset]), pa.array([text[at:end]])]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "key", "offset", "text"])
                    row, offset, at = pa.nulls(1, row.type), offset + 1 + len(text[at:end].encode()), end + 1

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for i, (key, offset, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "offset", "text")))):
                a, b = aligner.encode([text])[0]
                row = batch["row"].slice(i, 1)
                found = aligner.fragments(a, b, fragment) if a else [(0, Fragment(False, ([], []), EMPTY, ([], [])))]
                for start, f in found:
                    values = {"key": key, "start": offset + start, "valid": bool(a), **_fragment_row(f)}
                    yield _with(pa.RecordBatch.from_arrays([row], ["row"]), [values], state_arrow)
                    row = pa.nulls(1, row.type)

    def join(table: pa.Table) -> pa.Table:
        aligner, table = _aligner(*shared.value), table.sort_by("start").combine_chunks()
        rows = table.drop_columns("row").to_pylist()
        whole = _fragment(rows[0])
        for row in rows[1:]:
            whole = aligner.join(whole, _fragment(row))
        values = {"key": rows[0]["key"], "start": rows[0]["start"], "valid": all(r["valid"] for r in rows), **_fragment_row(whole)}
        return pa.Table.from_batches([_with(table.select(["row"]).slice(0, 1).to_batches()[0], [values], state_arrow)])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            rows = batch.select(state_arrow.names).to_pylist()
            found = [aligner.finish(_fragment(r)) if r["valid"] else EMPTY for r in rows]
            yield _with(batch.select(["row"]), [g.columns() for g in found], added_arrow)

    results = added.schema
    if block_links:
        results = T.StructType([*added.drop("links").schema, *spark.createDataFrame([], _BLOCK).schema])
    shaped = lambda batches: _in_blocks(batches, block_links) if block_links else batches
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    short = plain.where(~is_long).mapInArrow(lambda it: shaped(align(it)), T.StructType([*plain.schema, *results]))
    row = T.StructField("row", T.StructType(plain.schema.fields))
    texts = plain.where(is_long).select(F.struct(*plain.columns).alias("row"), F.col("text").alias("_text"))
    cut_schema = "key long, offset long, text string"
    pieces = stored(texts.mapInArrow(cut, T.StructType([row, *spark.createDataFrame([], cut_schema).schema])))
    schema = T.StructType([row, *state.schema])
    joined = pieces.repartition("key", "offset").mapInArrow(encode, schema)
    longest, width = pieces.agg(F.max(F.col("offset") + F.octet_length("text"))).first()[0] or 0, fragment
    while width <= FAN_IN * longest:
        width *= FAN_IN
        joined = joined.groupBy("key", F.floor(F.col("start") / width)).applyInArrow(join, schema)
    done = joined.mapInArrow(lambda it: shaped(finish(it)), T.StructType([row, *results]))
    return short.union(done.select("row.*", *results.names))


def count_links(aligned: DataFrame) -> DataFrame:
    """Results of ``aligned_tokens`` in blocks with what the corpus says of each document's links, in their place.

    The count of an id pair is the number of rows in which it is linked. Adds ``n_best`` (links whose pair has the
    highest count of its A id, ties included) and ``count_sum`` (the counts of all links).
    """
    plain = aligned.drop(*_BLOCK_NAMES, "n_best", "count_sum")
    names = plain.columns

    def total(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        rows, best = (known[c].to_numpy().astype(np.int64) for c in ("rows", "best"))
        sums = []
        for packed in docs["codes"].to_pylist():
            codes = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            sums.append((int(best[codes].sum()), int(rows[codes].sum())))
        added = [pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1)]
        return pa.table([*docs.select(names).columns, *added], [*names, "n_best", "count_sum"])

    with settings(aligned.sparkSession, _SMALL_BATCHES):
        coded = stored(aligned.select(*names, *_BLOCK_NAMES))
    asked = coded.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "rows")).alias("x"))
    asked = asked.select("block", F.col("x.pairs").alias("pair"), F.col("x.rows").alias("rows"))
    counts = asked.groupBy("pair").agg(F.sum("rows").alias("rows"))
    highest = F.max("rows").over(Window.partitionBy(F.shiftright("pair", 32)))
    known = asked.select(F.col("block").alias("asker"), "pair").join(counts.withColumn("best", F.col("rows") == highest), "pair")
    result = T.StructType([*plain.schema, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return coded.select(*names, "block", "codes").groupBy("block").cogroup(known.groupBy("asker")).applyInArrow(total, result)


def alignment_digests(spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token, group and link counts, and a digest of its groups.

    ``tokenizer_dir`` holds both tokenizer files and defaults to the environment's ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    aligned = aligned_tokens(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], BLOCK_LINKS)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = count_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, *_BLOCK_NAMES))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
