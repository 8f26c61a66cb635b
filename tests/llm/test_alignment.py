"""Alignment of two tokenizers against a plain search for common offsets. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import alignment

pick = random.Random(3)
WORDS = ["the", "of", "running", "Tokenizers", "naïve", "東京都", "don't", "x=1;", "12345", "😀", "\n", "--", "zqxv", "of\n\tthe"]
TEXTS = [
    None, "", " ", "a", "two  spaces  ", " lead", "under▁score", "<s> </s> <0x0A> <|endoftext|> <unk>", "nul\x00 \x01", "a b", "a b",
    *(" ".join(pick.choice(WORDS) for _ in range(pick.randint(1, 60))) for _ in range(40)),
    " ".join(pick.choice(WORDS) for _ in range(3000)), "東京都" * 900, "well▁ " + "a b " * 900,
]


@pytest.fixture(scope="module")
def expected():
    """Per text: (a ids, b ids), groups as text, and links, found one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    bytes_a = {i: token for token, i in alignment.byte_level_ranks(Path(folder, alignment.BYTE_FILE).read_bytes()).items()}

    def bytes_b(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, token):
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(token(i)))
        return list(zip(ends, ends[1:], ids))

    found = []
    for text in TEXTS:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(map(bytes_a.get, a)) != data or b"".join(map(bytes_b, b)) != data:
            found.append(([], [], "", []))
            continue
        sa, sb = spans(a, bytes_a.get), spans(b, bytes_b)
        common = sorted({e for _, e, _ in sa} & {e for _, e, _ in sb})
        sides = [defaultdict(list), defaultdict(list)]
        for side, tokens in zip(sides, (sa, sb)):
            for _, end, i in tokens:
                side[min(c for c in common[-1:] + [c for c in common if c >= end])].append(str(i))
        groups = ";".join(f"{','.join(sides[0][c])}|{','.join(sides[1][c])}" for c in common)
        near = defaultdict(list)
        for s, e, i in sb:
            for chunk in range(s // 50, (e - 1) // 50 + 1):
                near[chunk].append((s, e, i))
        links = []
        for s, e, i in sa:
            others = {x for chunk in range(s // 50, (e - 1) // 50 + 1) for x in near[chunk]}
            links += [(i, j) for t, f, j in others if t < e and s < f]
        found.append((a, b, groups, links))
    return found


@pytest.mark.parametrize("limits", [{}, {"long_text": 60, "piece": 40, "fragment": 16}, {"long_text": 500, "piece": 10_000, "fragment": 64}])
def test_alignment_matches_a_plain_search(spark, expected, limits):
    rows = [(i, text, str(i)) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a string").withColumn("key", F.struct("doc_id"))
    aligned = alignment.aligned_tokens(table.repartition(3), os.environ["TOKENIZER_DIR"], **limits)
    found = {r.doc_id: r for r in aligned.collect()}
    assert len(found) == aligned.count() == len(TEXTS)
    for i, (a, b, groups, links) in enumerate(expected):
        r = found[i]
        assert (r.text, r.key.doc_id, r.n_a, r.n_b, r.n_links, r.groups) == (TEXTS[i], i, len(a), len(b), len(links), groups)
        assert r.n_groups == len(groups.split(";")) * bool(a)
        assert Counter((x >> 32, x & 0xFFFFFFFF) for x in r.links) == Counter(links)


def test_links_are_counted_over_all_documents(spark, expected):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = Counter(pair for *_, links in expected for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in rows.items():
        highest[a] = max(highest[a], n)
    for size in (10, 10**6):
        aligned = alignment.aligned_tokens(table.repartition(3), os.environ["TOKENIZER_DIR"], size, long_text=5000)
        for r in alignment.count_links(aligned).collect():
            links = expected[r.doc_id][3]
            assert (r.n_best, r.count_sum) == (sum(rows[x] == highest[x[0]] for x in links), sum(rows[x] for x in links))


def test_joining_fragments_is_associative():
    aligner = alignment.Aligner(*(Path(os.environ["TOKENIZER_DIR"], f).read_bytes() for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)))
    streams = aligner.encode([TEXTS[20]])[0]
    whole = aligner.align([streams])[0]
    parts = [f for _, f in aligner.fragments(*streams, 7)]
    backwards = lambda parts: parts[0] if len(parts) == 1 else aligner.join(parts[0], backwards(parts[1:]))
    for joined in (reduce(aligner.join, parts), backwards(parts)):
        result = aligner.finish(joined)
        assert result[:4] == whole[:4] and result.links.tolist() == whole.links.tolist()


def test_digests_of_a_table(spark, scratch, expected):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/align/documents.parquet")
    found = {r.doc_id: r.groups_sha256 for r in alignment.alignment_digests(spark, f"{scratch}/align").collect()}
    assert found == {i: hashlib.sha256(e[2].encode()).hexdigest() if e[0] else "" for i, e in enumerate(expected)}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/align-none/documents.parquet")
    assert alignment.alignment_digests(spark, f"{scratch}/align-none").count() == 0
