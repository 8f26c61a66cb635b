"""Word BPE against the tokenizer library itself, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import word_bpe

TEXTS = [
    None, "", " \t\n", "Hello World don't I'LL x'S", "a<|endoftext|>B <|startoftext|><|endoftext|>", "<|endoftext|", "1234567 ##!! a_b",
    "東京 é ß 😀 ΑΣ Σ é x\x1cy\x85z İstanbul ﬁ  ", "aaaa" * 5000, "=-" * 3000, "\x00a\x01", "lower" * 9 + "s", "Hello World don't I'LL x'S",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))


def test_ids_and_decoded_text_equal_the_librarys(spark, library):
    pick = random.Random(4)
    made = ["".join(pick.choice("etaoin shrdlu'st<|>é1.東\n") for _ in range(pick.randint(1, 400))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(TEXTS + made)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    coded = word_bpe.word_tokens(table, os.environ["TOKENIZER_DIR"]).collect()
    assert len(coded) == len(TEXTS + made)
    for r in coded:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_coder_forgets_words_and_goes_on(library, monkeypatch):
    monkeypatch.setattr(word_bpe, "WORDS_KEPT", 3)
    coder = word_bpe.WordCoder(library.to_str())
    for text in ("one two three four five", "two six", "seven"):
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_digests_of_a_table(spark, scratch, library):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/words/documents.parquet")
    found = {r.doc_id: r for r in word_bpe.word_token_digests(spark, f"{scratch}/words").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i][1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert word_bpe.word_token_digests(spark, f"{scratch}/none").count() == 0
