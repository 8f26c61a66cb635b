"""The corpus pipeline as a whole on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.mixing import mix_sources
from millrace.llm.text import count_words


def test_pipeline_ends_in_tokens_that_decode(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.count() > 50
    assert tokens.where("not round_trip").count() == 0


def test_training_order_outlives_files_of_unequal_size(spark, scratch):
    rows = [(i, "ab"[i % 2], f"word{i} " * (1 + i * i % 97)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    corpus_pipeline.mix(spark, docs, "").repartitionByRange(7, "position").write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenize(spark, mixed, "").orderBy("position").collect()
    key = corpus_pipeline.row_key()
    ids = dict(docs.select(key, "doc_id").collect())
    sized = docs.select(key.alias("doc_id"), "source", count_words(F.col("text")).alias("size"))
    due = sorted((p, r.doc_id) for r in mix_sources(sized).collect() for p in r.positions)
    assert [r.doc_id for r in tokens] == [ids[k] for _, k in due]


def test_different_texts_stay_without_or_under_one_id(spark):
    texts = ["".join(f"{chr(97 + k)}{i * (k + 3)} " for i in range(60)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (3, texts[3]), (4, texts[4]), (None, texts[4]), (2, texts[4])]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = {(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (2, texts[4])}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == 5 and set(found) == expected
    mixed = {(r.doc_id, r.text) for r in corpus_pipeline.mix(spark, kept, "").collect()}
    assert mixed == expected
