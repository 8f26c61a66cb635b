"""Toxicity: a classifier learned from confirmed toxic texts and unlabelled ones.

Few texts have a confirmed label, and most toxic texts have none. So nothing is taken as clean: the
classifier sees confirmed toxic texts and unlabelled texts, and the share of toxic texts (the class
prior) corrects the estimated risk for the toxic ones hidden among the unlabelled. The estimate of the
clean class's risk is kept from going below zero, which would reward learning the examples by heart
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.sampling import hashed_sample
from millrace.session import ship_package
from millrace.sources.tables import read_table

#: Texts that the classifier is fitted on, at most: confirmed toxic ones, and unlabelled ones.
FIT_TOXIC = 5_000
FIT_UNLABELLED = 15_000
#: A word counts if this share of the toxic texts has it (more than a few near copies of one text), and
#: more often than others do by more than chance explains: the log-likelihood ratio must reach this value.
#: At most so many of the most telling words are kept.
MIN_TOXIC_SHARE = 0.01
MIN_LIKELIHOOD_RATIO = 16.0
MAX_WORDS = 20_000
#: The most telling words, which hardly any clean text has. What unlabelled texts have of them, against
#: what toxic ones have, shows how many of the unlabelled are toxic.
PRIOR_WORDS = 20
#: Scores from here on are predicted as toxic.
THRESHOLD = 0.7

#: Letters of the word beginnings that count as features besides whole words, for inflected languages.
STEMS = (4, 5)

_WORD = re.compile(r"\w+")


def text_features(text: str | None) -> set[str]:
    """The text's distinct words in lower case, and their beginnings, marked by a star."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*([w[:n] + "*" for w in words if len(w) >= n] for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features; a text's score is the logistic of their sum over the features it has."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & text_features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[w] for w in sorted(known)), -50, 50))))


class _Rows:
    """Texts as the numbers of their known words, for sums over a weight vector and back."""

    def __init__(self, rows: list[np.ndarray]):
        self.n = len(rows)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.owner = np.repeat(np.arange(self.n), self.lengths)
        self.words = np.concatenate(rows).astype(np.int64) if self.n else np.zeros(0, np.int64)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.words], self.n)

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.words, values[self.owner], size)


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int, prior: float, rounds: int = 1000,
                rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Word weights and bias that minimise the non-negative risk estimate, by full-batch Adam steps.

    With the logistic loss l, the risk is ``prior * mean l(toxic as toxic)`` plus the larger of zero and
    ``mean l(unlabelled as clean) - prior * mean l(toxic as clean)``. While the latter is below zero,
    the steps raise it again.
    """
    p, u = _Rows(toxic), _Rows(unlabelled)
    theta = np.zeros(n_words + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, rounds + 1):
        zp, zu = p.sums(theta[:-1]) + theta[-1], u.sums(theta[:-1]) + theta[-1]
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        as_clean_p, as_clean_u = -prior * logistic(zp) / p.n, logistic(zu) / u.n
        if clean_risk >= 0:
            gp, gu = as_clean_p - prior * logistic(-zp) / p.n, as_clean_u
        else:
            gp, gu = -as_clean_p, -as_clean_u
        slope = np.append(p.spread(gp, n_words) + u.spread(gu, n_words), gp.sum() + gu.sum())
        slope[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _likelihood_ratio(n_toxic: int, n_others: int) -> Column:
    """How much better two rates explain a word's counts than one; 0 if toxic texts have it no more often."""
    a, b = F.col("in_toxic").cast("double"), F.col("in_others").cast("double")
    share = (a + b) / (n_toxic + n_others)

    def part(seen: Column, n: int) -> Column:
        has = F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0)
        lacks = F.when((seen < n) & (share < 1), (n - seen) * F.log((n - seen) / (n * (1 - share)))).otherwise(0.0)
        return has + lacks

    return F.when(a / n_toxic > b / n_others, 2 * (part(a, n_toxic) + part(b, n_others))).otherwise(0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_toxic: int = FIT_TOXIC,
                 fit_unlabelled: int = FIT_UNLABELLED) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` of 0, 1 or NULL).

    Only rows outside the held-out third take part. The class prior is the share of toxic texts among the
    unlabelled ones: what their use of the most telling words implies, and the share of toxic rows among
    all labels at most. The texts to fit on are chosen by a hash of their id, up to the two limits, and copies
    count once. Without a toxic text, every score is 0.
    """
    ship_package(docs.sparkSession)
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = hashed_sample(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", fit_toxic)
    others = hashed_sample(docs.where(~is_held_out(F.col("doc_id"))).select("doc_id"), "doc_id", fit_unlabelled)
    chosen = toxic.withColumn("toxic", F.lit(True)).union(others.withColumn("toxic", F.lit(False)))

    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [sorted(text_features(t)) for t in batch["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = texts.mapInPandas(split, "toxic boolean, words array<string>").distinct().persist()
    n_texts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not n_texts.get(True) or not n_texts.get(False):
        rows.unpersist()
        return ToxicityModel({}, -50.0)
    in_toxic, in_others = (F.count(F.when(F.col("toxic") == kind, 1)) for kind in (True, False))
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        in_toxic.alias("in_toxic"), in_others.alias("in_others")
    )
    telling = counts.withColumn("ratio", _likelihood_ratio(n_texts[True], n_texts[False]))
    common = F.col("in_toxic") >= MIN_TOXIC_SHARE * n_texts[True]
    telling = telling.where(common & (F.col("ratio") >= MIN_LIKELIHOOD_RATIO)).orderBy(F.desc("ratio"), "word")
    told = telling.limit(MAX_WORDS).select("word", "in_toxic", "in_others").collect()
    words = [r["word"] for r in told]
    if top := told[:PRIOR_WORDS]:
        rates = [sum(r[c] for r in top) / n for c, n in (("in_others", n_texts[False]), ("in_toxic", n_texts[True]))]
        prior = min(prior, rates[0] / rates[1])
    number = {w: i for i, w in enumerate(words)}

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [[number[w] for w in row if w in number] for row in batch["words"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "ids": ids})

    coded = rows.mapInPandas(encode, "toxic boolean, ids array<int>").toPandas()
    rows.unpersist()
    kinds = [[np.array(i, np.int64) for i in coded["ids"][coded["toxic"] == kind]] for kind in (True, False)]
    weights, bias = fit_weights(*kinds, len(words), float(min(max(prior, 0.001), 0.999)))
    return ToxicityModel(dict(zip(words, weights.tolist())), bias)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; NULL and empty texts get the score of a text without known words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that never saw the labels of the held-out third."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, warehouse, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
