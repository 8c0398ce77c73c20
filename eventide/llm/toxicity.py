"""Toxic documents by multiple-instance learning.

Labels are known for documents, not for sentences. A sentence has the
probability p = sigmoid(bias + weights of its features), and a document is toxic
if any of its sentences is: P = 1 - product(1 - p), the noisy-or. Weights are
fitted through P from document labels alone; afterwards the sentence
probabilities show where the offence lies. A sentence without any feature has
p = 0, and sentences of one document with the same features count once, so that a
clean text does not become toxic by its length.

Features are lower-case words and their first four and five letters, so that
inflected insults share weight. The model is fitted on a bounded sample of
labelled documents; every document is scored where it is read, whole.
A null or empty text has no sentence and the score 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.common import ship_package
from eventide.session import materialize

# Labelled documents that the model is fitted on; with fewer, all of them.
TRAINING_DOCUMENTS = 6_000
TOXIC_SCORE = 0.7
OFFENDING_SENTENCE = 0.5
# A feature is kept if documents with it are toxic more often than others and
# the likelihood ratio speaks for it this strongly.
LEAST_EVIDENCE = 18.0
PASSES = 400
PENALTY = 0.002

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w+")
RESULT = "score double, offending array<struct<start:int,end:int,score:double>>"


def word_features(word: str) -> list[str]:
    return [word, f"{word[:4]}-", f"{word[:5]}-"] if len(word) > 5 else [word]


@dataclass
class SentenceModel:
    """Feature weights and bias of one sentence's probability."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        """Summed weight of a word's features; remembered, up to a bounded number of words."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = sum(self.weights.get(x, 0.0) for x in word_features(word.lower()))
            self.known[word] = found
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or of the sentences, and those that offend with their places."""
        heat, offending = 0.0, []  # minus the log of the probability that no sentence is toxic
        met: set[float] = set()  # weights of the sentences counted so far
        for sentence in SENTENCE.finditer(text or ""):
            weight = sum(map(self.word_weight, set(WORD.findall(sentence[0]))))
            if weight == 0:
                continue
            logit = self.bias + weight
            if (rounded := round(weight, 9)) not in met:
                met.add(rounded)
                heat += float(np.logaddexp(0, logit))
            if logit > 0 and (p := 1 / (1 + float(np.exp(-logit)))) >= OFFENDING_SENTENCE:
                offending.append((*sentence.span(), p))
        return -float(np.expm1(-heat)), offending


def text_features(text: str | None) -> set[str]:
    return {x for word in set(WORD.findall((text or "").lower())) for x in word_features(word)}


@F.pandas_udf(T.ArrayType(T.StringType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([list(text_features(text)) for text in texts], dtype=object)


def telling_features(examples: DataFrame) -> list[str]:
    """Features that go with toxic documents by a likelihood-ratio test; ``toxic`` is 0 or 1."""
    counts = examples.select(F.explode(_features("text")).alias("feature"), "toxic").groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k"))
    rate = F.lit(examples.agg(F.avg("toxic")).first()[0])
    n, k = F.col("n"), F.col("k")
    evidence = k * F.log(k / (n * rate)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - rate)))).otherwise(0)
    kept = counts.where((k > n * rate) & (2 * evidence >= LEAST_EVIDENCE))
    return sorted(row.feature for row in kept.select("feature").collect())


def _sentences(names: list[str]):
    """A function that gives the different sets of these features that a text's sentences have."""

    @F.pandas_udf("array<array<int>>")
    def run(texts: pd.Series) -> pd.Series:
        index = {name: i for i, name in enumerate(names)}

        def one(text: str | None) -> list[tuple[int, ...]]:
            found = (text_features(sentence) & index.keys() for sentence in SENTENCE.findall(text or ""))
            return sorted({tuple(sorted(index[x] for x in features)) for features in found if features})

        return pd.Series([one(text) for text in texts], dtype=object)

    return run


def fit(examples: DataFrame) -> SentenceModel:
    """Fit sentence weights from document labels by ascent on the noisy-or likelihood.

    ``examples`` has a text and a label ``toxic`` a row. The driver gets the numbers
    of the telling features in each sentence, never a text. Without labelled
    documents of both kinds every score is 0.
    """
    ship_package(examples.sparkSession)
    examples = materialize(examples.select("text", (F.col("toxic") != 0).cast("int").alias("toxic")), "labelled-texts")
    if examples.select("toxic").distinct().count() < 2:
        return SentenceModel({}, -12.0)
    names = telling_features(examples)
    found = examples.select("toxic", _sentences(names)("text").alias("sentences")).collect()
    toxic = np.array([row.toxic for row in found], dtype=bool)
    owner, rows, columns = [], [], []
    for document, row in enumerate(found):
        for features in row.sentences:
            rows += [len(owner)] * len(features)
            columns += features
            owner.append(document)
    owner, rows, columns = np.array(owner, int), np.array(rows, int), np.array(columns, int)
    weights, bias = np.full(len(names), 1.0), -5.0
    squares, bias_squares = np.full(len(names), 1e-6), 1e-6
    for _ in range(PASSES):
        logits = bias + np.bincount(rows, weights[columns], len(owner))
        p = 1 / (1 + np.exp(-logits))
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, logits), len(toxic)))
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = pull[owner] * p / len(toxic)
        up = np.bincount(columns, slope[rows], len(names)) - PENALTY * weights / len(toxic)
        squares += up**2
        weights += 0.3 * up / np.sqrt(squares)
        bias_squares += slope.sum() ** 2
        bias += 0.3 * slope.sum() / np.sqrt(bias_squares)
    return SentenceModel(dict(zip(names, weights.tolist())), float(bias))


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a third, by the id's checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train(documents: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit on up to TRAINING_DOCUMENTS labelled documents, drawn by a hash of the id."""
    sample = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    # The sample's size is fixed above, so it may be broadcast. Of rows with one id, the least text counts.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample.distinct()), "doc_id")
    return fit(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))


def with_toxicity(documents: DataFrame, model: SentenceModel, out: str = "toxicity") -> DataFrame:
    """``documents`` with a struct of the score and the offending sentences' places."""
    ship_package(documents.sparkSession)
    weights, bias = model.weights, model.bias

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        scorer = SentenceModel(weights, bias)
        found = [scorer.score(text) for text in texts]
        spans = [[{"start": a, "end": b, "score": p} for a, b, p in x] for _, x in found]
        return pd.DataFrame({"score": [x for x, _ in found], "offending": pd.Series(spans, dtype=object)})

    return documents.withColumn(out, run(documents["text"]))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, prediction and offending sentences of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxicity.offending",
    )


def without_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not predicted toxic, by the labels in ``data_dir``."""
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(documents, model, "__toxicity")
    return scored.where(F.col("__toxicity.score") < TOXIC_SCORE).select(*[F.col(f"`{c}`") for c in documents.columns])
