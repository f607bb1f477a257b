"""Toxicity classification with a classifier chain.

Categories are predicted in order. Each category has a linear model over the words of a text, and
later models also see the probabilities of the categories before them. So that a later model learns
from probabilities as good as those it will meet, it is trained with out-of-fold predictions: every
training text is scored by a model that has not seen it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table, saved

#: The models are fitted on about this many labelled texts at most, half of them toxic if there are enough.
SAMPLE = 8_000
FEATURES = 1 << 18
FOLDS = 3
#: Letters of a word's beginning that count as a feature too, to recognise inflected forms.
STEMS = (4, 5)
STEPS, RATE, SPARSITY = 80, 0.3, 1e-4
THRESHOLD = 0.5
#: Words whose features a worker keeps before it starts anew.
KEPT_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")


@dataclass
class WordFeatures:
    """Numbers of the features of a text's distinct words."""

    known: dict[str, bytes] = field(default_factory=dict)

    def of(self, text: str | None) -> np.ndarray:
        words = set(WORD.findall((text or "").lower()))
        if unseen := words.difference(self.known):
            if len(self.known) > KEPT_WORDS:
                self.known, unseen = {}, words
            self.known.update((w, self._features(w)) for w in unseen)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    @staticmethod
    def _features(word: str) -> bytes:
        names = [word, *(f"{n}:{word[:n]}" for n in STEMS if len(word) >= n)]
        return np.array([zlib.crc32(x.encode("utf-8", "replace")) % FEATURES for x in names],
                        np.int32).tobytes()


@dataclass
class LinearModel:
    """Weights of words, of earlier categories' probabilities, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def predict(self, features: np.ndarray, earlier: list[float]) -> float:
        return float(_logistic(self.words[features].sum() + self.earlier @ earlier + self.constant))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(texts: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression by adaptive gradient steps that keep useless word weights at zero."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.concatenate([*texts, np.empty(0, np.int32)])
    words, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    dense = np.column_stack([earlier, np.ones(len(texts))])
    weights, dense_seen = np.zeros(dense.shape[1]), np.full(dense.shape[1], 1e-8)
    for _ in range(STEPS):
        score = np.bincount(row, words[feature], len(texts)) + dense @ weights
        error = (_logistic(score) - labels) / len(texts)
        slope = np.bincount(feature, error[row], FEATURES)
        seen += slope ** 2
        rate = RATE / np.sqrt(seen)
        words -= rate * slope
        words = np.sign(words) * np.maximum(np.abs(words) - rate * SPARSITY, 0)
        slope = error @ dense
        dense_seen += slope ** 2
        weights -= RATE * slope / np.sqrt(dense_seen)
    return LinearModel(words.astype(np.float32), weights[:-1], float(weights[-1]))


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, folds: np.ndarray) -> list[LinearModel]:
    """Fit one model for each column of ``labels``; ``folds`` says which texts are held out together."""
    models, earlier = [], np.empty((len(texts), 0))
    for column in labels.T:
        models.append(fit_linear(texts, earlier, column))
        if len(models) == labels.shape[1]:
            break
        unseen = np.empty(len(texts))
        for fold in range(FOLDS):
            learn, score = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
            model = fit_linear([texts[k] for k in learn], earlier[learn], column[learn])
            unseen[score] = [model.predict(texts[k], earlier[k]) for k in score]
        earlier = np.column_stack([earlier, unseen])
    return models


def training_sample(texts: DataFrame, labels: DataFrame, category: str, size: int = SAMPLE) -> DataFrame:
    """About ``size`` rows of ``texts`` (``id, text``) with ``labels`` (``id`` and 0/1 categories).

    Rows are chosen by hash of the id, as many with ``category`` as without if there are enough.
    Rows with a null label are not used; of repeated ids one row is.
    """
    labels = labels.dropna().dropDuplicates(["id"])
    counts = {r[category]: r["count"] for r in labels.groupBy(category).count().collect()}
    chance = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.coalesce(*[F.when(F.col(category) == value, F.lit(size / 2 / n))
                          for value, n in counts.items()], F.lit(0.0))
    chosen = saved(labels.where(chance < wanted), "labelled-sample")
    return texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])


def train(sample: DataFrame, categories: list[str]) -> list[LinearModel]:
    """Fit a chain to a bounded ``sample`` with ``id, text`` and the columns ``categories``."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("fold"), batch.column("labels"),
                 pa.array([known.of(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))],
                names=["fold", "labels", "features"])
    rows = sample.orderBy("id").select(
        F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold"),
        F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"), "text"
    ).mapInArrow(features, "fold long, labels array<double>, features array<int>").toArrow()
    if not rows.num_rows:
        return []
    return fit_chain([x.values.to_numpy() for x in rows["features"]],
                     np.array(rows["labels"].to_pylist()), rows["fold"].to_numpy())


def predict(texts: DataFrame, models: list[LinearModel], categories: list[str]) -> DataFrame:
    """The probability of every category for ``id, text``: ``id, p_<category>``; null without models."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chain = WordFeatures(), shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                features, found = known.of(text.as_py()), []
                for model in chain:
                    found.append(model.predict(features, found))
                rows.append(found or [None] * len(categories))
            columns = zip(*rows) if rows else [()] * len(categories)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.float64()) for c in columns]],
                names=["id", *[f"p_{c}" for c in categories]])
    types = [f"id {texts.schema['id'].dataType.simpleString()}", *[f"p_{c} double" for c in categories]]
    return texts.select("id", "text").mapInArrow(score, ", ".join(types))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``: ``doc_id, p_low_quality, p_toxic, toxic``.

    The chain has the categories that ``labels`` has: texts of low quality, then toxic texts. A null
    or empty text has no words and gets the probability of such a text. Repeated rows are judged one
    by one. Without any labels all probabilities are null and nothing is toxic.
    """
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ["low_quality", "toxic"]
    models = train(training_sample(docs, labels, "toxic"), categories)
    return predict(docs, models, categories).select(
        F.col("id").alias("doc_id"), "p_low_quality", "p_toxic",
        F.coalesce(F.col("p_toxic") >= THRESHOLD, F.lit(False)).alias("toxic"))
