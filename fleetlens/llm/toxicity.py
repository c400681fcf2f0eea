"""Toxicity scores from a subword-bag classifier trained on labelled documents.

A word's vector is the mean of the vectors of its character n-grams and of the
word itself, a document's vector the mean of its words' vectors (and of a few
neutral ones, so that one odd word doesn't decide a short text), and a linear
softmax turns it into the probability of the toxic class.  Vectors and softmax
are trained jointly.  A misspelt word shares most n-grams with the word it
stands for, and so most of its vector.

Training runs in numpy on a bounded sample of labelled documents.  After
training, vectors and softmax collapse into one number per n-gram bucket
(1 MB), which goes to the executors; every document is then scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table

WORD = re.compile(r"\w+")
BUCKETS = 1 << 18
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7
CACHED_WORDS = 400_000
NEUTRAL_WORDS = 20


def subwords(word: str, shortest: int = 3, longest: int = 5) -> list[int]:
    """Hash buckets of the word and of its character n-grams, with its ends marked."""
    marked = f"<{word}>"
    grams = {marked[i:i + n] for n in range(shortest, longest + 1) for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(g.encode()) % BUCKETS for g in sorted(grams)]


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class SubwordClassifier:
    """Trained weights: one number per n-gram bucket, and the bias."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, dtype=np.float32))
    bias: float = 0.0

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """Probability of the toxic class for each whole text; the bias alone decides for texts without words."""
        weights = self.weights

        class WordScores(dict):
            def __missing__(self, word: str) -> float:
                score = self[word] = float(weights[subwords(word)].mean())
                return score

        scores, out = WordScores(), np.empty(len(texts))
        for i, text in enumerate(texts):
            words = words_of(text)
            out[i] = self.bias + sum(map(scores.__getitem__, words)) / (len(words) + NEUTRAL_WORDS)
            if len(scores) > CACHED_WORDS:
                scores.clear()
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


class _WeightedSum:
    """Sums rows of a matrix per group with a share for each row, and the transposed step for gradients."""

    def __init__(self, groups: np.ndarray, items: np.ndarray, shares: np.ndarray, n_groups: int, n_items: int):
        order, shares = np.argsort(items, kind="stable"), shares.astype(np.float32)[:, None]
        self.forward = (items, groups, shares, n_groups)
        self.backward = (groups[order], items[order], shares[order], n_items)

    @staticmethod
    def _sum(values: np.ndarray, take: np.ndarray, group: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, values.shape[1]), dtype=np.float32)
        if len(group):
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            out[group[starts]] = np.add.reduceat(values[take] * share, starts)
        return out

    def up(self, values: np.ndarray) -> np.ndarray:
        return self._sum(values, *self.forward)

    def down(self, gradient: np.ndarray) -> np.ndarray:
        return self._sum(gradient, *self.backward)

    def energy(self, weights: np.ndarray) -> np.ndarray:
        """For each item the sum of its squared shares, weighted by group."""
        take, group, share, n = self.backward
        return self._sum(weights, take, group, share ** 2, n)


def train(texts: list[str | None], toxic: np.ndarray, dimensions: int = 4, epochs: int = 150, rate: float = 0.2,
          momentum: float = 0.9, decay: float = 1e-4, min_texts: int = 5, seed: int = 1) -> SubwordClassifier:
    """Fits vectors and softmax jointly to whole texts with 0/1 labels, by gradient descent with momentum.

    Both classes weigh the same.  Words in fewer than ``min_texts`` texts teach
    nothing.  Each bucket's step is scaled by how much the texts use it, with a
    floor that keeps rare buckets from fitting noise.  With one class or no
    text at all nothing can be learned, and the classifier answers with the
    share of toxic labels (one half without labels).
    """
    toxic = np.asarray(toxic, dtype=np.float32)
    bags = [Counter(words_of(t)) for t in texts]
    seen = Counter(w for bag in bags for w in bag)
    vocabulary = {w: i for i, w in enumerate(w for w, n in seen.items() if n >= min_texts)}
    if not vocabulary or toxic.min() == toxic.max():
        share = float(np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3))
        return SubwordClassifier(bias=float(np.log(share / (1 - share))))
    pairs = np.fromiter(((i, vocabulary[w], n / (bag.total() + NEUTRAL_WORDS))
                         for i, bag in enumerate(bags) for w, n in bag.items() if w in vocabulary), dtype="i4,i4,f4")
    del bags, seen
    in_texts = _WeightedSum(pairs["f0"], pairs["f1"], pairs["f2"], len(texts), len(vocabulary))
    grams = [subwords(w) for w in vocabulary]
    sizes = np.array([len(g) for g in grams])
    in_words = _WeightedSum(np.repeat(np.arange(len(grams)), sizes), np.concatenate(grams), np.repeat(1 / sizes, sizes),
                            len(grams), BUCKETS)
    target = np.stack([1 - toxic, toxic], axis=1)
    weight = (target / target.sum(axis=0) / 2).sum(axis=1, keepdims=True)
    energy = in_words.energy(in_texts.energy(weight))
    step = 1 / np.sqrt(energy + np.quantile(energy[energy > 0], 0.99))

    def up(values: np.ndarray) -> np.ndarray:
        return in_texts.up(in_words.up(values * step))

    def down(gradient: np.ndarray) -> np.ndarray:
        return in_words.down(in_texts.down(gradient)) * step

    rng = np.random.default_rng(seed)
    steepest, size = rng.normal(size=(BUCKETS, 1)).astype(np.float32), 1.0
    for _ in range(6):
        steepest = down(weight * up(steepest))
        size = float(np.linalg.norm(steepest))
        steepest /= size
    scale = 2 / np.sqrt(size)
    vectors = (rng.normal(size=(BUCKETS, dimensions)) * 0.001 * (energy > 0)).astype(np.float32)
    softmax = rng.normal(size=(dimensions, 2)).astype(np.float32)
    softmax /= np.linalg.norm(softmax[:, 1] - softmax[:, 0])
    bias = np.zeros(2, dtype=np.float32)
    parameters, rates = (vectors, softmax, bias), (rate, rate / 40, rate / 4)
    moves = [np.zeros_like(p) for p in parameters]
    for _ in range(epochs):
        pooled = up(vectors) * scale
        logits = pooled @ softmax + bias
        likely = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (likely / likely.sum(axis=1, keepdims=True) - target) * weight
        gradients = (down(error @ softmax.T * scale) + decay * vectors, pooled.T @ error, error.sum(axis=0))
        for value, gradient, move, r in zip(parameters, gradients, moves, rates):
            move *= momentum
            move += gradient
            value -= r * move
    return SubwordClassifier(((vectors * step) @ (softmax[:, 1] - softmax[:, 0]) * scale).astype(np.float32),
                             float(bias[1] - bias[0]))


def held_out(id_column: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> SubwordClassifier:
    """Trains on at most ``per_class`` documents of each class, chosen by a hash of their ids.

    Held-out documents, NULL texts and rows without a 0/1 label take no part.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").where("text is not null").join(chosen[0].union(chosen[1]), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "toxic", "text"])
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def toxicity(text: Column | str, classifier: SubwordClassifier) -> Column:
    """Probability from 0 to 1 that the text is toxic; NULL counts as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(classifier.probabilities(texts))

    return score(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are."""
    return docs.where(toxicity(docs["text"], learn(docs, labels)) < threshold)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, with a mark on those held out from training."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text")
    classifier = learn(docs, corpus_table(spark, root, "labels", "doc_id", "toxic"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity("text", classifier).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
