"""Toxicity by subword-bag embeddings and a linear softmax, trained jointly in numpy.

A text is the bag of the character n-grams of its words, boundaries included, so a misspelt
word shares most of its vectors with the known one. The mean of their embeddings goes into a
softmax of two classes. After training, each n-gram's embedding and the softmax fold into one
number, so scoring a text is a mean over its n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitepulse.llm.labels import SparseRows, collected_sparse, labelled_sample, scored
from sitepulse.llm.words import TOKEN_BYTES, U64, column_bytes, mix, running_sums

BUCKETS = 1 << 14
SIZES = (3, 5)
STEMS = (7, 9)
#: Labelled documents of each class that training reads at most.
SAMPLE = 2500
DIMENSIONS = 8


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each n-gram of each word with its boundaries: ``SIZES`` bytes from
    any place of the word, ``STEMS`` from its start."""
    data, offsets = column_bytes(pc.utf8_lower(column))
    # A blank before each row, and one at the end, bounds the first and last words.
    data = np.insert(data, offsets, 32)
    rows = np.repeat(np.arange(len(column) + 1), np.diff(np.append(offsets, offsets[-1])) + 1)
    blank = ~TOKEN_BYTES[data]
    data = np.where(blank, np.uint8(32), data)
    blanks = np.concatenate([[0], np.cumsum(blank, dtype=np.int32)])
    sums, down = running_sums(data)
    first = np.flatnonzero(blank[:-1] & ~blank[1:])
    out_rows, out_buckets = [], []
    for n in (*SIZES, *STEMS):
        at = np.arange(max(0, len(data) - n + 1)) if n in SIZES else first[first + n <= len(data)]
        # No blank between the ends: the n-gram lies in one word.
        at = at[blanks[at + n - 1] == blanks[at + 1]]
        code = (sums[at + n] - sums[at]) * down[at] + U64(n)
        out_rows.append(rows[at])
        out_buckets.append((mix(code) >> U64(65 - BUCKETS.bit_length())).astype(np.int64))
    return np.concatenate(out_rows), np.concatenate(out_buckets)


def bags(column: pa.Array) -> np.ndarray:
    """A row for each text: 1000 times each bucket's share of its n-grams."""
    rows, buckets = subwords(column)
    counts = np.bincount(rows * BUCKETS + buckets, minlength=len(column) * BUCKETS)[: len(column) * BUCKETS].reshape(-1, BUCKETS)
    return (1000 * counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32)


@dataclass
class SubwordSoftmax:
    """Log-odds of toxicity that each n-gram bucket adds to the mean, and the bias."""

    odds: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: SparseRows, labels: np.ndarray, share: float | None = None, epochs: int = 12, rate: float = 0.02, batch: int = 128, seed: int = 7) -> SubwordSoftmax:
        if not len(rows) or labels.min() == labels.max():
            return cls(np.zeros(BUCKETS, np.float32), 0.0 if not len(rows) else (4.0 if labels[0] else -4.0))
        random = np.random.default_rng(seed)
        embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        softmax = random.normal(0, 0.1, (DIMENSIONS + 1, 2)).astype(np.float32)
        state = [[np.zeros_like(x), np.zeros_like(x)] for x in (embedding, softmax)]
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), batch):
                pick = order[at : at + batch]
                x = rows.dense(pick)
                mean = np.hstack([x @ embedding, np.ones((len(pick), 1), np.float32)])
                raw = mean @ softmax
                error = np.exp(raw - raw.max(1, keepdims=True))
                error /= error.sum(1, keepdims=True)
                error[np.arange(len(pick)), labels[pick].astype(int)] -= 1
                error /= len(pick)
                step += 1
                for value, slope, (first, second) in zip(
                    (embedding, softmax), (x.T @ (error @ softmax[:-1].T), mean.T @ error), state,
                ):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope * slope - second)
                    value -= rate * (1 - epoch / epochs) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        turn = softmax[:, 1] - softmax[:, 0]
        odds = lambda p: np.log(p / (1 - p))
        # The sample may hold more toxic texts than the corpus does.
        shift = 0.0 if share is None else odds(np.clip(share, 1e-6, 1 - 1e-6)) - odds(labels.mean())
        return cls(embedding @ turn[:-1], float(turn[-1] + shift))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic class; a text without words has the bias alone."""
        rows, buckets = subwords(column)
        n = len(column)
        total = np.bincount(rows, self.odds[buckets], n)[:n]
        mean = 1000 * total / np.maximum(1, np.bincount(rows, minlength=n)[:n])
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> SubwordSoftmax:
    """Model of a bounded sample of the labelled documents, ``SAMPLE`` of each class."""
    sample, share = labelled_sample(documents, labels, label, SAMPLE)
    return SubwordSoftmax.fit(*collected_sparse(sample, bags, BUCKETS, 2 * SAMPLE), share)


def score_toxicity(documents: DataFrame, model: SubwordSoftmax, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every document and score, from 0 to 1. Null is as empty; repeated
    texts have equal scores; without labelled documents all scores are 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return scored(documents, lambda column: shared.value.score(column), text, keep)
