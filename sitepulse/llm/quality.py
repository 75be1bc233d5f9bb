"""Text quality by the votes of similar labelled documents.

A text is a bag of byte trigrams and of marks for repeated words. Latent-semantic analysis of
a bounded sample of labelled documents gives short vectors; every document is compared with
all of them by exact cosine products in blocks, and the labels of its nearest neighbours vote
with their similarity as weight."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitepulse.llm.labels import collected_features, labelled_sample, scored
from sitepulse.llm.words import LOWER, Words, column_bytes

TERMS = 2048
#: Labelled documents of each class in a model at most, dimensions of their vectors, voters.
SAMPLE = 2500
DIMENSIONS = 48
NEIGHBOURS = 15


def term_weights(column: pa.Array) -> np.ndarray:
    """A row for each text: the logarithms of its term counts over its length. The last two
    terms count words equal to the one before and to the one before that."""
    data, offsets = column_bytes(column)
    data = LOWER[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    code = ((data[:-2] << 16) | (data[1:-1] << 8) | data[2:]) * np.uint32(2654435761) >> np.uint32(10)
    inside = rows[:-2] == rows[2:] if len(rows) > 2 else np.zeros(0, bool)
    cells = rows[:-2][inside] * TERMS + code[: len(inside)][inside] % (TERMS - 2)
    counts = np.bincount(cells, minlength=len(column) * TERMS).reshape(-1, TERMS).astype(np.float32)
    words = Words(column)
    owner = np.repeat(np.arange(len(column)), words.counts)
    for back in (1, 2):
        same = (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
        counts[:, TERMS - back] = 5 * np.bincount(owner[back:][same], minlength=len(column))
    share = counts / np.maximum(1, np.diff(offsets))[:, None]
    return np.log1p(1000 * share)


@dataclass
class NeighbourVotes:
    """Labelled vectors and the projection that gives them."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> NeighbourVotes:
        rows = rows.astype(np.float32)
        weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype(np.float32) + 0.1
        rows *= weights
        rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
        _, vectors = np.linalg.eigh(rows.T @ rows)
        projection = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS])
        return cls(weights, projection, cls.unit(rows @ projection), labels)

    @staticmethod
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, column: pa.Array) -> np.ndarray:
        """Weighted share of good neighbours; texts without any term get the sample's share."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(column), prior, np.float32)
        if not len(self.labels):
            return out
        terms = term_weights(column)
        for at in range(0, len(out), 256):
            queries = self.unit((terms[at : at + 256] * self.weights) @ self.projection)
            close = queries @ self.vectors.T
            k = min(NEIGHBOURS, close.shape[1])
            near = np.argpartition(close, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(close, near, 1), 0) ** 4
            total = votes.sum(1)
            some = total > 0
            out[at : at + 256][some] = (votes * self.labels[near]).sum(1)[some] / total[some]
        return out


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourVotes:
    """Model of a bounded sample of the labelled documents, ``SAMPLE`` of each class."""
    sample, _ = labelled_sample(documents, labels, label, SAMPLE)
    return NeighbourVotes.fit(*collected_features(sample, term_weights, TERMS, 2 * SAMPLE))


def score_quality(documents: DataFrame, model: NeighbourVotes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every document and score, from 0 to 1. Null is as empty; repeated
    texts have equal scores; without labelled documents all scores are 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return scored(documents, lambda column: shared.value.score(column), text, keep)
