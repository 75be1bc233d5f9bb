"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import slices

#: Text bytes and rows whose features are held at once; a row has thousands of features.
BLOCK = {"most": 1 << 19, "rows": 256}


def crc_bucket(key: Column, modulus: int) -> Column:
    """Fixed split of rows: the CRC-32 of the key's text, modulo ``modulus``; null is as empty."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, float]:
    """(text, label) of at most ``most`` labelled documents of each class, chosen by a hash
    of their keys, and class 1's share of all labels. Null keys and labels don't count; of
    several labels of one key the highest holds."""
    known = (
        labels.select(F.col(key).alias("_key"), (F.col(label) > 0).cast("int").alias("_label")).dropna()
        .groupBy("_key").agg(F.max("_label").alias("_label"))
    )
    share = known.agg(F.avg("_label")).first()[0] or 0.0
    order = (F.xxhash64("_key"), "_key")
    chosen = known.filter("_label = 0").orderBy(*order).limit(most).union(known.filter("_label = 1").orderBy(*order).limit(most))
    sample = documents.select(F.col(key), F.col(text)).join(F.broadcast(chosen), F.col(key) == F.col("_key"))
    return sample.select(F.col(text).cast("string").alias("text"), F.col("_label").alias("label")), share


def collected_features(sample: DataFrame, features: Callable[[pa.Array], np.ndarray], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of the sample, computed by the executors; no texts reach the
    driver. Repeated documents could exceed the bound, so ``most`` rows are taken at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", **BLOCK):
                rows = features(batch.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in rows], pa.binary()), batch.column("label")], names=["row", "label"])

    got = sample.mapInArrow(run, "row binary, label int").limit(most).toArrow()
    labels = got["label"].to_numpy() > 0
    rows = np.frombuffer(b"".join(x.as_buffer() for x in got["row"]), np.float16).reshape(-1, width)
    del got
    # Rows arrive in any order; sorting makes the fitted model the same each time.
    order = np.argsort([zlib.crc32(x) for x in rows], kind="stable")
    return rows[order], labels[order].astype(np.float32)


class SparseRows:
    """Rows of mostly zeros: columns and values of the cells that aren't."""

    def __init__(self, columns: list[bytes], values: list[bytes], width: int):
        self.width = width
        self.ends = np.cumsum([0, *(len(x) // 4 for x in columns)])
        self.columns, self.values = np.frombuffer(b"".join(columns), np.uint32), np.frombuffer(b"".join(values), np.float16)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """These rows in full."""
        out = np.zeros((len(rows), self.width), np.float32)
        for i, r in enumerate(rows):
            cells = slice(self.ends[r], self.ends[r + 1])
            out[i, self.columns[cells]] = self.values[cells]
        return out


def collected_sparse(sample: DataFrame, features: Callable[[pa.Array], np.ndarray], width: int, most: int) -> tuple[SparseRows, np.ndarray]:
    """As ``collected_features``, for wide features of which a text has few."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", **BLOCK):
                cells = [(np.flatnonzero(x).astype(np.uint32).tobytes(), x[x != 0].tobytes()) for x in features(batch.column("text")).astype(np.float16)]
                columns, values = zip(*cells)
                yield pa.RecordBatch.from_arrays([pa.array(columns, pa.binary()), pa.array(values, pa.binary()), batch.column("label")], names=["columns", "values", "label"])

    got = sample.mapInArrow(run, "columns binary, values binary, label int").limit(most).toArrow().to_pylist()
    got.sort(key=lambda r: (zlib.crc32(r["columns"] + r["values"]), r["label"]))
    return SparseRows([r["columns"] for r in got], [r["values"] for r in got], width), np.array([r["label"] > 0 for r in got], np.float32)


def scored(documents: DataFrame, score: Callable[[pa.Array], np.ndarray], text: str, keep: tuple[str, ...]) -> DataFrame:
    """Columns ``keep`` of every document and its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text", **BLOCK):
                values = np.clip(score(batch.column("_text")).astype(np.float64), 0, 1)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values)], names=[*batch.schema.names[1:], "_score"])

    kept = "".join(f"`{c}` {t}, " for c, t in documents.select(*keep).dtypes)
    return documents.select(F.col(text).cast("string").alias("_text"), *keep).mapInArrow(run, f"{kept}_score double").withColumnRenamed("_score", "score")
