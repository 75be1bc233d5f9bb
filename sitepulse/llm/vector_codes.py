"""Compression of vectors to a few bytes: each part of a vector becomes the number of the
nearest entry of a learned codebook.

Components are whole numbers, and a dimension holds few different ones. So for each dimension
the squared differences of its distinct values to all entries are tabulated once per batch;
the distances of a part are then rows of these tables, gathered by the values' dictionary
codes and added up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.scratch import Scratch
from sitepulse.operators.ranges import small

#: Steps of a component between two whole numbers of its scale.
STEPS = 1024
#: Rows whose distances to all entries are held at once.
ROWS = 2048


@dataclass
class Codebooks:
    """``entries[part, entry, position]``: whole numbers."""

    entries: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part of every vector (the lower one of two equally near) and
        its squared distance, both as [vector, part]."""
        parts, _, width = self.entries.shape
        codes, distances = np.zeros((len(vectors), parts), np.int64), np.zeros((len(vectors), parts), np.int64)
        for part in range(parts):
            tables, indices = [], []
            for position in range(width):
                values = pa.array(vectors[:, part * width + position]).dictionary_encode()
                differences = values.dictionary.to_numpy()[:, None] - self.entries[part, :, position]
                tables.append(differences * differences)
                indices.append(values.indices.to_numpy())
            # The sum of the largest differences tells whether half as wide numbers will do.
            kind = np.int32 if sum(int(t.max()) for t in tables) < 1 << 31 else np.int64
            tables = [t.astype(kind) for t in tables]
            for at in range(0, len(vectors), ROWS):
                total = tables[0][indices[0][at : at + ROWS]]
                for table, index in zip(tables[1:], indices[1:]):
                    total += table[index[at : at + ROWS]]
                best = total.argmin(axis=1)
                codes[at : at + ROWS, part], distances[at : at + ROWS, part] = best, total[np.arange(len(best)), best]
        return codes, distances


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Rows of floor(STEPS * x) of a column of lists of one length without nulls."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(len(column), -1)


def usable(vector: str):
    """Whether a vector is there and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks of (key, vector) rows; None without rows. The first ``entries`` vectors by key
    are the start. Each round moves every entry to the mean, rounded down, of the parts nearest
    to it; entries without any stay. The driver holds the codebooks alone."""
    first = vectors.orderBy("key", "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return None
    start = whole_numbers(first["vector"].combine_chunks())
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy())
    width = books.entries.shape[2]
    sums = [f"s{i}" for i in range(width)]
    fields = "part int, entry int, n long, " + ", ".join(f"{s} long" for s in sums)
    for _ in range(rounds):
        total = vectors.select("vector").mapInArrow(_sums(books), fields).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)])
        for row in total.toArrow().to_pylist():
            books.entries[row["part"], row["entry"]] = [row[s] // row["n"] for s in sums]
    return books


def _sums(books: Codebooks):
    """Number and sums of the parts nearest to each entry, one row per entry and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"))
            codes, _ = books.nearest(vectors)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                found, first = np.unique(codes[order, part], return_index=True)
                if len(found):
                    rows = part * entries + found
                    totals[rows, 0] += np.diff([*first, len(order)])
                    totals[rows, 1:] += np.add.reduceat(vectors[order, part * width : (part + 1) * width], first)
        used = np.flatnonzero(totals[:, 0])
        columns = [pa.array((used // entries).astype(np.int32)), pa.array((used % entries).astype(np.int32)), *map(pa.array, totals[used].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", *[f"s{i}" for i in range(width)]])

    return run


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks | None]:
    """(key, label, codes, error, label_error) of every usable vector, and the codebooks:
    ``codes`` has a byte for each part, ``error`` is the squared distance to the entries, and
    ``label_error`` its sum over all vectors of the same label (NULL is a label too).

    Vectors that are NULL or hold NULL, NaN or infinite components are left out, as are those
    of another length than the first one's. Components are smaller than 2**18. Repeated rows
    and keys count as often as they occur; an empty table gives an empty one."""
    scratch = Scratch(table.sparkSession, "vector-codes")
    rows = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).filter(usable("vector"))
    first = rows.orderBy("key", "vector").select(F.size("vector")).first()
    rows = rows.filter(F.size("vector") == (first[0] if first else 0))
    books = fit_codebooks(rows, parts, entries, rounds)
    kinds = dict(rows.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = books.nearest(whole_numbers(batch.column("vector")))
            packed = pa.array([x.tobytes() for x in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed, pa.array(distances.sum(axis=1))], names=["key", "label", "codes", "error"])

    coded = scratch.keep("codes", rows.mapInArrow(run, f"key {kinds['key']}, label {kinds['label']}, codes binary, error long"))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    result = coded.join(small(errors), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
    return result.withColumnsRenamed({"key": key, "label": label}), books
