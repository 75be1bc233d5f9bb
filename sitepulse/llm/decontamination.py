"""Benchmark decontamination: passages of evaluation items found in documents.

An item's windows are its runs of ``WINDOW`` words; an item of fewer words is one window. A
document holds a window only if it holds every shingle of it, so one necessary shingle is
enough to find all candidates: of each window, the one that the documents hold least often.
A shingle found in a document fixes where the window would start (position) and whether it
fits into the text (length); the words there are then compared in full.

The benchmark is the small, stated side. Its windows are read by every task in blocks of a
fixed size, one pass over the documents for each block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import LETTER_BYTES, Words, mix, slices

WINDOW = 10
SHINGLE = 4
#: Windows that one pass looks for; each takes about 40 bytes of a task's memory.
WINDOWS_PER_PASS = 1_000_000
_STEP = np.uint64(0xA24BAED4963EE407)


def _runs(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each start."""
    out = np.full(len(starts), size, np.uint64)
    for j in range(size):
        out = out * _STEP + hashes[starts + j]
    return mix(out)


def _starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``size`` words start, and the row of each."""
    many = np.maximum(words.counts - size + 1, 0)
    rows = np.repeat(np.arange(len(many)), many)
    return np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many) + words.first[rows], rows


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct (item, window, size, shingles): hashes of a window and of its shingles in
    order; shingles are as long as the window if that is shorter than ``SHINGLE`` words.
    Items without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1), LETTER_BYTES)
            for size in range(1, WINDOW + 1):
                starts, rows = _starts(words, size)
                if size < WINDOW:
                    keep = words.counts[rows] == size
                    starts, rows = starts[keep], rows[keep]
                if not len(starts):
                    continue
                short = min(SHINGLE, size)
                shingles = np.stack([_runs(words.hashes, starts + j, short) for j in range(size - short + 1)], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(_runs(words.hashes, starts, size).view(np.int64)), pa.array(np.full(len(rows), size, np.int32)), pa.array(list(shingles.view(np.int64)), pa.list_(pa.int64()))],
                    names=["item", "window", "size", "shingles"],
                )

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "item string, window long, size int, shingles array<long>").distinct()


def _counted(documents: DataFrame, wanted: np.ndarray, sizes: list[int], text: str) -> dict[int, int]:
    """How often the documents hold each wanted shingle, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for whole in batches:
            for batch in slices(whole, text):
                words = Words(batch.column(0), LETTER_BYTES)
                for size in sizes:
                    at = _find(wanted, _runs(words.hashes, _starts(words, size)[0], size))
                    total += np.bincount(at[at >= 0], minlength=len(wanted))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some].view(np.int64)), pa.array(total[some])], names=["shingle", "n"])

    found = documents.select(F.col(text).cast("string").alias(text)).mapInArrow(run, "shingle long, n long")
    return dict(map(tuple, found.groupBy("shingle").agg(F.sum("n")).collect()))


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted table, or -1. A bitmap of the table's leading bits
    answers for most values that are not in it."""
    if not len(table):
        return np.full(len(values), -1)
    shift = np.uint64(64 - 20)
    marks = np.zeros(1 << 20, bool)
    marks[table >> shift] = True
    out = np.full(len(values), -1)
    maybe = np.flatnonzero(marks[values >> shift])
    at = np.minimum(np.searchsorted(table, values[maybe]), len(table) - 1)
    out[maybe] = np.where(table[at] == values[maybe], at, -1)
    return out



class Index:
    """Windows of one pass, looked up by the shingle of each that documents hold least often."""

    def __init__(self, windows: pa.Table, counts: dict[int, int]):
        shingles = windows["shingles"].to_pylist()
        rarest = [min(range(len(x)), key=lambda i: (counts.get(x[i], 0), x[i])) for x in shingles]
        tokens = np.array([x[i] for x, i in zip(shingles, rarest)], np.int64).view(np.uint64)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.first, self.many = np.unique(tokens[order], return_index=True, return_counts=True)
        self.offsets = np.array(rarest, np.int64)[order]
        self.sizes = windows["size"].to_numpy()[order]
        self.windows = windows["window"].to_numpy()[order].view(np.uint64)
        self.items = np.array(windows["item"].to_pylist(), object)[order]
        self.shingle_sizes = sorted({min(SHINGLE, int(n)) for n in np.unique(self.sizes)})

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurring windows: (row, first word, entry of the index)."""
        rows, starts, entries = [], [], []
        for size in self.shingle_sizes:
            at, row = _starts(words, size)
            token = _find(self.tokens, _runs(words.hashes, at, size))
            hit = np.flatnonzero(token >= 0)
            token, many = token[hit], self.many[token[hit]]
            entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.first[token], many)
            at, row = np.repeat(at[hit], many) - self.offsets[entry], np.repeat(row[hit], many)
            fits = (np.minimum(self.sizes[entry], SHINGLE) == size) & (at >= words.first[row]) & (at + self.sizes[entry] <= words.first[row + 1])
            at, row, entry = at[fits], row[fits], entry[fits]
            for n in np.unique(self.sizes[entry]):
                same = np.flatnonzero(self.sizes[entry] == n)
                same = same[_runs(words.hashes, at[same], int(n)) == self.windows[entry[same]]]
                rows.append(row[same]), starts.append(at[same]), entries.append(entry[same])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *rows]), np.concatenate([none, *starts]), np.concatenate([none, *entries])


def _search(index: Index, columns: int):
    """Adds one pass's findings to the columns n_words, spans and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text"):
                words = Words(batch.column("_text"), LETTER_BYTES)
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                row, start, entry = index.find(words)
                for r in np.unique(row):
                    mine = row == r
                    edges = np.zeros(words.counts[r] + 1, np.int64)
                    begin = start[mine] - words.first[r]
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + index.sizes[entry[mine]], -1)
                    for s in spans[r]:
                        edges[s["start"]] += 1
                        edges[s["start"] + s["length"]] -= 1
                    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
                    spans[r] = [{"start": int(a), "length": int(b - a)} for a, b in turns.reshape(-1, 2)]
                    items[r] = sorted({*items[r], *index.items[entry[mine]]})
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:columns], pa.array(words.counts.astype(np.int64)), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                    names=[*batch.schema.names[:columns], "n_words", "spans", "items"],
                )

    return run


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Columns ``keep`` of every document with n_words, spans (maximal runs of words inside
    occurring windows: start, length) and items (ids of the items they are from, sorted as
    strings).

    Null and empty texts have no words and no spans. Repeated rows are judged alike. An item
    without words occurs nowhere; with an empty benchmark every document is clean."""
    windows = benchmark_windows(items, item_id, item_text).persist()
    passes = -(-windows.count() // WINDOWS_PER_PASS) or 1
    kept = ", ".join(f"`{c}` {t}" for c, t in documents.select(*keep).dtypes)
    found = documents.select(*keep, F.col(text).cast("string").alias("_text"), F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    for i in range(passes):
        part = windows.filter(F.pmod("window", F.lit(passes)) == i).toArrow()
        tokens = np.unique(np.array([x for xs in part["shingles"].to_pylist() for x in xs], np.int64).view(np.uint64))
        sizes = sorted({min(SHINGLE, n) for n in part["size"].to_pylist()})
        index = Index(part, _counted(documents, tokens, sizes, text) if len(tokens) else {})
        last = i == passes - 1
        # Only a further pass needs the text again.
        columns = len(keep) + (not last)
        found = found.mapInArrow(_search(index, columns), f"{kept}, {'' if last else '_text string, '}n_words long, spans array<struct<start:int,length:int>>, items array<string>")
    windows.unpersist()
    return found
