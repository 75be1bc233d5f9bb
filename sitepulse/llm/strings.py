"""Removal of long byte strings that also occur elsewhere, by sorted suffixes.

Every string of ``LENGTH`` bytes holds an anchor: the place whose next ``ANCHOR`` bytes have
the least hash among the places where they fit into it. Equal strings have their anchors at
the same place, so only anchors that occur twice or more are looked at. Tasks get the bytes
around them by the anchor's hash and sort them as suffixes, once forwards from the anchor and
once backwards: first by a few leading words (multikey), then, where long prefixes agree, as a
blind trie, which reads only the word at which a group branches. The common prefixes of
neighbours in both orders tell for every string around an anchor whether it occurs again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.jaccard import row_hash
from sitepulse.llm.scratch import Scratch
from sitepulse.llm.words import U64, column_bytes, mix, running_sums, slices

LENGTH = 400
ANCHOR = 128
#: Bytes on each side of an anchor that its strings can reach.
REACH = LENGTH - ANCHOR
SHALLOW = 2
#: Cells that are compared at once.
CELLS = 4_000_000


def _slide(x: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` of each run of ``width`` values."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, fill, U64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of one text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    sums, down = running_sums(data)
    n = len(data) - ANCHOR + 1
    hashes = mix((sums[ANCHOR:] - sums[:n]) * down[:n])
    least = _slide(hashes, REACH + 1, np.minimum, 2**64 - 1)
    # A place is an anchor if it has the least hash of some string around it.
    padded = np.concatenate([np.zeros(REACH, U64), least, np.zeros(REACH, U64)])
    at = np.flatnonzero(_slide(padded, REACH + 1, np.maximum, 0) == hashes)
    return at, hashes[at]


def suffix_order(group: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Order of the rows by group and then by their words, deep-shallow."""
    order = np.lexsort((*words[:, :SHALLOW].T[::-1], group))
    change = np.concatenate([[True], (group[order][1:] != group[order][:-1]) | (words[order[1:], :SHALLOW] != words[order[:-1], :SHALLOW]).any(1)]) if len(order) else np.zeros(0, bool)
    at = np.arange(len(order))
    while True:
        run = np.cumsum(change) - 1
        size = np.bincount(run)
        open_ = size[run] > 1
        at, run = at[open_], run[open_]
        if not len(at):
            return order
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        run = np.cumsum(np.diff(run, prepend=-1) != 0) - 1
        rows = order[at]
        branch = np.empty(len(at), np.int64)
        step = max(1, CELLS // words.shape[1])
        for i in range(0, len(at), step):
            differs = words[rows[i : i + step]] != words[rows[starts[run[i : i + step]]]]
            branch[i : i + step] = np.where(differs.any(1), differs.argmax(1), words.shape[1])
        branch = np.minimum.reduceat(branch, starts)[run]
        # Groups without a branch hold equal rows.
        left = branch < words.shape[1]
        at, run, rows, branch = at[left], run[left], rows[left], branch[left]
        if not len(at):
            return order
        key = words[rows, branch]
        move = np.lexsort((key, run))
        order[at] = rows[move]
        change = np.concatenate([[True], (run[1:] != run[:-1]) | (key[move][1:] != key[move][:-1])])


def _common(group: np.ndarray, side: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and bytes that each suffix shares with the one before (-1: another group)."""
    order = suffix_order(group, side.view(">u8").astype(U64))
    shared = np.full(len(order), -1, np.int64)
    for i in range(1, len(order), 16_384):
        a, b = order[i - 1 : i + 16_383], order[i : i + 16_384]
        a = a[: len(b)]
        differs = side[a] != side[b]
        same = np.where(differs.any(1), differs.argmax(1), side.shape[1])
        same = np.minimum(same, np.minimum(lengths[a], lengths[b]))
        shared[i : i + len(b)] = np.where(group[a] == group[b], same, -1)
    return order, shared


def repeated_offsets(group: np.ndarray, left: np.ndarray, left_n: np.ndarray, right: np.ndarray, right_n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each number of bytes before the anchor: the rows whose string occurs in another row.

    ``left`` has the bytes before each anchor backwards, ``right`` those after it; a text may
    end earlier, after left_n and right_n bytes."""
    (left_order, left_shared), (right_order, right_shared) = _common(group, left, left_n), _common(group, right, right_n)
    index = np.arange(len(group))
    # How much each row shares with its closest neighbour in each order.
    most_left, most_right = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    for order, shared, most in ((left_order, left_shared, most_left), (right_order, right_shared, most_right)):
        most[order] = np.maximum(shared, np.append(shared[1:], -1))
    for before in range(REACH + 1):
        after = REACH - before
        fits = np.flatnonzero((most_left >= before) & (most_right >= after))
        if len(fits) < 2:
            continue
        code = np.zeros(len(fits), np.int64)
        for order, shared, need in ((left_order, left_shared, before), (right_order, right_shared, after)):
            same = np.empty(len(group), np.int64)
            # Neighbours that share enough are in one class, named by its first place.
            same[order] = np.maximum.accumulate(np.where(shared < need, index, 0))
            code = code * len(group) + same[fits]
        by_code = np.argsort(code)
        equal = code[by_code][1:] == code[by_code][:-1]
        again = np.concatenate([equal, [False]]) | np.concatenate([[False], equal])
        yield before, fits[by_code[again]]


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((end, start, row))
    row, start, end = row[order], start[order], end[order]
    if len(row):
        # Ends are in the order of the starts within a row, see the callers.
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])
        last = np.append(np.flatnonzero(new)[1:] - 1, len(row) - 1)
        row, start, end = row[new], start[new], end[last]
    return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())], names=["row_hash", "start", "end"])


ANCHORS = "row_hash long, at long, end long, anchor long"
CONTEXTS = "row_hash long, at long, anchor long, context long, left_bytes binary, right_bytes binary"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for whole in batches:
        for batch in slices(whole, "_text"):
            data, offsets = column_bytes(batch.column("_text"))
            for i in range(batch.num_rows):
                yield batch, i, data[offsets[i] : offsets[i + 1]]


def _context_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of the bytes that strings around each anchor can reach."""
    start, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
    sums, down = running_sums(data)
    return start, end, mix(mix((sums[end] - sums[start]) * down[start]) + (at - start).astype(U64) * U64(1024) + (end - at).astype(U64))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors (without end), and what is known to repeat: of anchors with equal bytes all
    around them in one batch, only the first goes on, and the bytes around all of them repeat.
    So copies and texts that repeat one word send few anchors."""
    for whole in batches:
        found = []
        for batch, i, data in _texts([whole]):
            at, hashes = anchors(data)
            if len(at):
                found.append((np.full(len(at), batch.column("row_hash")[i].as_py()), at, hashes.view(np.int64), *_context_hashes(data, at)))
        if not found:
            continue
        row, at, anchor, start, end, context = (np.concatenate(x) for x in zip(*found))
        _, first, place, many = np.unique(context, return_index=True, return_inverse=True, return_counts=True)
        known = _merged(*(x[many[place] > 1] for x in (row, start, end)))
        none = pa.nulls(known.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([*known.columns, none], names=["row_hash", "at", "end", "anchor"])
        yield pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array(at[first]), pa.nulls(len(first), pa.int64()), pa.array(anchor[first])], names=["row_hash", "at", "end", "anchor"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes around the anchors (column ats) of each text."""
    for batch, i, data in _texts(batches):
        at = np.unique(np.array(batch.column("ats")[i].as_py(), np.int64))
        raw, row = data.tobytes(), batch.column("row_hash")[i].as_py()
        sums, down = running_sums(data)
        hashes = mix((sums[at + ANCHOR] - sums[at]) * down[at]).view(np.int64)
        context = _context_hashes(data, at)[2].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row] * len(at), pa.int64()), pa.array(at), pa.array(hashes), pa.array(context), pa.array([raw[max(0, a - REACH) : a] for a in at], pa.binary()), pa.array([raw[a + ANCHOR : a + LENGTH] for a in at], pa.binary())],
            names=["row_hash", "at", "anchor", "context", "left_bytes", "right_bytes"],
        )


def _matrix(values: list[bytes], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    padded = b"".join((x[::-1] if backwards else x).ljust(REACH, b"\0") for x in values)
    return np.frombuffer(padded, np.uint8).reshape(-1, REACH), np.array([len(x) for x in values], np.int64)


def _repeats(table: pa.Table) -> pa.Table:
    """Repeated strings around the anchors of one part, as merged byte ranges."""
    _, first, place, many = np.unique(table["context"].to_numpy(), return_index=True, return_inverse=True, return_counts=True)
    rows, at = table["row_hash"].to_numpy(), table["at"].to_numpy()
    left_all, right_all = (pc.binary_length(table[c]).to_numpy() for c in ("left_bytes", "right_bytes"))
    # Where all bytes around are equal, all strings there repeat; one of each goes on.
    equal = many[place] > 1
    known = _merged(rows[equal], (at - left_all)[equal], (at + ANCHOR + right_all)[equal])
    table, rows, at = table.take(pa.array(first)), rows[first], at[first]

    _, group = np.unique(table["anchor"].to_numpy(), return_inverse=True)
    (left, left_n), (right, right_n) = _matrix(table["left_bytes"].to_pylist(), True), _matrix(table["right_bytes"].to_pylist(), False)
    found = [(hit, np.full(len(hit), before, np.int32)) for before, hit in repeated_offsets(group, left, left_n, right, right_n)]
    if not found:
        return pa.Table.from_batches([known])
    hit, before = (np.concatenate([x[i] for x in found]) for i in range(2))
    start = at[hit] - before
    return pa.Table.from_batches([known, _merged(rows[hit], start, start + LENGTH)])


def repeated_ranges(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(row_hash, ranges): the bytes of each text inside strings of ``LENGTH`` bytes that also
    start anywhere else, as structs of start and end; ranges may overlap. Texts without any
    are missing. Null is as empty; repeated rows repeat each other."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "strings")
    rows = documents.select(row_hash(F.col(key), F.col(text)).alias("row_hash"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    found = scratch.keep("anchors", rows.mapInArrow(_anchor_rows, ANCHORS))
    known = found.filter("end IS NOT NULL").select("row_hash", F.col("at").alias("start"), "end")
    found = found.filter("end IS NULL").select("row_hash", "at", "anchor")
    again = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    places = found.join(again, "anchor").groupBy("row_hash").agg(F.collect_list("at").alias("ats"))
    contexts = rows.join(places, "row_hash").mapInArrow(_contexts, CONTEXTS)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    part = F.pmod(F.xxhash64("anchor"), F.lit(parts))
    ranges = contexts.groupBy(part.alias("part")).applyInArrow(_repeats, "row_hash long, start long, end long")
    return ranges.union(known).groupBy("row_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def without_repeated_strings(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, removed, kept) for every row: removed are the maximal byte ranges that go,
    kept are the remaining bytes, which need not be valid text."""
    ranges = repeated_ranges(documents, text, key)
    rows = documents.select(key, row_hash(F.col(key), F.col(text)).alias("row_hash"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text"):
                data, offsets = column_bytes(batch.column("_text"))
                removed, kept = [], []
                for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                    own = data[offsets[i] : offsets[i + 1]]
                    edges = np.zeros(len(own) + 1, np.int64)
                    for r in ranges or ():
                        edges[r["start"]] += 1
                        edges[r["end"]] -= 1
                    gone = np.cumsum(edges)[:-1] > 0
                    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    removed.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
                    kept.append(own[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    names=[key, "n_bytes", "removed", "kept"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.join(ranges, "row_hash", "left").select(key, "_text", "ranges").mapInArrow(run, f"`{key}` {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
