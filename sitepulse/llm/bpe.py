"""Encoding and decoding of texts with a byte-level BPE tokenizer, very long texts in parallel.

Most texts are encoded whole. A long one is taken apart where the tokenizer itself splits it;
these stretches never share a token. A stretch that the tokenizer doesn't split and that is
long by itself (a run of letters, say) is halved again and again. All parts are encoded by
different tasks. Two halves are then joined by encoding the last tokens of one and the first
of the other anew, in growing windows, until the outermost tokens of the window come out as
they were on both sides. Merges are made by rank, so a row of tokens is the encoding of its
text exactly when each two neighbours are that of theirs; agreement on both sides proves the
whole."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.words import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond these code points the two tokenizer libraries may class characters differently.
UNUSUAL = re.compile("[^\x00-ɏ]")
#: Characters of a text or an unsplit stretch that one task encodes by itself.
LONG = 1 << 16
#: Tokens on each side of a join that are encoded anew at first.
WINDOW = 8


class Tokenizer:
    """The tokenizer ``<name>.json``. Texts of Latin letters without special tokens take the
    faster library with the same vocabulary, ``<name>.tiktoken``."""

    def __init__(self, definition: str, ranks: bytes):
        import tiktoken
        from tokenizers import Tokenizer as Full

        self.full = Full.from_str(definition)
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.special = {t.content: i for i, t in self.full.get_added_tokens_decoder().items()}
        self.stops = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes = [b""] * (max(*table.values(), *self.special.values(), 0) + 1)
        for token, i in [*table.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        self._word = lru_cache(1 << 16)(self._piece)

    def encode(self, text: str) -> list[int]:
        if UNUSUAL.search(text) or (self.stops and self.stops.search(text)):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, special tokens included; ids that don't exist give nothing."""
        known = self.bytes
        return b"".join([known[i] for i in ids if i < len(known)]).decode("utf-8", "replace")

    def pieces(self, text: str) -> list[str]:
        """The stretches that the tokenizer encodes one by one, a character for each byte."""
        parts = self.stops.split(text) if self.stops else [text]
        out = []
        for part in parts:
            out += [part] if part in self.special else [word for word, _ in self.full.pre_tokenizer.pre_tokenize_str(part)]
        return out

    def piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one of the ``pieces``, or of a part of one."""
        return self._word(piece) if len(piece) < 64 else self._piece(piece)

    def _piece(self, piece: str) -> tuple[int, ...]:
        if piece in self.special:
            return (self.special[piece],)
        return tuple(t.id for t in self.full.model.tokenize(piece))

    def join(self, left: list[int], right: list[int], window: int = WINDOW) -> list[int]:
        """The encoding of an unsplit stretch from those of its two parts."""
        if not left or not right:
            return left + right
        i, j = min(window, len(left)), min(window, len(right))
        while True:
            around = "".join(map(self.full.id_to_token, left[-i:] + right[:j]))
            anew = [t.id for t in self.full.model.tokenize(around)]
            agree_left, agree_right = i == len(left) or anew[0] == left[-i], j == len(right) or anew[-1] == right[j - 1]
            if agree_left and agree_right:
                return left[:-i] + anew + right[j:]
            i = i if agree_left else min(2 * i, len(left))
            j = j if agree_right else min(2 * j, len(right))


@lru_cache(1)
def loaded(definition: str, ranks: bytes) -> Tokenizer:
    """The tokenizer of these files, built once by each Python worker."""
    return Tokenizer(definition, ranks)


def halves(piece: str, most: int) -> list[str]:
    """``piece`` halved until no part is longer than ``most``."""
    if len(piece) <= most:
        return [piece]
    middle = len(piece) // 2
    return halves(piece[:middle], most) + halves(piece[middle:], most)


def parts_of(pieces: list[str], most: int, special: dict[str, int]) -> Iterator[tuple[int, list[str]]]:
    """(stretch, pieces) of about ``most`` characters: several whole pieces, or one part of a
    long piece. The parts of one long piece share the number of their stretch. Special tokens
    stay whole."""
    stretch, batch, size = 0, [], 0
    for piece in pieces:
        if batch and size + len(piece) > most:
            yield stretch, batch
            stretch, batch, size = stretch + 1, [], 0
        if len(piece) > most and piece not in special:
            for part in halves(piece, most):
                yield stretch, [part]
            stretch += 1
        else:
            batch.append(piece)
            size += len(piece)
    if batch:
        yield stretch, batch


def joined(tokenizer: Tokenizer, parts: list[tuple[int, list[int]]]) -> list[int]:
    """Ids of a text from (stretch, ids) of its parts in order: neighbours of one stretch are
    joined in pairs, then the pairs, and so on; stretches follow each other."""
    stretches: dict[int, list[list[int]]] = {}
    for stretch, ids in parts:
        stretches.setdefault(stretch, []).append(ids)
    out = []
    for level in stretches.values():
        while len(level) > 1:
            level = [tokenizer.join(level[i], level[i + 1]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        out += level[0]
    return out


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class Codec:
    """Encodes and decodes columns of DataFrames with one tokenizer, whose path without
    ending is ``path``. Texts of more than ``long`` characters are encoded in parts."""

    def __init__(self, path: str, long: int = LONG):
        self.files = Path(f"{path}.json").read_text(), Path(f"{path}.tiktoken").read_bytes()
        self.long = long

    def encode(self, documents: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """``keys`` and ``ids`` (binary: little-endian unsigned 32-bit) of every row.

        A null or empty text has no ids. Rows may repeat, and so may keys; other columns
        than these don't matter. An empty table gives an empty one."""
        rows = documents.select(*keys, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
        is_long = F.length("_text") > self.long
        short = self._each(rows.filter(~is_long), "_text", list(keys), "ids binary", lambda t, x: packed(t.encode(x)), pa.binary())
        long = rows.filter(is_long).withColumn("_hash", F.sha2("_text", 256))
        ids = self._encode_parts(long.select("_hash", "_text").dropDuplicates(["_hash"]))
        return short.unionByName(long.drop("_text").join(ids, "_hash").select(*keys, "ids"))

    def decode(self, encoded: DataFrame, ids: str = "ids", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """``keys``, ``ids`` and the ``text`` that the ids stand for; null for null ids."""
        rows = encoded.select(*keys, F.col(ids).alias("ids"), F.col(ids).alias("_ids"))
        turn = lambda t, x: None if x is None else t.decode(np.frombuffer(x, "<u4").tolist())
        return self._each(rows, "_ids", [*keys, "ids"], "text string", turn, pa.string())

    def _each(self, rows: DataFrame, column: str, keys: list[str], field: str, turn, kind: pa.DataType) -> DataFrame:
        """``keys`` and a new column made from ``column`` by ``turn(tokenizer, value)``."""
        files, name = self.files, field.split()[0]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = loaded(*files)
            for whole in batches:
                for batch in slices(whole, column):
                    made = pa.array([turn(tokenizer, x) for x in batch.column(len(keys)).to_pylist()], kind)
                    yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], made], names=[*keys, name])

        kept = "".join(f"`{c}` {t}, " for c, t in rows.select(*keys).dtypes)
        return rows.select(*keys, column).mapInArrow(run, kept + field)

    def _encode_parts(self, texts: DataFrame) -> DataFrame:
        """(_hash, ids) of long texts, whose parts are spread over the tasks."""
        files, most = self.files, self.long

        def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = loaded(*files)
            for batch in batches:
                for key, text in zip(batch.column("_hash").to_pylist(), batch.column("_text").to_pylist()):
                    parts = list(parts_of(tokenizer.pieces(text), most, tokenizer.special))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(parts)), pa.array(range(len(parts)), pa.int64()), pa.array([s for s, _ in parts], pa.int64()), pa.array([p for _, p in parts], pa.list_(pa.string()))],
                        names=["_hash", "part", "stretch", "pieces"],
                    )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = loaded(*files)
            for batch in batches:
                ids = [packed([i for piece in pieces for i in tokenizer.piece(piece)]) for pieces in batch.column("pieces").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], names=["_hash", "part", "stretch", "ids"])

        def join(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            order = sorted(zip(*(group.column(c).to_pylist() for c in ("part", "stretch", "ids"))))
            ids = joined(loaded(*files), [(stretch, np.frombuffer(x, "<u4").tolist()) for _, stretch, x in order])
            return pa.table({"_hash": [key[0].as_py()], "ids": pa.array([packed(ids)], pa.binary())})

        parts = texts.mapInArrow(take_apart, "_hash string, part long, stretch long, pieces array<string>").repartition("_hash", "part")
        encoded = parts.mapInArrow(encode, "_hash string, part long, stretch long, ids binary")
        return encoded.groupBy("_hash").applyInArrow(join, "_hash string, ids binary")
