"""Packing of tokenized documents into sequences of a fixed length.

All documents are laid end to end and the line is cut every ``length`` tokens, so only the
very last sequence can need padding. The first pass tokenizes each text once and writes its
ids with their place among the tokens of its task; the totals of the tasks, summed in order,
shift these places to places on the whole line. The second pass cuts the written ids."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.scratch import Scratch

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond these code points the two tokenizer libraries may class characters differently.
UNUSUAL = re.compile("[^\x00-ɏ]")


class Encoder:
    """Ids by the byte-level BPE tokenizer ``<name>.json``; texts of Latin letters take the
    faster library with the same vocabulary, ``<name>.tiktoken``."""

    def __init__(self, definition: str, ranks: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(definition)
        self.full.encode_special_tokens = True
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if UNUSUAL.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def tokenized(documents: DataFrame, tokenizer: str, end_id: int, text: str, keys: list[str]) -> DataFrame:
    """``keys`` of each row with ids (little-endian unsigned 32-bit, ``end_id`` last), tokens
    (their number), task, and task_start (tokens before it in the task)."""
    definition, ranks = Path(f"{tokenizer}.json").read_text(), Path(f"{tokenizer}.tiktoken").read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before = Encoder(definition, ranks), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids = [np.array([*encoder.encode(x or ""), end_id], "<u4") for x in batch.column(len(keys)).to_pylist()]
                ends = before + np.cumsum([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(keys)], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([task] * len(ids), pa.int32()), pa.array(ends - [len(x) for x in ids], pa.int64())],
                    names=[*keys, "ids", "tokens", "task", "task_start"],
                )
                before = int(ends[-1])

    columns = documents.select(*keys, F.col(text).cast("string"))
    kept = ", ".join(f"`{c}` {t}" for c, t in columns.select(*keys).dtypes)
    return columns.mapInArrow(run, f"{kept}, ids binary, tokens long, task int, task_start long")


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each piece of a document: ``keys``, doc_tokens (ids of the document with
    ``end_id``), start (those before the piece), length, sequence_id, offset (the piece's
    place in its sequence) and ids (the piece's, little-endian unsigned 32-bit).

    ``tokenizer`` is a path without ending, see Encoder. A null or empty text is its
    ``end_id`` alone. Repeated rows are packed as often as they occur; an empty table gives
    no rows. Only the last sequence can be shorter than ``length``."""
    scratch = Scratch(documents.sparkSession, "packing")
    ids = scratch.keep("ids", tokenized(documents, tokenizer, end_id, text, list(keys)), compression="snappy")

    # One row for each task of the first pass, so the running total is small.
    totals = ids.groupBy("task").agg(F.sum("tokens").alias("total"))
    bases = totals.select("task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("base"))
    placed = ids.join(F.broadcast(bases), "task").withColumn("at", F.col("base") + F.col("task_start"))

    size = F.lit(length)

    def piece(sequence):
        start = F.greatest(sequence * size, F.col("at"))
        count = F.least((sequence + 1) * size, F.col("at") + F.col("tokens")) - start
        first = (start - F.col("at")) * 4 + 1
        return F.struct(
            (start - F.col("at")).alias("start"), count.alias("length"), sequence.alias("sequence_id"), (start - sequence * size).alias("offset"),
            F.col("ids").substr(first.cast("int"), (count * 4).cast("int")).alias("ids"),
        )

    cut = F.transform(F.sequence(F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("tokens") - 1) / size)), piece)
    return placed.select(*keys, F.col("tokens").alias("doc_tokens"), F.inline(cut))
