"""Removal of runs of lines that an earlier document, or the same one, already has.

A passage is ``RUN`` consecutive lines, or fewer that together have ``LONG`` bytes or
``WORDS`` words. Winnowing picks the least line hash of each window of ``RUN`` lines, and every
shorter passage as a whole; two copies of a passage have the same pick, so only picks have to
be joined to find all repeats.
Around the picks that occur twice or more, the whole passages are compared; where neighbouring
passages repeat too they overlap, which extends a match both ways to its full length. The
first occurrence stays, by the order of documents and lines; blank lines don't count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.jaccard import row_hash
from sitepulse.llm.scratch import Scratch
from sitepulse.llm.words import TOKEN_BYTES, U64, Words, column_bytes, mix, slices

RUN = 3
LONG = 200
WORDS = 40
LINE_BYTES = np.array([b != 0x0A for b in range(256)])


def passages(column: pa.Array) -> tuple[np.ndarray, ...]:
    """(row, first line, lines, pick, content) of every passage; lines are numbered as
    splitting at newlines does, pick and content are hashes."""
    data, offsets = column_bytes(column)
    lines = Words(column, LINE_BYTES, lower=False)
    newlines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    row = np.repeat(np.arange(len(column)), lines.counts)
    number = newlines[lines.starts] - newlines[offsets[row]]
    inside = TOKEN_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.starts] = inside[lines.starts]
    words = np.concatenate([[0], np.cumsum(begins)])
    words = words[lines.starts + lines.lengths] - words[lines.starts]
    found = []
    for size in range(1, RUN + 1):
        n = max(0, len(row) - size + 1)
        window = lambda x: [x[j : j + n] for j in range(size)]
        use = row[:n] == row[size - 1 :][:n]
        if size < RUN:
            use &= (sum(window(lines.lengths)) >= LONG) | (sum(window(words)) >= WORDS)
        content = np.zeros(n, U64)
        for x in window(lines.hashes):
            content = content * U64(0x9FB21C651E98DF25) + x
        content = mix(content[use])
        pick = np.min(window(lines.hashes), 0)[use] if size == RUN else content
        found.append((row[:n][use], number[:n][use], (number[size - 1 :][:n] - number[:n] + 1)[use], pick.view(np.int64), content.view(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "_text"):
            row, *found = passages(batch.column("_text"))
            own = batch.drop_columns(["_text"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found)], names=[*own.schema.names, "line", "lines", "pick", "content"])


def repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(row_hash, cut): numbers of the lines to remove from each document that has any.

    Documents are ordered by key (nulls first), then row_hash. Rows equal in both are one
    document, so repeated rows all keep what one of them would. Null and empty texts have no
    lines."""
    scratch = Scratch(documents.sparkSession, "lines")
    rows = documents.select(F.col(key).alias("_key"), row_hash(F.col(key), F.col(text)).alias("row_hash"), F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    found = scratch.keep("passages", rows.mapInArrow(_passages, f"_key {kind}, row_hash long, line long, lines long, pick long, content long"))
    place = F.struct("_key", "row_hash", "line")
    # Most picks occur once, and with them all passages around them.
    picks = found.groupBy("pick").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b OR NOT a <=> b").select("pick")
    near = found.join(picks, "pick")
    first = near.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("NOT first <=> last").select("content", "first")
    later = near.join(first, "content").filter(~place.eqNullSafe(F.col("first")))
    cut = later.select("row_hash", F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("line")).distinct()
    return cut.groupBy("row_hash").agg(F.collect_list(F.col("line").cast("int")).alias("cut"))


def without_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` with the repeated lines taken out of ``text``, and removed_lines, their
    number. Every row stays, also one that loses all its lines."""
    cut = repeated_lines(documents, text, key)
    joined = documents.withColumn("_row", row_hash(F.col(key), F.col(text))).join(cut.withColumnRenamed("row_hash", "_row"), "_row", "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("cut", i)), "\n")
    return joined.withColumn(text, F.when(F.col("cut").isNull(), F.col(text)).otherwise(kept)).withColumn("removed_lines", F.coalesce(F.size("cut"), F.lit(0))).select(*documents.columns, "removed_lines")
