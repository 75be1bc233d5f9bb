"""Drawing documents that look like a target collection.

Both collections are described by how often their word sequences fall into hash buckets. A
bucket that is fuller in the target adds to a document's weight, one that is emptier takes
away. Random noise of the right shape (Gumbel) turns the highest scores into a draw without
replacement in proportion to the weights; it comes from a hash of the key, so that the same
documents are drawn each time.

Words never become Python objects one by one: Arrow splits whole columns and gives each
distinct word a number, sequences are pairs of such numbers, and only distinct sequences are
hashed."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.scratch import Scratch
from sitepulse.llm.words import slices

#: What stands between words of digits, letters and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of one task, as numbered by monotonically_increasing_id.
TASK_ROWS = 1 << 33


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and for every run of 1 to ``longest`` words the text it is in and
    its bucket. NULL has no words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    there = pc.greater(pc.binary_length(words), 0)
    encoded, rows = words.filter(there).dictionary_encode(), rows.filter(there).to_numpy()
    distinct, numbers = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(rows, minlength=len(texts))

    grams, codes, owners = distinct, numbers, rows
    all_rows, all_buckets = [], []
    for size in range(1, longest + 1):
        if size > 1:
            # The sequence that starts one word earlier, and the word that follows it.
            inside = rows[: max(0, len(rows) - size + 1)] == rows[size - 1 :]
            pairs = codes[: len(inside)][inside] * len(distinct) + numbers[size - 1 :][inside]
            found, codes_inside = np.unique(pairs, return_inverse=True)
            heads, tails = grams.take(pa.array(found // max(len(distinct), 1))), distinct.take(pa.array(found % max(len(distinct), 1)))
            grams, owners = pc.binary_join_element_wise(heads, tails, " "), rows[: len(inside)][inside]
            codes = np.zeros(len(inside), np.int64)
            codes[inside] = codes_inside
            used = codes_inside
        else:
            used = codes
        table = np.fromiter((zlib.crc32(x.encode()) % buckets for x in grams.to_pylist()), np.int64, len(grams))
        all_rows.append(owners)
        all_buckets.append(table.take(used) if len(used) else np.zeros(0, np.int64))
    return counts, np.concatenate(all_rows), np.concatenate(all_buckets)


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. A task sums up its own before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                totals += np.bincount(feature_buckets(batch.column("text"), longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, every
    bucket counted once more than it occurs."""
    s, t, all_s, all_t = source.tolist(), target.tolist(), int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_words, n_features, weight) of every document: the sum of its features' gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, rows, found = feature_buckets(batch.column("text"), longest, len(gains))
                order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
                features = np.bincount(rows, minlength=batch.num_rows)
                weights, has = np.zeros(batch.num_rows, np.int64), np.flatnonzero(features)
                if len(has):
                    first = np.cumsum(features) - features
                    weights[has] = np.add.reduceat(gains.take(found[order]), first[has])
                yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, (words.astype(np.int64), features.astype(np.int64), weights))], names=["key", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024, least_words: int = 20, percent: int = 10,
    text: str = "text", key: str = "doc_id",
) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) of every document; ``rank`` numbers the
    documents drawn from 1, highest score first, ties by smaller key, and is NULL for others.

    Drawn are ``percent`` % of the documents with at least ``least_words`` words. Texts that are
    NULL or hold no words weigh nothing; a NULL key counts as empty text. Rows may repeat.
    Documents are put in order in ranges over all tasks, whose sizes give the ranks."""
    scratch = Scratch(documents.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(F.ln(-F.ln(chance)) * -1000)
    scored = weigh(documents, gains, longest, text, key).withColumn("score", F.col("weight") + noise).withColumn("_short", F.col("n_words") < least_words)

    # Written first, as ordering by ranges reads its input twice.
    scored = scratch.keep("scored", scored)
    order = [F.col("_short").asc(), F.col("score").desc(), F.col("key").asc()]
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    ordered = scratch.keep("ordered", ordered)
    task = F.floor(F.col("_place") / TASK_ROWS)
    # One row for each task, so the running total is small.
    tasks = ordered.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"), F.count(F.when(~F.col("_short"), 1)).alias("_eligible"))
    before = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")
    tasks = tasks.select("_task", before.alias("_before"), F.sum("_eligible").over(Window.partitionBy()).alias("_all"))
    rank = F.col("_before") + F.col("_place") % TASK_ROWS + 1
    drawn = F.when(rank <= F.floor(F.col("_all") * percent / 100), rank)
    placed = ordered.withColumn("_task", task).join(F.broadcast(tasks), "_task")
    return placed.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", drawn.cast("long").alias("rank"))
