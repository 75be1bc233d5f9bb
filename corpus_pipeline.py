"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it kept; what a
stage returns is written and read again before the next one runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import decontamination, jaccard, lines, packing, quality
from sitepulse.llm.jobs import table
from sitepulse.llm.scratch import Scratch

#: Documents below this quality go.
LEAST_QUALITY = 0.5


class Renamed:
    """Documents under column names that no operator uses itself, so that any other columns
    pass through a stage unchanged. ``text`` and ``key`` are the new names of text and doc_id."""

    def __init__(self, docs: DataFrame):
        self.names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
        self.docs = docs.toDF(*self.names.values())
        self.text, self.key = self.names["text"], self.names["doc_id"]

    def back(self, docs: DataFrame) -> DataFrame:
        return docs.select(*[F.col(new).alias(name) for name, new in self.names.items()])


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose labelled neighbours are mostly of low quality."""
    own = Renamed(docs)
    model = quality.fit_quality(docs.select("doc_id", "text"), table(spark, tables_dir, "labels"))
    scored = quality.score_quality(own.docs, model, text=own.text, keep=tuple(own.docs.columns))
    return own.back(scored.filter(F.col("score") >= LEAST_QUALITY))


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes repeated runs of lines, and documents that have nothing else. Where documents
    have a column n_chars, it follows the text."""
    own = Renamed(docs)
    left = lines.without_repeated_lines(own.docs, own.text, own.key)
    left = own.back(left.filter((F.col("removed_lines") == 0) | (F.trim(own.text) != "")))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component."""
    own = Renamed(docs)
    classes = jaccard.near_duplicate_classes(own.docs, own.text, own.key).filter("representative")
    found = classes.groupBy(F.col("row_hash").alias("_row")).agg(F.count("*").alias("_times"))
    kept = own.docs.withColumn("_row", jaccard.row_hash(F.col(own.key), F.col(own.text))).join(found, "_row")
    # Only rows that are repeated as a whole need a second look.
    once, more = kept.filter("_times = 1"), kept.filter("_times > 1").dropDuplicates(["_row"])
    return own.back(once.union(more))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    own = Renamed(docs)
    found = decontamination.find_passages(own.docs, table(spark, tables_dir, "benchmark"), text=own.text, keep=tuple(own.docs.columns))
    return own.back(found.filter(F.size("items") == 0))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, as the pieces of documents they consist of."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k")


STAGES = [
    ("quality", good_quality),
    ("line dedup", new_lines),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch = Scratch(spark, "pipeline")
    docs = table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(f"stage-{i}", stage(spark, docs, tables_dir))
    return docs
