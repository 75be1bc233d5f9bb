"""Ready-to-run corpus jobs: ``(spark, tables_dir) -> DataFrame`` over the tables
documents, pages, benchmark and labels, one Parquet dataset each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (
    bpe,
    decontamination,
    fingerprints,
    jaccard,
    language_model,
    lines,
    packing,
    quality,
    resampling,
    strings,
    toxicity,
    urls,
    vector_codes,
)
from sitepulse.llm.labels import crc_bucket

#: Rules of the URL job, as (verdict, host/path).
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest fitting rule and the verdict for every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, rule string")
    return urls.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, whose last quarter is taken
    from the start of the next document, and how alike they are."""
    documents = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(documents, "text", {"tree": fingerprints.merkle_tree(F.col("text"))})
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - cut), F.col("next.text").substr(F.lit(1), cut))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "tree", F.col("next.tree").alias("next_tree"), edited.alias("edited"))
    rows = rows.withColumn("edited_tree", fingerprints.merkle_tree(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("tree")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_tree")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        fingerprints.likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k"
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items."""
    found = decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]), F.lit(0))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of the model."""
    documents, held_out = table(spark, tables_dir, "documents"), crc_bucket(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(documents, table(spark, tables_dir, "labels").filter(~held_out))
    return _judged(quality.score_quality(documents, model), held_out)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of the model."""
    documents, held_out = table(spark, tables_dir, "documents"), crc_bucket(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(documents, table(spark, tables_dir, "labels").filter(~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out)


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text by a model of nine tenths of the documents."""
    held_out = crc_bucket(F.col("doc_id"), 10) == 0
    scores = language_model.score_texts(table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = jaccard.near_duplicate_classes(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that came before, and how many went."""
    left = lines.without_repeated_lines(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "text", "removed_lines")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur elsewhere."""
    left = strings.without_repeated_strings(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    codec = bpe.Codec(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k")
    found = codec.decode(codec.encode(table(spark, tables_dir, "documents")))
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def vector_codes_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, what they lose, and a digest of the codebooks."""
    coded, books = vector_codes.compress(table(spark, tables_dir, "embeddings"))
    numbers = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def drawn_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much their words look like those of the benchmark."""
    found = resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
