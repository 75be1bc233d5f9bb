"""Document fingerprints as Merkle trees, built from DataFrame functions only.

A text's sections end at newlines. A section's paragraphs end at a sentence's end, or after
``PARAGRAPH`` characters, so an edit moves no boundary beyond its own sentence. Each
paragraph has a hash, a section's hash covers its whole text, and the root covers the
sections' hashes: equal roots mean equal texts, and only sections with differing hashes
need a look to find an edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH = 24
#: Bits of a paragraph's hash.
LEAF = 0xFFFFF
PIECES = rf"[^.!?]{{1,{PARAGRAPH}}}[.!?]*|[.!?]+"


def merkle_tree(text: Column) -> Column:
    """Struct of sections (the hash of each) and paragraphs (for each section, the hashes of
    its paragraphs). Null is as empty, which is one empty section."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.struct(
        F.transform(sections, lambda s: F.md5(s)).alias("sections"),
        F.transform(sections, lambda s: F.transform(F.regexp_extract_all(s, F.lit(PIECES), F.lit(0)), lambda x: F.hash(x).bitwiseAND(LEAF))).alias("paragraphs"),
    )


def root(tree: Column) -> Column:
    return F.md5(F.array_join(tree["sections"], " "))


def fingerprint_text(tree: Column) -> Column:
    """The root's hash, then the paragraphs' hashes by section, as text."""
    leaves = F.transform(tree["paragraphs"], lambda s: F.array_join(F.transform(s, lambda x: F.hex(x)), "."))
    return F.concat(root(tree), F.lit(":"), F.array_join(leaves, "/"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct paragraph hashes of two trees that both have, from 0 to 1; two
    texts without any are alike."""
    a, b = (F.array_distinct(F.flatten(x["paragraphs"])) for x in (a, b))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(F.lit(2.0) * F.size(F.array_intersect(a, b)) / total)


def changed_sections(old: Column, new: Column) -> Column:
    """Positions, from 0, of the sections of ``new`` whose hashes ``old`` lacks: where to
    look for edits. Empty for equal texts."""
    marks = F.transform(new["sections"], lambda s, i: F.when(~F.array_contains(old["sections"], s), i))
    return F.filter(marks, lambda i: i.isNotNull())


def with_next(documents: DataFrame, text: str, extra: dict[str, Column], key: str = "doc_id") -> DataFrame:
    """Every row with the ``extra`` columns and ``next``, a struct of the text and the extra
    columns of the next row by ``key``; after the last row comes the first.

    Rows with a null key come first; rows of one key are ordered by their text.
    The order is cut into blocks at quantiles of the key, each sorted on its own; a block
    also gets a copy of the row that follows it."""
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = sorted(set(documents.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 10_000)).first()[0] or []))
    block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    rows = documents.select(key, text).withColumn("_block", F.when(F.col(key).isNull(), -1).otherwise(block))

    # One small row for each block: its least key.
    starts = [tuple(r) for r in rows.groupBy("_block").agg(F.min(key)).sort("_block").collect()]
    if starts:
        before = F.create_map(*[F.lit(x) for i, (b, _) in enumerate(starts) for x in (b, starts[i - 1][0])])
        wanted = F.col(key).isin([k for _, k in starts if k is not None])
        first = rows.filter(wanted | F.col(key).isNull()).groupBy("_block", key).agg(F.min(text).alias(text))
        guards = first.select(key, text, before[F.col("_block")].alias("_block"), F.lit(True).alias("_guard"))
        rows = rows.withColumn("_guard", F.lit(False)).unionByName(guards)
    else:
        rows = rows.withColumn("_guard", F.lit(False))
    order = Window.partitionBy("_block").orderBy("_guard", F.col(key).asc_nulls_first(), text)
    following = F.lead(F.struct(text, *extra)).over(order)
    return rows.repartition("_block").withColumns(extra).withColumn("next", following).filter("NOT _guard").drop("_guard", "_block")
