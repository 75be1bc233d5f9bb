"""Connected components of an edge table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.scratch import Scratch


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Each vertex's larger (or else its not larger) neighbours move to its least neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    sides = both if large else both.filter("v < u")
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = sides.filter("v > u") if large else sides.union(least.select("u", F.col("u").alias("v")))
    # Merged, as a broadcast in each round would pile up in the driver's memory.
    return moved.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u <> v").distinct()


def components(edges: DataFrame, scratch: Scratch, name: str, rounds: int | None = None) -> DataFrame:
    """(u, v): every vertex of ``edges`` (bigint columns u, v) that is not the least of its
    component, with that least vertex. Each round is written, so rounds don't pile up in
    one plan; groups of any size spread over the tasks.

    With ``rounds``, it ends after so many. The edges then connect what they did before, but a
    vertex may still have several, to lesser ones of its component."""
    edges = scratch.keep(f"{name}-0", edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct())
    sign = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    round_, before = 0, sign(edges)
    while before[0]:
        round_ += 1
        edges = scratch.keep(f"{name}-{round_}", _stars(_stars(edges, True), False))
        scratch.drop(f"{name}-{round_ - 1}")
        if round_ == rounds:
            break
        after = sign(edges)
        if after == before:
            break
        before = after
    return edges
