"""Exact quantiles and medians that no task has to hold in memory.

Equal values are counted first, so ties travel once. The counted values of a key are then
cut into slices of nearly equal values. A short summary of the slices tells in which of
them a wanted rank lies, and only that slice is put in order. A key with a large part of
all rows is thus spread over many tasks, and its values never meet in one buffer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.timefn import col_of
from sitepulse.operators.ranges import spread

#: Slices per factor e between two values: a slice spans 0.4 % of a value.
SLICES = 256
#: Larger than the logarithm of any double, with either sign.
MAX_LOG = 750


def value_slice(value: str | Column) -> Column:
    """Slice number of a number; it never falls as the value grows."""
    x = col_of(value).cast("double")
    size = F.floor(F.least(F.ln(F.abs(x)), F.lit(float(MAX_LOG))) * SLICES) + F.lit(MAX_LOG * SLICES)
    return F.when(x == 0, F.lit(0)).when(x > 0, size).otherwise(-size).cast("bigint")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, Callable[[Column], Column]], rows: int | None = None) -> DataFrame:
    """The values of given ranks among all values of each key: ``keys`` and one column for
    each entry of ``ranks``, whose function turns the number of values into the rank wanted
    (from 1). NULL and NaN are skipped; a key without values has no row. Keys are not NULL.
    Given the number of ``rows``, as many tasks put them in order as they need."""
    keys = list(keys)
    at = F.col(value)
    counted = df.filter(at.isNotNull() & ~F.isnan(at.cast("double"))).groupBy(*keys, at.alias("_value")).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_slice", value_slice("_value"))
    in_order = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = counted.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_size"))
    slices = slices.withColumn("_upto", F.sum("_size").over(in_order)).withColumn("_total", F.sum("_size").over(Window.partitionBy(*keys)))
    for i, rank in enumerate(ranks.values()):
        slices = slices.withColumn(f"_rank_{i}", rank(F.col("_total")).cast("bigint"))
    before = F.col("_upto") - F.col("_size")
    holds = [(F.col(f"_rank_{i}") > before) & (F.col(f"_rank_{i}") <= F.col("_upto")) for i in range(len(ranks))]
    wanted = slices.filter(F.array_contains(F.array(*holds), True))
    wanted = wanted.select(*keys, "_slice", before.alias("_before"), *[f"_rank_{i}" for i in range(len(ranks))])
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if rows is not None:
        counted = spread(counted, rows, *keys, "_slice")
    placed = counted.join(wanted, [*keys, "_slice"]).withColumn("_last", F.col("_before") + F.sum("_n").over(in_slice))
    found = [
        F.max(F.when((F.col(f"_rank_{i}") > F.col("_last") - F.col("_n")) & (F.col(f"_rank_{i}") <= F.col("_last")), F.col("_value"))).alias(name)
        for i, name in enumerate(ranks)
    ]
    return placed.groupBy(*keys).agg(*found)


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", rows: int | None = None) -> DataFrame:
    """``keys`` and the median of their values; the mean of the middle two for an even count."""
    middle = {"_low": lambda n: F.floor((n + 1) / 2), "_high": lambda n: F.floor(n / 2) + 1}
    halves = exact_quantiles(df, keys, value, middle, rows)
    return halves.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias(name))


def share_rank(percent: int) -> Callable[[Column], Column]:
    """Rank of the smallest value that ``percent`` of the values don't exceed."""
    return lambda n: F.greatest(F.floor((n * percent + 99) / 100), F.lit(1))


def short_median(values: str | Column) -> Column:
    """Median of the numbers in a short array; NULL for an empty one. NULLs don't count."""
    x = F.sort_array(F.filter(col_of(values), lambda v: v.isNotNull()))
    n = F.size(x)
    return (F.get(x, F.floor((n - 1) / 2).cast("int")) + F.get(x, F.floor(n / 2).cast("int"))) / 2
