"""Ordered per-key computations that stay skew-safe.

A window partitioned by device alone puts a device's whole history into one task;
one busy device can hold a third of a table. These helpers partition windows by
(key, UTC day) instead (by hour when there is no key) and stitch the slice boundaries
together through a small (key, slice) summary, which has one row per key and slice
whatever the row count.
The join back to the rows is on the same (key, day) columns the window already
partitioned by, so the big side is not shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.timefn import DAY_US, HOUR_US, micros

_DAY = "_sp_day"
# Window slices: (key, UTC day) for per-key orders; for one order over the whole fleet
# (no key) an hour, so a slice stays small even when every device stamps its own times.
KEYED_SLICE_US = DAY_US
UNKEYED_SLICE_US = HOUR_US


def _with_day(df: DataFrame, time_col: str, keys) -> DataFrame:
    width = KEYED_SLICE_US if keys else UNKEYED_SLICE_US
    return df.withColumn(_DAY, F.floor(micros(time_col) / F.lit(width)))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    prev_col: str | None = None,
    next_col: str | None = None,
) -> DataFrame:
    """Add the previous and/or next ``time_col`` value of the same key.

    ``time_col`` must be unique within a key. The first row of a key gets a NULL
    previous value and its last row a NULL next value.
    """
    keys = list(keys)
    d = _with_day(df, time_col, keys)
    w = Window.partitionBy(*keys, _DAY).orderBy(time_col)
    if prev_col:
        d = d.withColumn("_sp_prev_in", F.lag(time_col).over(w))
    if next_col:
        d = d.withColumn("_sp_next_in", F.lead(time_col).over(w))
    days = d.groupBy(*keys, _DAY).agg(
        F.min(time_col).alias("_sp_first"), F.max(time_col).alias("_sp_last")
    )
    wd = Window.partitionBy(*keys).orderBy(_DAY) if keys else Window.orderBy(_DAY)
    cols = [*keys, _DAY]
    if prev_col:
        cols.append(F.lag("_sp_last").over(wd).alias("_sp_prev_day"))
    if next_col:
        cols.append(F.lead("_sp_first").over(wd).alias("_sp_next_day"))
    days = days.select(*cols)
    d = d.join(days, [*keys, _DAY], "left")
    if prev_col:
        d = d.withColumn(prev_col, F.coalesce("_sp_prev_in", "_sp_prev_day"))
    if next_col:
        d = d.withColumn(next_col, F.coalesce("_sp_next_in", "_sp_next_day"))
    return d.drop(_DAY, "_sp_prev_in", "_sp_next_in", "_sp_prev_day", "_sp_next_day")


def with_running_max(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` over the key's rows up to and including
    this one, in ``time_col`` order (NULL values are ignored)."""
    keys = list(keys)
    d = _with_day(df, time_col, keys)
    w = (
        Window.partitionBy(*keys, _DAY)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumn("_sp_in_day", F.max(value_col).over(w))
    days = d.groupBy(*keys, _DAY).agg(F.max(value_col).alias("_sp_day_max"))
    wd = Window.partitionBy(*keys).orderBy(_DAY) if keys else Window.orderBy(_DAY)
    wd = wd.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, _DAY, F.max("_sp_day_max").over(wd).alias("_sp_before"))
    d = d.join(days, [*keys, _DAY], "left")
    d = d.withColumn(out_col, F.greatest("_sp_in_day", "_sp_before"))
    return d.drop(_DAY, "_sp_in_day", "_sp_before")


def with_running_sum(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over the key's rows up to and including this one, in
    ``time_col`` order; ``time_col`` must be unique within a key."""
    keys = list(keys)
    d = _with_day(df, time_col, keys)
    w = Window.partitionBy(*keys, _DAY).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_sp_in_day", F.sum(value_col).over(w))
    days = d.groupBy(*keys, _DAY).agg(F.sum(value_col).alias("_sp_day_sum"))
    wd = Window.partitionBy(*keys).orderBy(_DAY) if keys else Window.orderBy(_DAY)
    wd = wd.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, _DAY, F.coalesce(F.sum("_sp_day_sum").over(wd), F.lit(0)).alias("_sp_before"))
    d = d.join(days, [*keys, _DAY], "left")
    return d.withColumn(out_col, F.col("_sp_in_day") + F.col("_sp_before")).drop(_DAY, "_sp_in_day", "_sp_before")
