"""Running (cumulative) aggregates that stay parallel when one group is huge.

A running aggregate over ``Window.partitionBy(keys).orderBy(order)`` puts a
whole group in one task. Here the order is cut into *chunks* (contiguous
ranges of the order, e.g. a block of lines of one file). Each chunk runs its
own window; chunk totals are combined with a prefix over chunks (a table with
one row per chunk) and joined back. Sums, minima and maxima decompose this
way, so no task ever holds more than one chunk of one group.

Distinct counts become running sums of first-occurrence flags: a row is the
first of its value when its order equals the minimum order of that
(keys, value) pair, found with a partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import reuse

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                       specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Add one cumulative column per spec ``(name, kind, value)``, kind in sum/max/min.

    Each row's result covers the rows of its group up to and including itself
    in ``order``. ``chunk`` must be non-decreasing along ``order`` within a group.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    for i, (_, _, value) in enumerate(specs):
        staged = staged.withColumn(f"_v{i}", value)
    # read by the per-chunk window and by the chunk totals: compute it once
    staged = reuse(staged)
    part = keys + ["_chunk"]
    inner = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, (_, kind, _) in enumerate(specs):
        staged = staged.withColumn(f"_in{i}", _AGG[kind](f"_v{i}").over(inner))

    totals = staged.groupBy(*part).agg(*[_AGG[kind](f"_v{i}").alias(f"_t{i}")
                                         for i, (_, kind, _) in enumerate(specs)])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[_AGG[kind](f"_t{i}").over(before).alias(f"_o{i}")
                                     for i, (_, kind, _) in enumerate(specs)])
    joined = staged.join(offsets, part, "left")
    out = joined
    for i, (name, kind, _) in enumerate(specs):
        inside, off = F.col(f"_in{i}"), F.col(f"_o{i}")
        if kind == "sum":
            val = F.when(off.isNull(), inside).otherwise(F.coalesce(inside, F.lit(0)) + off)
        elif kind == "max":
            val = F.greatest(inside, off)
        else:
            val = F.least(inside, off)
        out = out.withColumn(name, val)
    drop = ["_chunk"] + [c for i in range(len(specs)) for c in (f"_v{i}", f"_in{i}", f"_o{i}")]
    return out.drop(*drop)


def first_occurrence(df: DataFrame, keys: Sequence[str], value: str, order_key: Column,
                     out: str) -> DataFrame:
    """Flag (1/0) the first row, in ``order_key`` order, of each non-null value within a group."""
    keyed = reuse(df.withColumn("_ord", order_key))
    firsts = (keyed.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.min("_ord").alias("_first")))
    flagged = keyed.join(firsts, [*keys, value], "left")
    return flagged.withColumn(out, F.when(F.col("_ord") == F.col("_first"), 1).otherwise(0)) \
                  .drop("_first", "_ord")


def running_last_struct(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                        chunk: Column) -> DataFrame:
    """For each row, the latest non-null ``value`` at or before it (value is a struct led by the order)."""
    return running_aggregates(df, keys, [order], chunk, [(out, "max", F.col(value))])
