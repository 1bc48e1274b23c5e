"""Monitoring report primitives: top terms and nested top terms.

Counts are partial aggregations; a top-n list is a distributed top-k
(``orderBy().limit(n)`` plans as a per-partition top-k merged at the end), and
only the n chosen parents are broadcast into the child counts, so the
broadcast side is bounded by n, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_of(col: Column) -> Column:
    """A value as text; null becomes 'unknown'."""
    return F.coalesce(col.cast("string"), F.lit("unknown"))


def top_terms(df: DataFrame, col: Column, n: int = 10, term: str = "term", count: str = "events",
              rank: str = "rank") -> DataFrame:
    """The n most frequent values (ties by value, code-point order) with their counts and 1-based rank."""
    counts = df.groupBy(term_of(col).alias(term)).agg(F.count(F.lit(1)).alias(count))
    top = counts.orderBy(F.desc(count), F.asc(term)).limit(n)
    w = Window.orderBy(F.desc(count), F.asc(term))
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def nested_top_terms(df: DataFrame, parent: Column, child: Column, n_parents: int, n_children: int,
                     parent_name: str, child_name: str, parent_rank: str, child_rank: str) -> DataFrame:
    """Top parents by count, and within each the top children by count; ties by text."""
    pairs = df.groupBy(term_of(parent).alias(parent_name), term_of(child).alias(child_name)) \
              .agg(F.count(F.lit(1)).alias("events"))
    parents = (pairs.groupBy(parent_name).agg(F.sum("events").alias("_total"))
               .orderBy(F.desc("_total"), F.asc(parent_name)).limit(n_parents))
    parents = parents.withColumn(parent_rank, F.row_number().over(
        Window.orderBy(F.desc("_total"), F.asc(parent_name))).cast("int"))
    chosen = pairs.join(F.broadcast(parents.select(parent_name, parent_rank)), parent_name)
    w = Window.partitionBy(parent_name).orderBy(F.desc("events"), F.asc(child_name))
    ranked = chosen.withColumn(child_rank, F.row_number().over(w).cast("int")).filter(F.col(child_rank) <= n_children)
    return ranked.select(parent_name, child_name, F.col("events").cast("bigint").alias("events"),
                         parent_rank, child_rank)
