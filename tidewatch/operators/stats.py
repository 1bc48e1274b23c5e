"""Exact order statistics, rank cuts and scalers without a single-partition sort.

An exact quantile over a large column is found in a few small jobs: an
approximate percentile brackets the wanted rank (rank error at most
n / ACCURACY), one pass counts the rows below and inside the bracket, a
bracket holding too many rows is narrowed again, and only the distinct values
inside the final bracket (with their counts) reach the driver, at most
BRACKET_ROWS of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import reuse

ACCURACY = 100000
BRACKET_ROWS = 1_000_000


def _bracket_values(df: DataFrame, col: str, lo_q: float, hi_q: float) -> tuple[float, float]:
    row = df.agg(F.percentile_approx(col, [max(0.0, lo_q), min(1.0, hi_q)], ACCURACY).alias("b")).first()
    return float(row["b"][0]), float(row["b"][1])


def order_statistics(df: DataFrame, col: str, ranks: Sequence[int], n: int | None = None) -> list[float]:
    """Exact values at 0-based ascending ranks of a non-null numeric column.

    An approximate percentile brackets the wanted ranks; while the bracket
    still holds more than ``BRACKET_ROWS`` rows, another approximate pass over
    the bracket alone narrows it. Only the bracket's distinct values (with
    counts) reach the driver, so the driver's share is bounded whatever n is.
    Nearby ranks (the two neighbours of an interpolated quantile) share one
    bracket.
    """
    data = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if n is None:
        n = data.count()
    if n == 0:
        return [math.nan for _ in ranks]
    wanted = [min(max(int(r), 0), n - 1) for r in ranks]
    lo_r, hi_r = min(wanted), max(wanted)
    margin = 4.0 / ACCURACY + 2.0 / n
    a, b = _bracket_values(data, "v", lo_r / n - margin, (hi_r + 1) / n + margin)
    for _ in range(8):
        row = data.agg(F.count_if(F.col("v") < a).alias("below"),
                       F.count_if((F.col("v") >= a) & (F.col("v") <= b)).alias("inside")).first()
        below, inside_n = int(row["below"]), int(row["inside"])
        covered = below <= lo_r and hi_r < below + inside_n
        if not covered:
            lo_hi = data.agg(F.min("v"), F.max("v")).first()
            a, b = float(lo_hi[0]), float(lo_hi[1])
            continue
        if inside_n > BRACKET_ROWS and b > a:
            part = data.filter((F.col("v") >= a) & (F.col("v") <= b))
            m = 4.0 / ACCURACY + 2.0 / inside_n
            na, nb = _bracket_values(part, "v", (lo_r - below) / inside_n - m, (hi_r - below + 1) / inside_n + m)
            if (na, nb) != (a, b):
                a, b = na, nb
                continue
        inside = (data.filter((F.col("v") >= a) & (F.col("v") <= b))
                  .groupBy("v").count().orderBy("v").collect())
        total, found = below, {}
        for r in inside:
            start = total
            total += r["count"]
            for w in wanted:
                if start <= w < total:
                    found[w] = float(r["v"])
        return [found[w] for w in wanted]
    raise RuntimeError("order statistic not found")


def exact_quantile(df: DataFrame, col: str, q: float, n: int | None = None) -> float:
    """Linearly interpolated quantile (the usual 'linear' method) of a numeric column."""
    data = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if n is None:
        n = data.count()
    if n == 0:
        return math.nan
    p = q * (n - 1)
    lo, hi = math.floor(p), math.ceil(p)
    vals = order_statistics(data, "v", sorted({lo, hi}), n)
    x_lo = vals[0]
    x_hi = vals[-1]
    return x_lo + (p - lo) * (x_hi - x_lo)


def smallest_k(df: DataFrame, value: str, tie_cols: Sequence[str], k: int) -> DataFrame:
    """The k rows with the smallest ``value``, ties broken by ``tie_cols`` ascending.

    The cut value is an exact order statistic; only rows tied at the cut are
    ordered by the tie columns.
    """
    if k <= 0:
        return df.limit(0)
    n = df.filter(F.col(value).isNotNull()).count()
    if k >= n:
        return df
    cut = order_statistics(df, value, [k - 1], n)[0]
    below = df.filter(F.col(value) < F.lit(cut))
    need = k - below.count()
    tied = global_row_number(df.filter(F.col(value) == F.lit(cut)), [F.col(c).asc() for c in tie_cols], "_tie")
    return below.unionByName(tied.filter(F.col("_tie") <= need).drop("_tie"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      ranges: int | None = None) -> DataFrame:
    """1-based position of each row in ``order`` (which must be a total order), without one big sort task.

    Rows are range-partitioned by the full order, numbered within each range,
    and offset by the row counts of the ranges before them (one small row per
    range).
    """
    # without an explicit count, adaptive execution may merge adjacent ranges, which keeps them in order
    # The ranges are stored: planned twice, rows and offsets could come from different range bounds.
    ranged = reuse((df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order))
                   .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, (F.col("_local") + F.col("_off")).cast("bigint").alias(name))


def key_hash(seed: int, *cols: str) -> Column:
    """A 64-bit hash of a seed and key columns: the same for a key wherever it lives."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def holdout_flags(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Add ``held_out``: exactly ceil(fraction * n) rows, chosen by a seeded hash of the keys.

    The choice depends only on the seed and the keys, never on partitioning
    or file order; ties of the hash are broken by the keys.
    """
    hashed = reuse(df.withColumn("_h", key_hash(seed, *keys)))
    n = hashed.count()
    k = math.ceil(fraction * n)
    if k == 0:
        return hashed.withColumn("held_out", F.lit(False)).drop("_h")
    if k >= n:
        return hashed.withColumn("held_out", F.lit(True)).drop("_h")
    cut = order_statistics(hashed, "_h", [k - 1], n)[0]
    # doubles cannot hold every 64-bit value: resolve the neighbourhood of the cut exactly
    near = hashed.filter((F.col("_h").cast("double") >= F.lit(cut)) & (F.col("_h").cast("double") <= F.lit(cut)))
    below = hashed.filter(F.col("_h").cast("double") < F.lit(cut)).count()
    need = k - below
    ranked = global_row_number(near, [F.col("_h").asc(), *[F.col(k).asc() for k in keys]], "_tie", ranges=1)
    chosen = ranked.filter(F.col("_tie") <= need).select(*keys, F.lit(True).alias("_pick"))
    flagged = hashed.join(chosen, list(keys), "left")
    held = (F.col("_h").cast("double") < F.lit(cut)) | F.coalesce(F.col("_pick"), F.lit(False))
    return flagged.withColumn("held_out", held).drop("_h", "_pick")


@dataclass
class StandardScaler:
    """Per-feature mean and population deviation (a deviation of 0 counts as 1)."""
    features: list[str]
    means: list[float]
    stds: list[float]

    @staticmethod
    def fit(df: DataFrame, features: Sequence[str]) -> "StandardScaler":
        aggs = []
        for f in features:
            aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
        row = df.agg(*aggs).first()
        means, stds = [], []
        for i, _ in enumerate(features):
            m, s = row[2 * i], row[2 * i + 1]
            means.append(float(m) if m is not None else 0.0)
            stds.append(float(s) if s is not None and s != 0 else 1.0)
        return StandardScaler(list(features), means, stds)

    def columns(self, prefix: str = "z_", fill_null: float | None = None) -> list[Column]:
        out = []
        for f, m, s in zip(self.features, self.means, self.stds):
            x = F.col(f).cast("double")
            if fill_null is not None:
                x = F.coalesce(x, F.lit(fill_null))
            out.append(((x - F.lit(m)) / F.lit(s)).alias(prefix + f))
        return out

    def to_dict(self) -> dict:
        return {"features": self.features, "means": self.means, "stds": self.stds}

    @staticmethod
    def from_dict(d: dict) -> "StandardScaler":
        return StandardScaler(list(d["features"]), [float(x) for x in d["means"]], [float(x) for x in d["stds"]])
