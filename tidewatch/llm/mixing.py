"""Mix sources to target weights by Pareto order sampling, with DataFrame functions only.

A source's target may be a multiple of its size. Whole copies of every
document come first; for the rest documents are ranked by their random odds
divided by their inclusion odds, and the lowest ranks are taken until the
target number of words is reached. So the sample has a fixed size, and
documents can have unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.session import reuse

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
# Ranks of a source are added up in so many bins, so that no task needs to sort a whole source.
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def pareto_rank(key: str, text: str, importance: Column) -> Column:
    """Random odds over inclusion odds, squeezed into (0, 1); the same on every run.

    All documents of a source share a factor of their inclusion odds, which
    leaves their order alone; ``importance`` is the factor that differs.
    """
    chance = (F.pmod(F.xxhash64(key, text, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = chance / (1 - chance) / F.greatest(importance, F.lit(1e-9))
    return ratio / (1 + ratio)


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Target words of each source from ``source`` and ``source_size`` (one row for each source).

    The weights repeat over the sources in order of their names, null last.
    A source stops at ``most_copies`` times its size and the others share
    the excess by weight: each gets ``level`` times its weight, where the
    level is the first that the sources still below their limit can take.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))) \
        .withColumn("limit", F.col("source_size") * float(most_copies))
    full_at = F.col("limit") / F.col("weight")
    before = Window.orderBy(full_at, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    stepped = weighted.select(
        "*", full_at.alias("full_at"),
        ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
         / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))).alias("level"))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return stepped.select("source", "source_size", F.when(
        level.isNull(), F.col("limit")).otherwise(F.least("limit", level * F.col("weight"))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, importance: Column | None = None, key: str = "doc_id",
                text: str = "text", source: str = "source", whole: bool = False) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (of the source) and ``taken`` to every document.

    Sizes are words. ``taken`` counts repeats; the last document taken of a
    source may be taken in part (its first words), so sources meet their
    targets to the word. With ``whole`` that document is taken or left as a
    whole, whichever lands nearer to the target, and no text is ever cut. A
    null text has size 0, a null source is a source, and repeated rows are
    documents of their own. Columns of these names are replaced.
    """
    importance = F.lit(1.0) if importance is None else importance
    sized = documents.drop("size", "source_size", "target", "taken").select(
        "*", word_count(F.col(text)).alias("size"), pareto_rank(key, text, importance).alias("_rank")) \
        .withColumn("_bin", F.floor(F.col("_rank") * BINS).cast("int"))
    bins = reuse(sized.groupBy(F.col(source).alias("source"), "_bin").agg(F.sum("size").alias("words")))
    goals = targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_copies)
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select("source", "_bin", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before")) \
        .join(goals.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))) \
        .select(F.col("source").alias("_source"), F.col("_bin").alias("_place"), "_before", "source_size", "target")
    within = Window.partitionBy(source, "_bin").orderBy("_rank", key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sized.withColumn("_ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - copies * F.col("source_size")).cast("long") - F.col("_before") - F.col("_ahead")
    extra = F.when((rest > 0) & (2 * rest >= F.col("size")), F.col("size")).otherwise(0) if whole else \
        F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return ranked.join(offsets, ranked[source].eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_place"))) \
        .withColumn("taken", (copies * F.col("size") + extra).cast("long")) \
        .drop("_source", "_place", "_before", "_ahead", "_rank", "_bin")


def mixed_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents that a mix takes: one row for each copy, a partial copy cut after its last word."""
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rest = (F.col("taken") - whole * F.col("size")).cast("int")
    # Each piece is one word with the white space before it.
    cut = F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, rest), "")
    copies = F.concat(F.array_repeat(F.col(text), whole), F.when(rest > 0, F.array(cut)).otherwise(F.array()))
    return mixed.withColumn("_copy", F.explode(copies)).withColumn(text, F.col("_copy")) \
        .drop("_copy", "size", "source_size", "target", "taken")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of whole documents takes of each, at weights 3, 1, 2 and 150% of all words."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents, whole=True).select("doc_id", "source", "size", "source_size", "target", "taken")
