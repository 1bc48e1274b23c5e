"""Find benchmark passages in training documents and take them out, with DataFrame functions only.

Benchmark items give windows of a few consecutive words. Every window of every
document is looked up in a broadcast hash table of these, and a hit counts once
its words are the same. Rows leave a document's task only where it holds a
hit, as one list per document.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import reuse

WINDOW = 10
# Windows sent to every executor at once, about 200 bytes each; more of them are searched for in several passes.
MOST_BROADCAST = 1_000_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words hold ASCII letters, digits and all characters beyond ASCII; the others stand between them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def normalised_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all other characters beyond ASCII; none for a null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN, -1), "")


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each distinct run of ``window`` words, with the items that hold it, as strings.

    An item of fewer words is one run; one without words has none. The words of
    an item without an id are searched for too, but it is not among the items.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), normalised_words(F.col(text)).alias("words"))
    runs = words.where(F.size("words") > 0).select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1)),
        lambda start: F.slice("words", start, window))).alias("run"))
    return runs.groupBy("run").agg(F.collect_set("item").alias("items"))


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                        window: int = WINDOW, most: int = MOST_BROADCAST) -> DataFrame:
    """For every document its key, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the stretches of words (the first, and the one behind the
    last, from 0) covered by runs of words that an item holds too, ``n_hit``
    the words in them, and ``items`` the ids of those items as sorted strings.
    Both tables name their texts ``text``. A null text has no words. Repeated
    rows give a row each.
    """
    runs = reuse(benchmark_windows(benchmark, item, text, window))
    lengths = sorted(r[0] for r in runs.select(F.size("run")).distinct().collect()) or [window]
    passes = max(1, ceil(runs.count() / most))
    body = documents.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), normalised_words(F.col(text)).alias("words"))
    # Behind its last word every document has an empty window. It meets an empty run, so each document gives a row.
    # An outer explode keeps Spark from splitting texts a second time to look for empty lists.
    windows = body.withColumn("at", F.explode_outer(F.sequence(F.lit(0), F.size("words")))) \
        .withColumn("length", F.explode_outer(F.array(*map(F.lit, lengths)))) \
        .withColumn("hash", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("length"))))
    nothing = F.array().cast("array<string>")
    empty = documents.sparkSession.range(1).select(nothing.alias("run"), nothing.alias("items"))
    hits = []
    for number in range(passes):
        own = runs.where(F.pmod(F.xxhash64("run"), F.lit(passes)) == number)
        own = (own if number else own.unionByName(empty)).withColumn("run_hash", F.xxhash64("run"))
        same = (F.col("hash") == F.col("run_hash")) & (F.slice("words", F.col("at") + 1, F.size("run")) == F.col("run"))
        hits.append(windows.join(F.broadcast(own), same).select(
            "_key", "_hash", F.size("words").alias("n_words"), "at", F.size("run").alias("size"), "items"))
    found = reduce(DataFrame.unionByName, hits).groupBy("_key", "_hash", "n_words").agg(
        F.count(F.when(F.col("size") == 0, 1)).alias("ends"),
        F.collect_list(F.when(F.col("size") > 0, F.struct("at", "size"))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    words = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    return found.withColumn("hit", F.sort_array(F.array_distinct(words))).select(
        F.col("_key").alias(key), F.col("_hash").alias("text_hash"), F.col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"), stretches("hit").alias("spans"), "items",
        F.explode(F.array_repeat(F.lit(0), (F.col("ends") / len(lengths)).cast("int"))).alias("_copy")).drop("_copy")


def stretches(places: str) -> Column:
    """Runs of consecutive numbers in a sorted array, as (start, end) with the end excluded."""
    place = F.col(places)
    starts = F.filter(place, lambda p, i: (i == 0) | (F.get(place, i - 1) != p - 1))
    ends = F.filter(place, lambda p, i: F.coalesce(F.get(place, i + 1), F.lit(-1)) != p + 1)
    return F.zip_with(starts, ends, lambda a, b: F.struct(a, b + 1)).cast("array<struct<start:int,end:int>>")


def remove_documents(documents: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which ``find_benchmark_text`` found nothing."""
    bad = found.where("n_hit > 0").select(F.col(key).alias("_key"), "text_hash")
    return documents.join(bad, documents[key].eqNullSafe(bad["_key"]) & (F.xxhash64(documents[text]) == bad["text_hash"]), "left_anti")


def remove_spans(documents: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, without the found words and what stands before each of them."""
    bad = found.where("n_hit > 0").select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")) \
        .dropDuplicates(["_key", "_hash"])
    joined = documents.join(bad, documents[key].eqNullSafe(bad["_key"]) & (F.xxhash64(documents[text]) == bad["_hash"]), "left")
    # For each word whether it stays: a stretch that does before each span, and one behind the last.
    before = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["end"]))
    stays = F.concat(F.flatten(F.zip_with("_spans", F.slice(before, 1, F.size("_spans")), lambda s, last: F.concat(
        F.array_repeat(F.lit(True), s["start"] - last), F.array_repeat(F.lit(False), s["end"] - s["start"])))))
    parts = F.arrays_zip(F.split(text, WORD, -1).alias("gap"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("word"), stays.alias("stays"))
    clean = F.array_join(F.transform(parts, lambda p: F.when(
        F.coalesce(p["stays"], F.lit(True)), F.concat(p["gap"], F.coalesce(p["word"], F.lit("")))).otherwise("")), "")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(clean)).select(*documents.columns)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that benchmark items hold too, with a digest of those items."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
