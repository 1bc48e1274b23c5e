"""Phrases whose words stand together more often than their own counts explain.

Only the longest windows are counted from the texts: the word at each place and
the ones that follow it, filled up with nulls where the piece ends. Every
occurrence of a shorter phrase begins exactly one such window, so a rollup over
the window's leading columns gives the counts of all shorter phrases.
Words are numbered first, so that windows are small to move; a word too rare
for any phrase needs no number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.arrow import Words, hash_strings, text_slices
from tidewatch.session import reuse

LONGEST = 3
LEAST_COUNT = 10
# A phrase is dropped if a longer one makes up this percentage of its occurrences.
CONTAINED_PERCENT = 50
MOST_PHRASES = 2000
PIECE_ENDS = "[.,;:!?\\n-\\r]"
UNKNOWN = "und"
# Numbered words are sent to every task, about 40 bytes each; with more of them, windows hold the words themselves.
MOST_NUMBERED = 5_000_000
# Parts of a language that are ranked on their own before the whole.
PARTS = 64
# Bytes of text whose words are counted at once; sorting their windows takes about 40 times as much memory.
SLICE = 4 << 20
# Rows handed on at once.
BATCH = 50_000


class SliceWords:
    """Words of a slice of texts, in pieces that end at punctuation or a line break, A-Z in lower case.

    ``codes`` number the slice's distinct pairs of language and word in
    ``names`` (language, line feed, word); words of one piece share an ``owner``.
    """

    def __init__(self, part: pa.RecordBatch):
        lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part.column("text"), "")), PIECE_ENDS)
        langs = part.column("lang").dictionary_encode()
        words = Words(lists.flatten())
        self.owners = words.owners()
        of_piece = np.repeat(langs.indices.to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
        most = max(1, len(words.vocabulary))
        pairs, self.codes = np.unique(of_piece[self.owners].astype(np.int64) * most + words.codes, return_inverse=True)
        self.names = pc.binary_join_element_wise(
            langs.dictionary.take(pa.array(pairs // most)), words.vocabulary.take(pa.array(pairs % most)), "\n")
        self.codes = self.codes.astype(np.int32)


def read_words(documents: DataFrame, text: str, lang: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))


def word_counts(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences ``f`` of each ``name`` (language, line feed, word)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE):
            words = SliceWords(part)
            yield pa.RecordBatch.from_arrays([words.names, pa.array(np.bincount(words.codes, minlength=len(words.names)))], ["name", "f"])

    return read_words(documents, text, lang).mapInArrow(run, "name string, f long").groupBy("name").agg(F.sum("f").alias("f"))


def number(names: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The names in the order of their numbers, the numbers in the order of the names' hashes, and these hashes."""
    hashes = hash_strings(names)
    order = np.argsort(hashes, kind="stable")
    return names, order, hashes[order]


def look_up(names: pa.Array, numbered: pa.Array, order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The number of each name, -1 for one without; equal hashes alone don't make equal names."""
    if not len(numbered):
        return np.full(len(names), -1)
    at = order[np.minimum(np.searchsorted(hashes, hash_strings(names)), len(hashes) - 1)]
    return np.where(pc.equal(numbered.take(pa.array(at)), names).to_numpy(zero_copy_only=False), at, -1)


def columns(n: int) -> list[str]:
    return [f"w{i + 1}" for i in range(n)]


def longest_windows(documents: DataFrame, numbers: Broadcast | None, longest: int, text: str, lang: str) -> DataFrame:
    """Occurrences ``f`` of each window ``w1``, ``w2``, ... of ``longest`` words, by number or, without numbers, by name.

    From the end of a piece or the first word without a number on, a window holds nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE):
            words = SliceWords(part)
            codes = words.codes if numbers is None else look_up(words.names, *numbers.value)[words.codes]
            window = [codes.astype(np.int32)]
            for i in range(1, longest):
                follows = np.full(len(codes), -1, np.int32)
                inside = words.owners[i:] == words.owners[:-i]
                follows[:-i] = np.where(inside & (window[-1][:len(inside)] >= 0), codes[i:], -1)
                window.append(follows)
            order = np.lexsort(window[::-1])
            order = order[np.searchsorted(window[0][order], 0):]
            window = [column[order] for column in window]
            first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in window], axis=0))) if len(order) else order
            found = [pa.array(c[first], mask=c[first] < 0) for c in window]
            if numbers is None:
                found = [words.names.take(c) for c in found]
            rows = pa.RecordBatch.from_arrays([*found, pa.array(np.diff(np.append(first, len(order))))], [*columns(longest), "f"])
            for start in range(0, rows.num_rows, BATCH):
                yield rows.slice(start, BATCH)

    kind = "string" if numbers is None else "int"
    schema = ", ".join([*[f"{name} {kind}" for name in columns(longest)], "f long"])
    return read_words(documents, text, lang).mapInArrow(run, schema).groupBy(*columns(longest)).agg(F.sum("f").alias("f"))


def phrase_counts(documents: DataFrame, words: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, text: str = "text",
                  lang: str = "lang", most_numbered: int = MOST_NUMBERED) -> DataFrame:
    """(lang, words, f) of every phrase of up to ``longest`` words found ``least`` times or more, from the counts of all words."""
    frequent = reuse(words.where(F.col("f") >= least))
    numbers = None
    if frequent.count() <= most_numbered:
        # The most frequent words get the smallest numbers, which take the least space.
        names = frequent.orderBy(F.desc("f"), "name").select("name").toArrow().column(0).combine_chunks()
        numbers = documents.sparkSession.sparkContext.broadcast(number(names))
    windows = longest_windows(documents, numbers, longest, text, lang)
    leading = columns(longest - 1)
    summed = windows.rollup(*leading).agg(F.sum("f").alias("f"), F.grouping_id().alias("left_out"))
    # Columns are left out from the last one on, so 2 ** n - 1 stands for n columns.
    # One condition on counts and words: on words alone it would sink below the counting of one branch, and both would read the texts.
    shorter = summed.select(F.slice(F.array(*leading), 1, longest - 1 - F.bit_count("left_out")).alias("codes"), "f")
    counted = windows.select(F.array(*columns(longest)).alias("codes"), "f").unionByName(shorter) \
        .where(F.when(F.col("f") >= least, (F.size("codes") > 0) & ~F.exists("codes", lambda w: w.isNull())))
    named = counted.withColumnRenamed("codes", "names") if numbers is None else with_names(counted, numbers)
    return named.select(F.regexp_extract(F.get("names", F.lit(0)), r"(?s)^(.*)\n", 1).alias("lang"),
                        F.transform("names", lambda name: F.substring_index(name, "\n", -1)).alias("words"), "f")


def with_names(counted: DataFrame, numbers: Broadcast) -> DataFrame:
    """Put names in place of the numbers in ``codes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes")
            ends = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False))])
            names = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers.value[0].take(codes.flatten()))
            yield pa.RecordBatch.from_arrays([names, batch.column("f")], ["names", "f"])

    return counted.mapInArrow(run, "names array<string>, f long")


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, most: int = MOST_PHRASES,
                 text: str = "text", lang: str = "lang", most_numbered: int = MOST_NUMBERED) -> DataFrame:
    """The ``most`` best-scored phrases of two to ``longest`` words per language.

    Cut in two, a phrase found a times whose parts are found l and r times
    scores floor(1000000 a a / (l r)); its weakest cut counts, of equal ones
    the first. Phrases that mostly occur within a longer one are dropped.
    Columns: lang, rank (from 1; by score, then a, then phrase), phrase, a, l,
    r, n (all words of the language) and score. Counts are exact. A null text
    has no words, a null language is ``und``, and repeated rows count again.
    """
    all_words = reuse(word_counts(documents, text, lang))
    sizes = all_words.groupBy(F.regexp_extract("name", r"(?s)^(.*)\n", 1).alias("lang")).agg(F.sum("f").alias("n"))
    phrases = reuse(phrase_counts(documents, all_words, longest, least, text, lang, most_numbered)
                    .select("lang", "words", joined(F.col("words")).alias("phrase"), "f"))
    return best_phrases(score_phrases(phrases), most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Counts ``a``, ``l`` and ``r`` and the score of each phrase of two or more words that no longer one mostly explains."""
    candidates = phrases.where(F.size("words") > 1)
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")) \
        .withColumn("first", joined(F.slice("words", F.lit(1), F.col("cut")))) \
        .withColumn("rest", joined(F.slice("words", F.col("cut") + 1, F.size("words"))))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]) \
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return scored.join(within_longer(candidates), ["lang", "phrase"], "left") \
        .where(100 * F.coalesce("longer", F.lit(0)) < CONTAINED_PERCENT * F.col("a")) \
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def within_longer(candidates: DataFrame) -> DataFrame:
    """For each phrase within a longer candidate, the count of the most frequent such candidate."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: joined(F.slice("words", start, size)))))
    return candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f") \
        .groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, ranked in parts first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(PARTS)), F.lit(0)):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    return scored.withColumn("rank", F.col("rank").cast("long"))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best phrases of two or three words of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
