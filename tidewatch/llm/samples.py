"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Longer texts are not drawn for training; scoring always reads whole texts.
LONGEST_SAMPLE_TEXT = 20_000
# Times as many texts are drawn as are wanted, so that others can take the place of near copies.
SPARE = 3
# Parts of a label that are ranked on their own before the whole.
PARTS = 64
# Hashes that stand for a text when near copies are looked for.
SKETCH = 32


def not_held_out(key: str, folds: int, fold: int):
    """True for rows whose fold (a checksum of the key's decimal text) is not the held-out one."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(fold)) != fold


def drawn_texts(documents: DataFrame, label: str, key: str, most: int, text: str = "text",
                labels: DataFrame | None = None) -> DataFrame:
    """(draw, text, label) of SPARE times ``most`` documents of each label at most, drawn by a hash of key and text.

    Labels are a column of ``documents``, or come from ``labels`` by key. Null
    keys, labels and texts and texts over LONGEST_SAMPLE_TEXT characters are
    not drawn. Of equal texts with one label only one can be drawn. Only keys and
    hashes are shuffled; the texts are then looked up with the drawn hashes.
    """
    usable = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull() & (F.length(text) <= LONGEST_SAMPLE_TEXT))
    draw = F.xxhash64(key, text).alias("draw")
    hashes = [F.col(key), draw, F.xxhash64(text).alias("body")]
    marks = usable.select(*hashes, label) if labels is None else usable.select(*hashes).join(labels.select(key, label), key)
    chosen = marks.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label"), "body").agg(F.min("draw").alias("draw"))
    # First within parts of a label, so that no task sorts a whole label.
    for part in (F.pmod("draw", F.lit(PARTS)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("label", part).orderBy("draw"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= SPARE * most).select("label", "draw")
    return usable.select(draw, F.col(text).alias("text")).join(F.broadcast(chosen), "draw").select("draw", "text", "label")


def sampled(drawn: list[tuple], most: int) -> list[tuple]:
    """(text, label) of at most ``most`` drawn texts of each label, in the order of their draws, without near copies."""
    return without_copies([(text, label) for _, text, label in sorted(drawn, key=lambda r: (str(r[2]), r[0]))], most)


def per_class_sample(documents: DataFrame, label: str, key: str, most: int, text: str = "text",
                     labels: DataFrame | None = None) -> list[tuple]:
    """(text, label) of at most ``most`` documents of each label (see ``drawn_texts``), of near copies only one."""
    return sampled(drawn_texts(documents, label, key, most, text, labels).collect(), most)


def sketch(text: str) -> list[int]:
    """The smallest hashes of the text's runs of five words: a fair sample of the whole text, the same for equal runs."""
    words = text.lower().split()
    return heapq.nsmallest(SKETCH, {zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))})


def without_copies(rows: list[tuple], most: int) -> list[tuple]:
    """The first ``most`` texts of each label that are no near copies of earlier ones with that label.

    Near copies would count as evidence again and again. They share three
    quarters of their sketch; a common header or footer alone makes no copy.
    """
    holders: dict[tuple, list[int]] = defaultdict(list)
    counts: Counter = Counter()
    kept: list[tuple] = []
    for text, label in rows:
        if counts[label] == most:
            continue
        marks = sketch(text)
        shared = Counter(i for mark in marks for i in holders[label, mark])
        if shared and 4 * max(shared.values()) >= 3 * len(marks):
            continue
        for mark in marks:
            holders[label, mark].append(len(kept))
        kept.append((text, label))
        counts[label] += 1
    return kept
