"""Quality rules on documents and verdicts on the hosts they come from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.arrow import Words, add_columns, hash_strings, mix, sums, window_hashes
from tidewatch.session import reuse

WINDOW = 8
LEAST_WORDS = 20
REPEAT_PERCENT = 30
# A host is refused when its shrunk rate of failing documents is above this.
HOST_FAILURES = 0.6

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """Words of each text inside a window of ``width`` words that occurs twice or more in that text."""
    hashes = window_hashes(hash_strings(words.vocabulary)[words.codes], width)
    if not len(hashes):
        return np.zeros(len(words.offsets) - 1, np.int64)
    owners = words.owners()
    inside = np.flatnonzero(owners[:len(hashes)] == owners[width - 1:])
    keys = mix(hashes[inside] + mix(owners[inside]))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    starts = inside[np.union1d(order[1:][same], order[:-1][same])]
    edges = np.zeros(len(words.codes) + 1, np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return sums(np.cumsum(edges[:-1]) > 0, words.offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    encoded = lists.flatten().dictionary_encode()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(counts)), counts)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    filled = pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy(zero_copy_only=False) > 0
    held = filled[codes] if len(codes) else np.zeros(0, bool)
    owners, codes = owners[held], codes[held].astype(np.int64)
    distinct = np.unique(owners * (len(encoded.dictionary) + 1) + codes)
    return (np.bincount(owners, minlength=len(counts))
            - np.bincount(distinct // (len(encoded.dictionary) + 1), minlength=len(counts)))


def measure(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    return [pa.array(x, pa.int64()) for x in (
        words.counts, sums(lengths[words.codes], words.offsets),
        pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False),
        repeated_lines(texts), repeated_words(words))]


def quality_measures(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the measures and ``base_failed``: under 20 words, or over 30% of words in repeated windows.

    Every row stays, with the columns in ``keep`` (all by default); a null text counts as empty.
    """
    return add_columns(documents, text, MEASURES, measure, keep).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the failure rate over hosts, by the method of moments.

    Hosts that differ no more than chance allows give a prior as heavy as
    all documents together, so each host then gets the common rate.
    """
    total = hosts.agg(F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.count("*").alias("hosts")).first()
    if not total["n"]:
        return 1.0, 1.0
    mean = (total["failed"] + 0.5) / (total["n"] + 1)
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(F.sum(F.col("n") * (rate - mean) ** 2)).first()[0] / total["n"]
    chance = mean * (1 - mean) * total["hosts"] / total["n"]
    weight = (mean * (1 - mean) - spread) / (spread - chance) if spread > chance else total["n"]
    weight = min(max(weight, 1.0), float(total["n"]))
    return mean * weight, (1 - mean) * weight


def host_verdicts(measured: DataFrame, host: str, most: float = HOST_FAILURES) -> DataFrame:
    """One row per host (null is one too): documents, failures, shrunk failure rate and ``host_ok``."""
    hosts = reuse(measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")))
    alpha, beta = beta_prior(hosts)
    return hosts.withColumn("failure_rate", (F.col("failed") + alpha) / (F.col("n") + alpha + beta)) \
        .withColumn("host_ok", F.col("failure_rate") <= most)


def judge_documents(measured: DataFrame, host: str = "source") -> DataFrame:
    """Keep a document if it passes the rules itself and its host's shrunk failure rate is low enough."""
    verdicts = host_verdicts(measured, host).select("host", "failure_rate", "host_ok")
    joined = measured.join(verdicts, measured[host].eqNullSafe(verdicts["host"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_ok"))


def host_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and the final verdict for every document; a document's host is its source."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    measured = reuse(quality_measures(documents, keep=["doc_id", "source"]))
    return judge_documents(measured).select("doc_id", *[c.split()[0] for c in MEASURES.split(", ")],
                                            "base_failed", "kept", "failure_rate")
