"""Collocations of made-up texts against plain counting."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidewatch.llm import collocations

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Texts with common phrases, rare words, ties, repeated rows, empty pieces and odd characters."""
    rng = random.Random(5)
    words = ["New", "york", "City", "a", "a", "b", "É", "é", "x y", "中文", "z\x1c"]
    out = []
    for i in range(250):
        parts = [rng.choice([*words, f"rare{rng.randrange(400)}", "in New York City", "a a a"]) + rng.choice([" "] * 6 + ["\t", ", ", ". ", "\n", "\x0b", "?!"])
                 for _ in range(rng.randrange(40))]
        out.append((i, "".join(parts), rng.choice(["en", "en", "de", None, "und", "x\ny"])))
    return [*out, out[1], out[1], (900, None, "en"), (901, "", "fr"), (902, " .\n", None), (None, "new york city " * 40, "only")]


def plain(rows, longest=3, least=10, most=2000):
    counts = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        n = sum(f for phrase, f in own.items() if len(phrase) == 1)
        frequent = {p: f for p, f in own.items() if len(p) > 1 and f >= least}
        scored = []
        for p, a in frequent.items():
            inside = [f for q, f in frequent.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * f >= 50 * a for f in inside):
                continue
            score, k = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


@pytest.mark.parametrize("longest, most, most_numbered", [(3, 2000, 5_000_000), (3, 2000, 3), (4, 7, 5_000_000), (2, 2000, 5_000_000)])
def test_collocations_equal_plain_counting(spark, rows, longest, most, most_numbered):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("f", F.lit("clash")).withColumn("w1", F.lit(1))
    found = collocations.collocations(frame, longest=longest, most=most, most_numbered=most_numbered).collect()
    assert found and sorted(map(tuple, found)) == plain(rows, longest, most=most)


def test_counts_beyond_64_bits_stay_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 3_000_000_023
    counted = spark.createDataFrame([("en", ["p"], "p", left), ("en", ["q"], "q", right), ("en", ["p", "q"], "p q", a)],
                                    "lang string, words array<string>, phrase string, f long")
    row = collocations.score_phrases(counted).first()
    assert (row.a, row.l, row.r, row.score) == (a, left, right, 1000000 * a * a // (left * right))


def test_an_empty_table_has_no_collocations(spark, rows):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
