"""Benchmark passages in made-up documents, against a plain search."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from tidewatch.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(contamination.CAPITALS, contamination.SMALL)


@pytest.fixture(scope="module")
def tables():
    """Documents that hold whole items, parts of items and overlapping items; odd rows and short items too."""
    rng = random.Random(11)
    words = ["alpha", "Beta", "été", "ÉTÉ", "x1", "42", "中文", "of", "the"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", ".\n", "_"]) for _ in range(n))
    items = [(i, text(rng.randint(9, 30))) for i in range(30)] + [(30, "Only four words here"), (31, ""), (32, None), (33, "½"),
                                                                  (None, "a passage without any id of its own to be found by"), (3, text(12))]
    docs = []
    for i in range(120):
        parts = [text(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            own = rng.choice(items)[1] or ""
            parts += [own[rng.randint(0, 20):].upper() if rng.random() < 0.3 else own, text(rng.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    docs += [(500, None), (501, ""), (502, "..."), (503, "only FOUR words, here ½"), (None, items[2][1]), docs[7], docs[7], (8, "other text")]
    return docs, items


def plain(text, items, window=10):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, body in items:
        own = WORD.findall((body or "").translate(LOWER))
        runs = {tuple(own[i:i + window]) for i in range(max(1, len(own) - window + 1))} - {()}
        for run in runs:
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("most", [1_000_000, 90])
def test_found_words_equal_a_plain_search(spark, tables, most):
    docs, items = tables
    found = contamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")).withColumn("words", F.lit("clash")),
        spark.createDataFrame(items, "item_id long, text string"), most=most).collect()
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, [x for s in r.spans for x in range(s.start, s.end)], r["items"]) for r in found)
    expected = [(i, *plain(text, items)) for i, text in docs]
    assert got == sorted((str(i), n, len(hit), hit, ids) for i, n, hit, ids in expected)
    assert any(n > 0 for _, _, n, _, _ in got) and any(n == 0 for _, _, n, _, _ in got)
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))


def test_removal_leaves_all_other_words(spark, tables):
    docs, items = tables
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    found = contamination.find_benchmark_text(documents, spark.createDataFrame(items, "item_id long, text string"))
    clean = contamination.remove_spans(documents, found).collect()
    expected = []
    for i, text in docs:
        hit = set(plain(text, items)[1])
        expected.append((str(i), [w for k, w in enumerate(WORD.findall(text or "")) if k not in hit]))
        if not hit:
            assert (i, text, "kept") in clean
    assert sorted((str(r.doc_id), WORD.findall(r.text or "")) for r in clean) == sorted(expected)
    left = contamination.remove_documents(documents, found).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in documents.collect() if not plain(r.text, items)[1])


def test_a_span_goes_with_what_stands_before_its_words(spark):
    documents = spark.createDataFrame([(1, "Keep this. One two three! And this.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    found = contamination.find_benchmark_text(documents, benchmark)
    assert contamination.remove_spans(documents, found).first().text == "Keep this! And this."


def test_empty_tables(spark, tables, tmp_path):
    docs, items = tables
    documents, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert contamination.find_benchmark_text(documents.limit(0), benchmark).count() == 0
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = contamination.benchmark_contamination(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and not any(r.contaminated for r in rows)
    assert {r.items_sha256 for r in rows} == {hashlib.sha256(b"").hexdigest()}
