"""Curves, areas and reports against direct computations."""

import random
from pyspark.sql import functions as F
from tidewatch.operators import evaluation as E
from tidewatch.operators.stats import global_row_number


def _lab(spark, pairs):
    df = spark.createDataFrame(pairs, "score double, pos boolean")
    return E.labelled(df, "score", F.col("pos"))


def test_documented_example(spark):
    lab = _lab(spark, [(0.9, True), (0.9, False), (0.5, True), (0.1, False)])
    assert abs(E.roc_auc(lab) - 0.625) < 1e-12
    assert abs(E.pr_auc(lab) - 2 / 3) < 1e-12
    pr = sorted((r.recall, r.precision) for r in E.pr_points(lab).collect())
    assert pr == [(0.0, 1.0), (0.5, 0.5), (1.0, 2 / 3)]


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, False), (False, False)], "a boolean, p boolean")
    cm = {(r.actual, r.predicted): r.records for r in E.confusion(df, F.col("a"), F.col("p")).collect()}
    assert cm == {("normal", "normal"): 2, ("normal", "anomalous"): 0, ("anomalous", "normal"): 1,
                  ("anomalous", "anomalous"): 1}
    rep = {r.label: r for r in E.classification_report(E.confusion(df, F.col("a"), F.col("p"))).collect()}
    assert rep["anomalous"].precision == 1.0 and rep["anomalous"].recall == 0.5
    assert abs(rep["normal"].precision - 2 / 3) < 1e-12 and rep["accuracy"].f1 == 0.75
    assert rep["accuracy"].precision is None and rep["weighted avg"].support == 4


def test_histogram_bins(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 0.5), ("b", 3.0)], "class string, v double")
    rows = E.histogram(df, "v", "class", 45).collect()
    assert len(rows) == 90
    a = {r.bin: r.records for r in rows if r["class"] == "a"}
    assert a[1] == 1 and a[45] == 1 and a[23] == 1 and sum(a.values()) == 3
    b = [r for r in rows if r["class"] == "b" and r.records]
    assert len(b) == 1 and abs(b[0].bin_start - (2.5 + 22 / 45)) < 1e-9


def test_global_row_number_and_running_totals(spark):
    rng = random.Random(4)
    rows = [(f"h{rng.randint(0, 9)}", i, round(rng.random(), 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "host string, hour int, s double")
    order = [F.desc("s"), F.asc("host"), F.asc("hour")]
    got = {(r.host, r.hour): r.rank for r in global_row_number(df, order, ranges=7).collect()}
    want = {(h, t): i + 1 for i, (h, t, _) in enumerate(sorted(rows, key=lambda r: (-r[2], r[0], r[1])))}
    assert got == want
    counts = spark.createDataFrame([(float(i), i % 3) for i in range(50)], "score double, p long")
    cum = {r.score: r.cum_p for r in E.running_totals(counts, "score", ["p"], descending=True, ranges=5).collect()}
    for i in range(50):
        assert cum[float(i)] == sum(j % 3 for j in range(i, 50))
