"""Isolation Forest, scaler, exact quantiles and the seeded hold-out."""

import math
import random

import numpy as np
from pyspark.sql import functions as F
from tidewatch.operators.iforest import IsolationForestModel, average_path_length, fit_isolation_forest
from tidewatch.operators.stats import StandardScaler, exact_quantile, holdout_flags, smallest_k


def _points(spark, n=1500, seed=5):
    rng = random.Random(seed)
    rows = [(i, rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(n)]
    rows += [(n + j, 12.0 + j, -11.0, 9.0) for j in range(5)]  # planted outliers
    return spark.createDataFrame(rows, "id long, a double, b double, c double")


def test_c_of_n():
    assert average_path_length(1) == 0 and average_path_length(2) == 1
    assert abs(average_path_length(256) - 10.24477) < 1e-4


def test_planted_outliers_rank_first_and_share_is_contamination(spark):
    df = _points(spark)
    model = fit_isolation_forest(df, ["a", "b", "c"], ["id"], n_trees=50, contamination=0.1, seed=42)
    scored = model.transform(df).collect()
    top = sorted(scored, key=lambda r: -r.anomaly_score)[:5]
    assert {r.id for r in top} == set(range(1500, 1505))
    n = len(scored)
    flagged = sum(r.is_anomaly for r in scored)
    assert flagged == n - 1 - math.floor(0.9 * (n - 1))
    assert all(-1 < r.anomaly_score < 1 for r in scored)


def test_scores_do_not_depend_on_partitioning_and_survive_reload(spark, scratch):
    df = _points(spark, 600)
    m1 = fit_isolation_forest(df, ["a", "b", "c"], ["id"], n_trees=20, contamination=0.05, seed=7)
    m2 = fit_isolation_forest(df.repartition(7), ["a", "b", "c"], ["id"], n_trees=20, contamination=0.05, seed=7)
    s1 = {r.id: r.anomaly_score for r in m1.transform(df).collect()}
    s2 = {r.id: r.anomaly_score for r in m2.transform(df.repartition(3)).collect()}
    assert s1 == s2
    m1.save(spark, f"{scratch}/model")
    loaded = IsolationForestModel.load(spark.newSession(), f"{scratch}/model")
    s3 = {r.id: r.anomaly_score for r in loaded.transform(df).collect()}
    assert s3 == s1 and loaded.features == ["a", "b", "c"]
    one = loaded.transform(df.filter("id = 3")).first().anomaly_score
    assert one == s1[3]


def test_exact_quantile_matches_numpy(spark):
    rng = random.Random(2)
    vals = [round(rng.random(), 3) for _ in range(5001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for q in (0.0, 0.35, 0.65, 0.88, 0.95, 1.0):
        assert abs(exact_quantile(df, "v", q) - float(np.quantile(vals, q))) < 1e-12


def test_holdout_is_exact_and_seeded(spark):
    df = spark.range(1001).select(F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file_path"),
                                  F.col("id").alias("line_no"))
    a = {(r.file_path, r.line_no) for r in holdout_flags(df, ["file_path", "line_no"], 0.2, 42).collect()
         if r.held_out}
    b = {(r.file_path, r.line_no) for r in
         holdout_flags(df.repartition(5), ["file_path", "line_no"], 0.2, 42).collect() if r.held_out}
    c = {(r.file_path, r.line_no) for r in holdout_flags(df, ["file_path", "line_no"], 0.2, 43).collect()
         if r.held_out}
    assert len(a) == math.ceil(0.2 * 1001) and a == b and a != c


def test_smallest_k_breaks_ties_by_keys(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5), ("d", 2.0)], "k string, v double")
    got = sorted(r.k for r in smallest_k(df, "v", ["k"], 2).collect())
    assert got == ["a", "c"]


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, y double")
    s = StandardScaler.fit(df, ["x", "y"])
    assert s.means == [2.0, 5.0] and s.stds == [1.0, 1.0]


def test_exact_quantile_with_narrowing_brackets(spark, monkeypatch):
    import tidewatch.operators.stats as ST
    monkeypatch.setattr(ST, "BRACKET_ROWS", 20)
    monkeypatch.setattr(ST, "ACCURACY", 50)
    rng = random.Random(9)
    vals = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 200
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for q in (0.05, 0.5, 0.88, 0.99):
        assert abs(ST.exact_quantile(df, "v", q) - float(np.quantile(vals, q))) < 1e-12
    got = sorted(r.k for r in smallest_k(spark.createDataFrame([(str(i), float(i % 5)) for i in range(40)],
                                                                "k string, v double"), "v", ["k"], 11).collect())
    assert got == sorted([str(i) for i in range(40) if i % 5 == 0] + ["1", "11", "16"])


def test_scores_equal_a_plain_walk_of_the_trees(spark):
    model = fit_isolation_forest(_points(spark, 400), ["a", "b", "c"], ["id"], n_trees=10, contamination=0.1, seed=3)
    trees = [{r.node_id: r for r in rows.itertuples()} for _, rows in model.nodes.groupby("tree_id")]
    x = np.random.default_rng(4).normal(size=(50, 3))
    x[0, 0], x[1] = np.inf, [trees[0][0].threshold] * 3    # a value on a threshold goes left

    def steps(tree, row):
        node = tree[0]
        while node.feature >= 0:
            node = tree[node.left if row[node.feature] <= node.threshold else node.right]
        return node.depth + average_path_length(node.size)
    want = [2 ** (-sum(steps(t, row) for t in trees) / len(trees) / average_path_length(model.psi)) for row in x]
    assert np.allclose(model.raw_scores(x), want, rtol=1e-12, atol=0)
