"""Figures, later days and sampled rows of the detectors."""

import datetime as dt
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewatch.operators import evaluation as E
from tidewatch.operators.iforest import fit_isolation_forest, sample_pool
from tidewatch.operators.stats import key_hash
from tidewatch.plans import detectors as D
from tidewatch.plans import validation as V


def area(points):
    return sum((b.x - a.x) * (a.y + b.y) / 2 for a, b in zip(points, points[1:]))


def test_curves_of_all_groups_equal_the_curve_of_each(spark):
    rng = random.Random(1)
    rows = [(g, round(rng.gauss(pos, 1), 1), bool(pos)) for g, share in (("a", 0.5), ("b", 0.02), ("none", 0), ("all", 1))
            for pos in (rng.random() < share for _ in range(400))]
    judged = spark.createDataFrame(rows, "model string, score double, pos boolean")
    found = E.curve_points(judged, "model").orderBy("model", "figure", "position").collect()
    for name in ("a", "b", "none", "all"):
        own = judged.where(F.col("model") == name)
        roc = [(r.threshold, r.fpr, r.tpr) for r in E.roc_points(own).orderBy(F.desc_nulls_first("threshold")).collect()]
        pr = [(r.threshold, r.recall, r.precision) for r in E.pr_points(own).orderBy(F.desc_nulls_first("threshold")).collect()]
        for figure, want in (("roc", roc), ("precision_recall", pr)):
            got = [r for r in found if (r.model, r.figure) == (name, figure)]
            assert [(r.threshold, r.x, r.y) for r in got] == want
            assert [r.position for r in got] == list(range(1, len(want) + 1))


def test_figures_agree_with_the_comparison_of_detectors(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    series = {}
    for r in V.detector_figures(spark, root).orderBy("position").collect():
        series.setdefault((r.model, r.figure, r.series), []).append(r)
    for row in D.detector_comparison(spark, root).collect():
        assert area(series[row.model, "roc", "curve"]) == pytest.approx(row.roc_auc)
        assert area(series[row.model, "precision_recall", "curve"]) == pytest.approx(row.pr_auc)
        for name, n in (("normal", row.normal), ("anomalous", row.anomalous)):
            bins = series[row.model, "scores", name]
            assert len(bins) == 45 and sum(b.y for b in bins) == n
        strongest = [abs(r.y) for (model, figure, _), points in series.items() if (model, figure) == (row.model, "correlation")
                     for r in sorted(points, key=lambda p: p.position)]
        assert len(strongest) == (9 if row.model == "firewall" else 10) and max(strongest) <= 1


def test_one_later_day_changes_no_other(spark, data_dir, tmp_path):
    root, other = f"{data_dir}/sf0.001", str(tmp_path / "tables")
    os.mkdir(other)     # not a copy of the folder itself, which may be read-only
    for name in os.listdir(root):
        shutil.copyfile(f"{root}/{name}", f"{other}/{name}")
    gone = "access-20260416"
    lines = spark.read.parquet(f"{root}/web_access_lines.parquet")
    lines.where(~F.col("file_path").contains(gone)).write.parquet(f"{tmp_path}/fewer")
    (tmp_path / "tables" / "web_access_lines.parquet").unlink()
    shutil.copytree(tmp_path / "fewer", f"{other}/web_access_lines.parquet")
    whole, fewer = ({(r.model, r.day): tuple(r)[2:] for r in V.forward_validation(spark, folder).collect()} for folder in (root, other))
    # The files' zones shift a few lines of the day into its neighbours.
    near = {("web", dt.date(2026, 4, day)) for day in (15, 16, 17)}
    assert {k: v for k, v in whole.items() if k not in near} == {k: v for k, v in fewer.items() if k not in near}
    assert whole != fewer and {model for model, _ in whole} == {"web", "ssh"}
    assert min(day for _, day in whole) >= dt.date(2026, 4, 13)
    assert all(caught <= min(anomalous, flagged) <= windows for windows, anomalous, flagged, caught in whole.values())


def test_a_cut_before_all_logs_leaves_nothing_to_train_on(spark, data_dir):
    assert V.forward_validation(spark, f"{data_dir}/sf0.001", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


def test_the_pool_holds_the_rows_with_the_smallest_hashes(spark):
    rows = spark.range(20_000).select("id", F.col("id").cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    want = [r.x for r in rows.orderBy(key_hash(5, "id"), "id").limit(300).collect()]
    assert sample_pool(rows, ["x"], ["id"], 5, 20_000, 300)[:, 0].tolist() == want
    model = fit_isolation_forest(rows, ["x", "y"], ["id"], n_trees=4, contamination=0.1, max_samples=50)
    xs = np.round(model.sample["x"]).astype(int)
    assert model.rows == 20_000 and 50 <= len(model.sample) <= 200 and xs.is_unique
    assert np.allclose(model.sample["y"], xs % 7)


def test_sampled_rows_resemble_the_baseline(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = V.detector_sample_pool(spark, root).collect()
    assert {name: len({r.feature for r in found if r.model == name}) for name in ("firewall", "web", "ssh")} == {"firewall": 9, "web": 13, "ssh": 15}
    flows = D.firewall_baseline(spark, root)[1]
    for r in found:
        trees = 100 if r.model == "firewall" else 200
        held = {"firewall": 0.2, "web": 0, "ssh": 0.25}[r.model]
        assert r.training_rows == r.baseline_rows - int(np.ceil(held * r.baseline_rows))
        assert min(256, r.training_rows) <= r.pool_rows <= min(r.training_rows, trees * 256)
        if r.model == "firewall":
            deviation = flows.agg(F.stddev_pop(r.feature)).first()[0]
            assert abs(r.pool_mean - r.baseline_mean) <= 6 * deviation / r.pool_rows ** 0.5
