"""Detector jobs: build features, fit an Isolation Forest, score, evaluate.

Presets (seed 42 everywhere):

=========  ======  ===========================  =========  =====  =============
Detector   Inputs  Baseline (training rows)     Held out   Trees  Contamination
=========  ======  ===========================  =========  =====  =============
firewall   9       action exactly 'allow'       20%        100    0.35
web        13      every host-hour              none       200    0.05
ssh        15      windows with pseudo-label 0  25%        200    0.12
=========  ======  ===========================  =========  =====  =============

Feature tables are materialised once per job (``tidewatch.session.reuse``)
because fitting reads them several times (counts, the sample pool, the
threshold and the final scoring).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.operators import evaluation as E
from tidewatch.operators import features as FE
from tidewatch.operators.iforest import IsolationForestModel, fit_isolation_forest
from tidewatch.operators.stats import StandardScaler, global_row_number, holdout_flags, smallest_k
from tidewatch.operators import parsing as P
from tidewatch.plans.catalog import LogTables
from tidewatch.sources import tables as TB
from tidewatch.session import reuse, run_folder
from tidewatch.sources import sinks

SEED = 42


@dataclass(frozen=True)
class Preset:
    n_trees: int
    contamination: float
    holdout: float


FIREWALL = Preset(100, 0.35, 0.2)
WEB = Preset(200, 0.05, 0.0)
SSH = Preset(200, 0.12, 0.25)
SSH_MIN_QUIET = 50


# ----------------------------------------------------------------------- web
def web_forest(windows: DataFrame) -> IsolationForestModel:
    """A forest trained on all given host-hours."""
    return fit_isolation_forest(windows, FE.WEB_INPUTS, ["host", "hour"], n_trees=WEB.n_trees,
                                contamination=WEB.contamination, seed=SEED)


def fit_web(spark: SparkSession, root: str) -> tuple[DataFrame, IsolationForestModel]:
    """Host-hour windows (persisted) and a forest trained on all of them."""
    windows = reuse(LogTables(spark, root).web_windows())
    return windows, web_forest(windows)


def score_web(windows: DataFrame, model: IsolationForestModel) -> DataFrame:
    scored = model.transform(windows)
    return scored.withColumn("verdict", F.when(F.col("is_anomaly"), "ANOMALY").otherwise("normal"))


def score_metrics(scored: DataFrame) -> dict:
    row = scored.agg(F.count(F.lit(1)).alias("total"), F.count_if("is_anomaly").alias("flagged"),
                     F.min("anomaly_score").alias("min"), F.max("anomaly_score").alias("max"),
                     F.avg("anomaly_score").alias("mean"), F.stddev_samp("anomaly_score").alias("std")).first()
    d = row.asDict()
    d["rate"] = d["flagged"] / d["total"] if d["total"] else None
    return d


def run_web_detector(spark: SparkSession, root: str, out_dir: str | None) -> DataFrame:
    """Fit and score the web detector; with ``out_dir``, write features, model, scores, flagged and metrics."""
    windows, model = fit_web(spark, root)
    scored = reuse(score_web(windows, model))
    if out_dir:
        tables = LogTables(spark, root)
        lines = tables.raw_lines(TB.WEB_LINES)
        sinks.write_table(P.parse_audit("web", lines, P.web_events(lines)), f"{out_dir}/parse_audit")
        sinks.write_table(windows, f"{out_dir}/window_features")
        model.save(spark, f"{out_dir}/model")
        sinks.write_table(scored, f"{out_dir}/scored_windows")
        sinks.write_table(scored.filter("is_anomaly"), f"{out_dir}/flagged_windows")
        sinks.write_json_document(spark, score_metrics(scored), f"{out_dir}/metrics")
    return scored


def web_detector(spark: SparkSession, root: str) -> DataFrame:
    """Every host-hour scored by a 200-tree forest at 5% contamination, with its verdict."""
    scored = run_web_detector(spark, root, run_folder(spark, "web_detector"))
    return scored.select("host", "hour", *FE.WEB_INPUTS, "anomaly_score", "is_anomaly", "verdict")


def _ranked(scored: DataFrame) -> DataFrame:
    order = [F.desc("anomaly_score"), F.asc("host"), F.asc("hour")]
    return global_row_number(scored, order, "rank")


def ranked_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """All scored host-hours, most anomalous first; the flagged subset is also written."""
    windows, model = fit_web(spark, root)
    ranked = _ranked(score_web(windows, model)).select("rank", "host", "hour", "anomaly_score", "verdict")
    out = run_folder(spark, "ranked_anomalies")
    if out:
        sinks.write_table(ranked, f"{out}/ranked")
        sinks.write_table(ranked.filter(F.col("verdict") == "ANOMALY"), f"{out}/flagged")
    return ranked


def top_anomalies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most anomalous flagged host-hours with a few of their inputs."""
    windows, model = fit_web(spark, root)
    scored = score_web(windows, model).filter(F.col("is_anomaly"))
    order = [F.desc("anomaly_score"), F.asc("host"), F.asc("hour")]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint")).select(
        "rank", "host", "hour", "anomaly_score", "request_count", "error_rate", "status_404", "unique_urls")


def iforest_fit(spark: SparkSession, root: str) -> DataFrame:
    """The web detector's trees as a node table."""
    _, model = fit_web(spark, root)
    return model.node_table(spark)


def iforest_score(spark: SparkSession, root: str) -> DataFrame:
    """Host-hours scored by the web detector."""
    windows, model = fit_web(spark, root)
    return model.transform(windows).select("host", "hour", "anomaly_score", "prediction", "is_anomaly")


def detector_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the web detector as data, reload it in a new session and score with both."""
    windows, model = fit_web(spark, root)
    path = run_folder(spark, "web_detector_model")
    model.save(spark, path)
    fresh = spark.newSession()
    loaded = IsolationForestModel.load(fresh, path)
    saved = model.transform(windows, prefix="saved_").select("host", "hour", *FE.WEB_INPUTS,
                                                             F.col("saved_anomaly_score").alias("anomaly_score_saved"))
    both = loaded.transform(saved, prefix="loaded_")
    return both.select("host", "hour", "anomaly_score_saved",
                       F.col("loaded_anomaly_score").alias("anomaly_score_loaded"),
                       F.col("loaded_prediction").alias("prediction_loaded"))


# ----------------------------------------------------------------- firewall
def firewall_baseline(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(all flows with inputs, baseline flows): baseline = action exactly 'allow', no null input."""
    flows = reuse(LogTables(spark, root).firewall_inputs())
    ok = F.col("action").eqNullSafe("allow")
    for f in FE.FIREWALL_INPUTS:
        ok = ok & F.col(f).isNotNull()
    return flows, flows.filter(ok)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every flow's nine inputs z-scored with the allowed flows' mean and population deviation."""
    flows, baseline = firewall_baseline(spark, root)
    scaler = StandardScaler.fit(baseline, FE.FIREWALL_INPUTS)
    return flows.select("file_path", "line_no", *scaler.columns(prefix="z_"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Allowed flows with ``held_out``: exactly ceil(0.2 n), chosen by a seeded hash of the keys."""
    _, baseline = firewall_baseline(spark, root)
    return holdout_flags(baseline.select("file_path", "line_no"), ["file_path", "line_no"],
                         FIREWALL.holdout, SEED)


def firewall_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All flows, the allowed ones with ``held_out``, and the evaluation set."""
    flows, baseline = firewall_baseline(spark, root)
    split = reuse(holdout_flags(baseline, ["file_path", "line_no"], FIREWALL.holdout, SEED))
    held = split.filter("held_out").select("file_path", "line_no", F.lit(1).alias("true_label"), *FE.FIREWALL_INPUTS)
    anomalies = flows.filter(L.firewall_truth_label(F.col("action")) == 1).select(
        "file_path", "line_no", F.lit(-1).alias("true_label"), *FE.FIREWALL_INPUTS)
    return flows, split, held.unionByName(anomalies)


def evaluation_set(spark: SparkSession, root: str) -> DataFrame:
    """Held-out allowed flows (1) plus every non-allow flow (-1), with keys and raw inputs."""
    return firewall_sets(spark, root)[2]


def fit_firewall(spark: SparkSession, root: str) -> tuple[DataFrame, IsolationForestModel]:
    _, split, ev = firewall_sets(spark, root)
    return ev, firewall_forest(split)


def firewall_forest(split: DataFrame) -> IsolationForestModel:
    """A forest trained on the allowed flows that are not held out."""
    scaler = StandardScaler.fit(split, FE.FIREWALL_INPUTS)
    train = split.filter(~F.col("held_out"))
    return fit_isolation_forest(train, FE.FIREWALL_INPUTS, ["file_path", "line_no"], n_trees=FIREWALL.n_trees,
                                contamination=FIREWALL.contamination, seed=SEED, scaler=scaler)


def _metrics(ev: DataFrame) -> dict:
    lab = E.labelled(ev, "anomaly_score", F.col("true_label") == -1)
    cm = E.confusion(ev, F.col("true_label") == -1, F.col("prediction") == -1)
    report = [r.asDict() for r in E.classification_report(cm).collect()]
    return {"classification_report": report, "roc_auc": E.roc_auc(lab), "pr_auc": E.pr_auc(lab)}


def firewall_detector(spark: SparkSession, root: str) -> DataFrame:
    """The firewall evaluation set scored by a 100-tree forest fitted on allowed flows."""
    ev, model = fit_firewall(spark, root)
    scored = model.transform(ev).select("file_path", "line_no", "true_label", "anomaly_score", "prediction",
                                        *FE.FIREWALL_INPUTS)
    out = run_folder(spark, "firewall_detector")
    if out:
        scored = reuse(scored)
        model.save(spark, f"{out}/model")
        sinks.write_table(scored, f"{out}/evaluation")
        sinks.write_json_document(spark, _metrics(scored), f"{out}/metrics")
    return scored


# ----------------------------------------------------------------------- ssh
def ssh_baseline(windows: DataFrame) -> DataFrame:
    """Quiet windows (pseudo-label 0); with fewer than 50, the calmest max(50, n/4) by burst score."""
    quiet = windows.filter(F.col("pseudo_label") == 0)
    q = quiet.count()
    if q >= SSH_MIN_QUIET:
        return quiet
    n = windows.count()
    k = min(n, max(SSH_MIN_QUIET, n // 4))
    return smallest_k(windows, "burst_score", ["source_ip", "window_start"], k)


def baseline_selection(spark: SparkSession, root: str) -> DataFrame:
    """The SSH windows taken as normal for training."""
    windows = reuse(LogTables(spark, root).ssh_windows())
    return ssh_baseline(windows).select("source_ip", "window_start", "burst_score", "pseudo_label")


def ssh_forest(windows: DataFrame) -> tuple[DataFrame, IsolationForestModel]:
    """The quiet windows with ``held_out``, and a forest trained on those that are not."""
    keys = ["source_ip", "window_start"]
    baseline = reuse(ssh_baseline(windows))
    filled = baseline.select(*keys, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                      for f in FE.SSH_INPUTS])
    scaler = StandardScaler.fit(filled, FE.SSH_INPUTS)
    split = reuse(holdout_flags(baseline, keys, SSH.holdout, SEED))
    return split, fit_isolation_forest(split.filter(~F.col("held_out")), FE.SSH_INPUTS, keys, n_trees=SSH.n_trees,
                                       contamination=SSH.contamination, seed=SEED, scaler=scaler)


def ssh_evaluation(windows: DataFrame, split: DataFrame) -> DataFrame:
    """Held-out quiet windows (1) and all attack windows (-1)."""
    cols = ["source_ip", "window_start", "pseudo_reason", *FE.SSH_INPUTS]
    held = split.filter("held_out").select(*cols, F.lit(1).alias("true_label"))
    attacks = windows.filter(F.col("pseudo_label") == 1).select(*cols, F.lit(-1).alias("true_label"))
    return held.unionByName(attacks)


def fit_ssh(spark: SparkSession, root: str) -> tuple[DataFrame, IsolationForestModel]:
    """The evaluation set and the fitted forest."""
    windows = reuse(LogTables(spark, root).ssh_windows())
    split, model = ssh_forest(windows)
    return ssh_evaluation(windows, split), model


def ssh_detector(spark: SparkSession, root: str) -> DataFrame:
    """Held-out quiet windows and all attack windows scored by a 200-tree forest."""
    windows = reuse(LogTables(spark, root).ssh_windows())
    split, model = ssh_forest(windows)
    scored = model.transform(ssh_evaluation(windows, split)).select(
        "source_ip", "window_start", "true_label", "pseudo_reason", "anomaly_score", "prediction")
    out = run_folder(spark, "ssh_detector")
    if out:
        scored = reuse(scored)
        sinks.write_table(windows, f"{out}/window_features")
        model.save(spark, f"{out}/model")
        sinks.write_table(scored, f"{out}/evaluation")
        sinks.write_json_document(spark, _metrics(scored), f"{out}/metrics")
    return scored


# -------------------------------------------------------------- comparison
def _compare(model_name: str, df: DataFrame, anomalous) -> tuple:
    lab = E.labelled(df, "anomaly_score", anomalous)
    row = df.agg(F.count(F.lit(1)), F.count_if(anomalous), F.count_if(F.col("anomaly_score") > 0)).first()
    rows, anom, pred = int(row[0]), int(row[1]), int(row[2])
    return (model_name, rows, anom, rows - anom, pred, E.roc_auc(lab), E.pr_auc(lab))


def detector_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Firewall, SSH and web detectors side by side: rows, classes, predicted anomalies, ROC-AUC, PR-AUC."""
    fw = reuse(firewall_detector(spark, root))
    ssh = reuse(ssh_detector(spark, root))
    web = reuse(web_detector(spark, root))
    rows = [
        _compare("firewall", fw, F.col("true_label") == -1),
        _compare("ssh", ssh, F.col("true_label") == -1),
        _compare("web", web, F.col("error_rate") > 0.5),
    ]
    out = spark.createDataFrame(rows, "model string, rows bigint, anomalous bigint, normal bigint, "
                                      "predicted_anomalies bigint, roc_auc double, pr_auc double")
    target = run_folder(spark, "detector_comparison")
    if target:
        sinks.write_table(out, f"{target}/comparison")
        sinks.write_json_document(spark, {r[0]: dict(zip(["rows", "anomalous", "normal", "predicted_anomalies",
                                                          "roc_auc", "pr_auc"], r[1:])) for r in rows},
                                  f"{target}/metrics")
    return out


# ----------------------------------------------------------------- scenarios
def scored_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Labelled behaviour profiles scored by the web detector, with exfil score and verdict."""
    _, model = fit_web(spark, root)
    sc = LogTables(spark, root).scenarios()
    filled = sc.select("scenario", "expected", "eligible",
                       *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FE.WEB_INPUTS])
    scored = model.transform(filled)
    c = F.col
    exfil = L.exfiltration_score(c("avg_bytes"), c("max_bytes"), c("large_req_count"), c("total_bytes"),
                                 c("request_count"), c("post_rate"))
    scored = scored.withColumn("exfil_score", exfil)
    verdict = L.hybrid_verdict(c("prediction"), c("exfil_score"), c("eligible"))
    return scored.withColumn("verdict", verdict) \
                 .withColumn("rescued", (c("prediction") == 1) & (c("verdict") == -1))


def hybrid_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Model prediction combined with the exfiltration rescue for eligible profiles."""
    return scored_scenarios(spark, root).select("scenario", "prediction", "exfil_score", "verdict", "rescued")


def scenario_validation(spark: SparkSession, root: str) -> DataFrame:
    """How many hybrid verdicts match the profiles' labels."""
    s = scored_scenarios(spark, root).filter(F.col("expected").isNotNull())
    agg = s.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("verdict") == F.col("expected")).alias("correct"),
                F.count_if(F.col("rescued")).alias("rescued"))
    return agg.select("total", "correct", "rescued",
                      F.when(F.col("total") > 0, F.col("correct") / F.col("total")).alias("accuracy"))


# Sweep grids: request volume and error rate.
REQUEST_COUNT_GRID = [5, 10, 25, 50, 100, 150, 200, 300, 500, 750, 1000]
ERROR_RATE_GRID = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def sensitivity_sweep(spark: SparkSession, root: str) -> DataFrame:
    """For every profile, sweep request volume and error rate and mark where the verdict flips."""
    _, model = fit_web(spark, root)
    sc = LogTables(spark, root).scenarios().select(
        "scenario", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FE.WEB_INPUTS])
    steps = [F.struct(F.lit("request_count").alias("sweep"), F.lit(i + 1).alias("step"), F.lit(float(v)).alias("value"))
             for i, v in enumerate(REQUEST_COUNT_GRID)]
    steps += [F.struct(F.lit("error_rate").alias("sweep"), F.lit(i + 1).alias("step"), F.lit(float(v)).alias("value"))
              for i, v in enumerate(ERROR_RATE_GRID)]
    grid = sc.select("*", F.explode(F.array(*steps)).alias("g")).select("*", "g.sweep", "g.step", "g.value").drop("g")
    is_req, is_err, v = F.col("sweep") == "request_count", F.col("sweep") == "error_rate", F.col("value")
    varied = grid.withColumns({
        "request_count": F.when(is_req, v).otherwise(F.col("request_count")),
        "total_bytes": F.when(is_req, v * 1200.0).otherwise(F.col("total_bytes")),
        "error_rate": F.when(is_err, v).otherwise(F.col("error_rate")),
        "status_404": F.when(is_err, F.floor(v * 50.0).cast("double")).otherwise(F.col("status_404")),
        "error_to_ok_ratio": F.when(is_err, v / F.greatest(1.0 - v, F.lit(0.01))).otherwise(F.col("error_to_ok_ratio")),
    })
    scored = model.transform(varied)
    w = Window.partitionBy("scenario", "sweep").orderBy("step")
    prev = F.lag("prediction", 1, 1).over(w)
    return scored.select("scenario", "sweep", F.col("step").cast("int").alias("step"), "value", "prediction",
                         (F.col("prediction") != prev).alias("flipped"))
