"""Studies of the three detectors: curves and figures, later days they never saw, and the rows their trees saw."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.functions.text import utc_day
from tidewatch.operators import evaluation as E
from tidewatch.operators import features as FE
from tidewatch.plans import detectors as D
from tidewatch.plans.catalog import LogTables
from tidewatch.session import reuse, run_folder
from tidewatch.sources import sinks

CUT = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
STRONGEST = 10


# ------------------------------------------------------------------- figures
def correlation_figure(scored: DataFrame, inputs: list[str]) -> DataFrame:
    """The inputs that follow the anomaly score most closely: (series, position, y); nulls count as 0."""
    filled = scored.select("anomaly_score", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in inputs])
    place = F.row_number().over(Window.orderBy(F.desc(F.abs("correlation")), "feature"))
    return E.correlations(filled, inputs, "anomaly_score").select(
        F.col("feature").alias("series"), place.cast("long").alias("position"), F.col("correlation").alias("y")) \
        .where(F.col("position") <= STRONGEST)


def figures(judged: DataFrame, correlations: DataFrame) -> DataFrame:
    """All figures from the judged rows (model, score, pos) of all models and their correlations, as plotted points."""
    curves = E.curve_points(judged, "model").withColumn("series", F.lit("curve"))
    classes = judged.select(F.struct("model", F.when(F.col("pos"), "anomalous").otherwise("normal").alias("series")).alias("of"), "score")
    bins = E.histogram(classes, "score", "of").select(
        "of.model", F.lit("scores").alias("figure"), "of.series", F.col("bin").cast("long").alias("position"),
        F.lit(None).cast("double").alias("threshold"), F.col("bin_start").alias("x"), F.col("records").cast("double").alias("y"))
    return curves.unionByName(bins).unionByName(correlations.withColumn("figure", F.lit("correlation")), allowMissingColumns=True) \
        .select("model", "figure", "series", "position", "threshold", "x", "y")


def detector_figures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """ROC and precision-recall curves, score histograms and input correlations of the three detectors.

    They are judged like in ``detector_comparison``; correlations cover all
    flows and windows. The figures and a classification report of each detector
    are written to ``out``, a new folder by default.
    """
    tables = LogTables(spark, root)
    flows, allowed, evaluation = D.firewall_sets(spark, root)
    firewall = D.firewall_forest(allowed)
    ssh_windows = reuse(tables.ssh_windows())
    split, ssh = D.ssh_forest(ssh_windows)
    web_windows, web = D.fit_web(spark, root)
    scored_web = reuse(web.transform(web_windows))
    labelled = F.col("true_label") == -1
    sets = {"firewall": (firewall.transform(evaluation), labelled), "web": (scored_web, L.web_truth_label(F.col("error_rate")) == 1),
            "ssh": (ssh.transform(D.ssh_evaluation(ssh_windows, split)), labelled)}
    judged = reuse(reduce(DataFrame.unionByName, [
        E.labelled(scored, "anomaly_score", anomalous).withColumn("model", F.lit(name)) for name, (scored, anomalous) in sets.items()]))
    everything = {"firewall": (firewall.transform(flows), FE.FIREWALL_INPUTS), "ssh": (ssh.transform(ssh_windows), FE.SSH_INPUTS),
                  "web": (scored_web, FE.WEB_INPUTS)}
    # A detector without rows has no correlations.
    correlations = reduce(DataFrame.unionByName, [
        correlation_figure(scored, inputs).withColumn("model", F.lit(name)) for name, (scored, inputs) in everything.items()]) \
        .join(judged.select("model").distinct(), "model", "left_semi")
    folder = out or run_folder(spark, "detector_figures")
    sinks.write_partitioned(figures(judged, correlations), f"{folder}/figures", ["model"])
    reports = [E.classification_report(E.confusion(judged.where(F.col("model") == name), F.col("pos"), F.col("score") > 0))
               .withColumn("model", F.lit(name)) for name in sets]
    sinks.write_partitioned(reduce(DataFrame.unionByName, reports), f"{folder}/reports", ["model"])
    return spark.read.parquet(f"{folder}/figures").select("model", "figure", "series", "position", "threshold", "x", "y")


# ---------------------------------------------------------------- later days
def forward_validation(spark: SparkSession, root: str, cut: dt.datetime = CUT, out: str | None = None) -> DataFrame:
    """How the web and SSH detectors, fitted on the logs before ``cut``, judge each later day.

    Baseline, scaling, trees and threshold come from the windows before the cut
    alone, so no later day affects another. The detectors and every later window
    with its score are written to ``out``, a new folder by default. A model
    without training rows gives no rows.
    """
    tables = LogTables(spark, root)
    folder = out or run_folder(spark, "forward_validation")
    web, ssh = reuse(tables.web_windows()), reuse(tables.ssh_windows())
    before = lambda windows, time: windows.where(F.col(time) < F.lit(cut))
    studies = [("web", web, "hour", L.web_truth_label(F.col("error_rate")), D.web_forest(before(web, "hour"))),
               ("ssh", ssh, "window_start", F.col("pseudo_label"), D.ssh_forest(before(ssh, "window_start"))[1])]
    days = []
    for name, windows, time, label, model in studies:
        later = windows.where(F.col(time) >= F.lit(cut)) if model.rows else windows.limit(0)
        scored = model.transform(later).withColumn("day", utc_day(F.col(time))).withColumn("anomalous", label == 1)
        model.save(spark, f"{folder}/{name}/model")
        sinks.write_table(scored, f"{folder}/{name}/windows")
        days.append(spark.read.schema(scored.schema).parquet(f"{folder}/{name}/windows").groupBy(F.lit(name).alias("model"), "day").agg(
            F.count("*").alias("windows"), F.count_if("anomalous").alias("anomalous"), F.count_if("is_anomaly").alias("flagged"),
            F.count_if(F.col("anomalous") & F.col("is_anomaly")).alias("caught")))
    return days[0].unionByName(days[1])


# --------------------------------------------------------------- sampled rows
def detector_sample_pool(spark: SparkSession, root: str) -> DataFrame:
    """For each input of each detector, its mean over the rows taken as normal and over those that trees were grown on.

    A detector without training rows gives no rows.
    """
    firewall = D.firewall_sets(spark, root)[1]
    ssh, ssh_model = D.ssh_forest(reuse(LogTables(spark, root).ssh_windows()))
    web, web_model = D.fit_web(spark, root)
    rows = []
    for name, baseline, model in (("firewall", firewall, D.firewall_forest(firewall)), ("web", web, web_model), ("ssh", ssh, ssh_model)):
        if model.rows:
            n, *means = baseline.agg(F.count("*"), *[filled_mean(F.col(f)) for f in model.features]).first()
            rows += [(name, f, n, model.rows, len(model.sample), mean, float(model.sample[f].mean())) for f, mean in zip(model.features, means)]
    return spark.createDataFrame(rows, "model string, feature string, baseline_rows long, training_rows long, pool_rows long, "
                                       "baseline_mean double, pool_mean double")


def filled_mean(value: Column) -> Column:
    return F.avg(F.coalesce(value.cast("double"), F.lit(0.0)))
