"""Jobs that evaluate the scorers from their prediction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import utc_day
from tidewatch.operators import evaluation as E
from tidewatch.operators import features as FE
from tidewatch.operators.stats import exact_quantile
from tidewatch.plans.catalog import LogTables

# Share of records each detector is meant to flag.
CONTAMINATION = {"firewall": 0.35, "web": 0.05, "ssh": 0.12}


def firewall_evaluated(spark: SparkSession, root: str) -> DataFrame:
    """Firewall score records with a score, labelled: anomalous unless the action is exactly 'allow'."""
    rec = LogTables(spark, root).score_records()
    rec = rec.filter((F.col("model") == "firewall") & F.col("anomaly_score").isNotNull())
    return rec.withColumn("actual_anomalous", ~F.col("action").eqNullSafe("allow")) \
              .withColumn("predicted_anomalous", F.coalesce(F.col("is_anomaly"), F.lit(False)))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return E.labelled(firewall_evaluated(spark, root), "anomaly_score", F.col("actual_anomalous"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted class for the firewall scorer, all four cells."""
    ev = firewall_evaluated(spark, root)
    return E.confusion(ev, F.col("actual_anomalous"), F.col("predicted_anomalous"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    return E.classification_report(confusion_matrix(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False- and true-positive rates at each distinct firewall anomaly score."""
    return E.roc_points(_labelled(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the firewall ROC curve."""
    return spark.createDataFrame([(E.roc_auc(_labelled(spark, root)),)], "roc_auc double")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at each distinct firewall anomaly score down to full recall."""
    return E.pr_points(_labelled(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the firewall precision-recall curve."""
    return spark.createDataFrame([(E.pr_auc(_labelled(spark, root)),)], "pr_auc double")


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """45 equal bins of firewall anomaly scores per actual class."""
    ev = firewall_evaluated(spark, root).select(
        F.when(F.col("actual_anomalous"), "anomalous").otherwise("normal").alias("class"), "anomaly_score")
    return E.histogram(ev, "anomaly_score", "class", 45)


def feature_score_correlation(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Pearson r of each firewall input with the anomaly score, strongest first."""
    rec = LogTables(spark, root).score_records().filter(
        (F.col("model") == "firewall") & F.col("anomaly_score").isNotNull())
    filled = rec.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
                          ["source_port", "destination_port", "bytes", "packets", "elapsed_time_sec"]],
                        "anomaly_score")
    inputs = FE.firewall_inputs(filled, ["anomaly_score"])
    corr = E.correlations(inputs, FE.FIREWALL_INPUTS, "anomaly_score")
    w = Window.orderBy(F.desc(F.abs("correlation")), F.asc("feature"))
    return corr.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    rec = LogTables(spark, root).score_records().filter(
        F.col("model").isNotNull() & F.col("anomaly_score").isNotNull())
    return rec.groupBy("model").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_anomaly")).alias("flagged"),
        F.min("anomaly_score").alias("min_score"), F.max("anomaly_score").alias("max_score"),
        F.avg("anomaly_score").alias("mean_score"), F.stddev_samp("anomaly_score").alias("std_score"))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per detector: records, flagged count and rate, and score min, max, mean and deviation."""
    s = _summary(spark, root)
    return s.select("model", "total", "flagged", (F.col("flagged") / F.col("total")).alias("flagged_rate"),
                    "min_score", "max_score", "mean_score",
                    F.when(F.col("total") > 1, F.col("std_score")).alias("std_score"))


def alert_rate_health(spark: SparkSession, root: str) -> DataFrame:
    """Per detector: too_strict under 1% flagged, too_loose over 15%, else healthy."""
    s = score_summary(spark, root)
    rate = F.col("flagged_rate")
    return s.select("model", "flagged_rate",
                    F.when(rate < 0.01, "too_strict").when(rate > 0.15, "too_loose").otherwise("healthy")
                    .alias("health"))


def _scored_models(spark: SparkSession, root: str) -> DataFrame:
    rec = LogTables(spark, root).score_records()
    return rec.filter(F.col("anomaly_score").isNotNull() & F.col("model").isin(list(CONTAMINATION)))


def contamination_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per detector: the exact score cut-off that flags its contamination share, and what it flags."""
    rec = _scored_models(spark, root).select("model", "anomaly_score").persist()
    rows = []
    for model, c in CONTAMINATION.items():
        part = rec.filter(F.col("model") == model)
        n = part.count()
        if n == 0:
            continue
        tau = exact_quantile(part, "anomaly_score", 1.0 - c, n)
        flagged = part.filter(F.col("anomaly_score") > F.lit(tau)).count()
        rows.append((model, c, n, tau, flagged))
    rec.unpersist()
    return spark.createDataFrame(rows, "model string, contamination double, records bigint, threshold double, "
                                       "flagged bigint")


def approx_contamination_threshold(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per detector: an approximate cut-off (rank error at most n / accuracy) and the exact count above it."""
    rec = _scored_models(spark, root)
    c = F.create_map(*[F.lit(x) for kv in CONTAMINATION.items() for x in kv])
    qs = sorted({1.0 - v for v in CONTAMINATION.values()})
    stats = rec.groupBy("model").agg(F.count(F.lit(1)).alias("records"),
                                     F.percentile_approx("anomaly_score", qs, accuracy).alias("qs"))
    pick = F.lit(None).cast("double")
    for i, q in enumerate(qs):
        pick = F.when(F.lit(1.0) - c[F.col("model")] == F.lit(q), F.col("qs")[i]).otherwise(pick)
    cut = stats.select("model", c[F.col("model")].alias("contamination"), "records", pick.alias("threshold"))
    flagged = rec.join(F.broadcast(cut.select("model", "threshold")), "model") \
                 .groupBy("model").agg(F.count_if(F.col("anomaly_score") > F.col("threshold")).alias("flagged"))
    return cut.join(flagged, "model", "left").select(
        "model", "contamination", "records", "threshold", F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"))


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per detector: approximate median, 90th and 99th percentile of anomaly and risk scores."""
    qs = [0.5, 0.9, 0.99]
    rec = LogTables(spark, root).score_records().filter(
        F.col("model").isNotNull() & F.col("anomaly_score").isNotNull())
    stats = rec.groupBy("model").agg(F.count(F.lit(1)).alias("records"),
                                     F.percentile_approx("anomaly_score", qs, accuracy).alias("a"),
                                     F.percentile_approx("risk_score", qs, accuracy).alias("r"))
    return stats.select("model", "records", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q")) \
        .join(stats.select("model", "a", "r"), "model") \
        .select("model", "q", "records", F.col("a")[F.col("i")].alias("anomaly_q"), F.col("r")[F.col("i")].alias("risk_q"))


def approx_daily_unique_sources(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client or source addresses per log type and UTC day (HyperLogLog++)."""
    t = LogTables(spark, root)
    web = t.raw_web().select(F.lit("web").alias("model_type"), "ts", F.col("client_ip").alias("addr"))
    ssh = t.raw_ssh().select(F.lit("ssh").alias("model_type"), "ts", F.col("source_ip").alias("addr"))
    both = web.unionByName(ssh).filter(F.col("ts").isNotNull() & F.col("addr").isNotNull())
    return both.groupBy("model_type", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("addr", rsd).alias("approx_sources"))



def alert_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per model: records flagged by the detector only, by the rule pack only, by both, and by neither.

    Uses the scorer's own is_anomaly and sigma_match (null counts as not
    flagged); a high 'rules_only' share points at attacks the detector misses.
    """
    rec = LogTables(spark, root).score_records().withColumn("model", F.coalesce("model", F.lit("unknown")))
    det = F.coalesce(F.col("is_anomaly"), F.lit(False))
    rule = F.coalesce(F.col("sigma_match"), F.lit(False))
    return rec.groupBy("model").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(det & rule).alias("both"),
        F.count_if(det & ~rule).alias("detector_only"),
        F.count_if(~det & rule).alias("rules_only"),
        F.count_if(~det & ~rule).alias("neither"),
    )
