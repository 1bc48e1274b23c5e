"""Detector evaluation tables: confusion counts, reports, curves, areas, histograms.

Curves need cumulative counts in score order. Records are first reduced to
one row per distinct score (a partial aggregation), then range-partitioned by
score; each range computes its local running totals and adds the totals of
all ranges before it (one small row per range). No step orders the whole
table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import reuse


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False,
                   ranges: int | None = None, group: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before this row in ``order_col`` order.

    ``order_col`` must be unique per row (e.g. one row per distinct score), or
    within each ``group`` if columns for one are given; each then has totals of
    its own, and a large one still spreads over many tasks.
    """
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    # without an explicit count, adaptive execution may merge adjacent ranges, which keeps them in order
    # The ranges are stored: planned twice, rows and offsets could come from different range bounds.
    ranged = reuse((df.repartitionByRange(ranges, *group, key) if ranges else df.repartitionByRange(*group, key))
                   .withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *group).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(c).over(local).alias(f"_loc_{c}") for c in sum_cols])
    totals = ranged.groupBy("_range", *group).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *group, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                        for c in sum_cols])
    joined = with_local.join(F.broadcast(offsets), ["_range", *group])
    return joined.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}")
                                        for c in sum_cols])


def labelled(df: DataFrame, score: str, positive: Column) -> DataFrame:
    return df.select(F.col(score).cast("double").alias("score"), positive.cast("boolean").alias("pos"))


def score_counts(lab: DataFrame) -> DataFrame:
    """One row per distinct score: positives, negatives and all records at that score."""
    return lab.groupBy("score").agg(F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("q"),
                                    F.count(F.lit(1)).alias("a"))


def class_totals(lab: DataFrame) -> tuple[int, int]:
    row = lab.agg(F.count_if("pos"), F.count_if(~F.col("pos"))).first()
    return int(row[0] or 0), int(row[1] or 0)


def roc_points(lab: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) at each distinct score, plus the origin with a null threshold."""
    P, N = class_totals(lab)
    cum = running_totals(score_counts(lab), "score", ["p", "q"], descending=True)

    def rate(c: str, d: int) -> Column:
        return (F.col(c).cast("double") / F.lit(d)) if d > 0 else F.lit(None).cast("double")

    pts = cum.select(F.col("score").alias("threshold"), rate("cum_q", N).alias("fpr"), rate("cum_p", P).alias("tpr"))
    origin = lab.sparkSession.createDataFrame(
        [(None, 0.0 if N else None, 0.0 if P else None)], "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def roc_auc(lab: DataFrame) -> float | None:
    """Trapezoid area under the ROC curve (equals P(score+ > score-) with ties as one half)."""
    P, N = class_totals(lab)
    if P == 0 or N == 0:
        return None
    cum = running_totals(score_counts(lab), "score", ["p"], descending=True)
    area = cum.agg(F.sum(F.col("q") * (F.col("cum_p") - F.col("p") / 2.0))).first()[0]
    return float(area or 0.0) / (P * N)


def pr_points(lab: DataFrame) -> DataFrame:
    """(threshold, precision, recall) from the highest score down to full recall, plus (recall 0, precision 1)."""
    P, _ = class_totals(lab)
    cum = running_totals(score_counts(lab), "score", ["p", "a"], descending=True)
    spark = lab.sparkSession
    if P == 0:
        pts = cum.select(F.col("score").alias("threshold"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"))
        return pts.unionByName(spark.createDataFrame([(None, None, None)],
                                                     "threshold double, precision double, recall double"))
    full = cum.filter(F.col("cum_p") >= P).agg(F.max("score")).first()[0]
    pts = cum.filter(F.col("score") >= F.lit(full)).select(
        F.col("score").alias("threshold"),
        (F.col("cum_p").cast("double") / F.col("cum_a")).alias("precision"),
        (F.col("cum_p").cast("double") / F.lit(P)).alias("recall"))
    origin = spark.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(origin)


def pr_auc(lab: DataFrame) -> float | None:
    """Trapezoid area under precision over recall, starting at (0, 1); not average precision."""
    P, _ = class_totals(lab)
    if P == 0:
        return None
    cum = running_totals(score_counts(lab), "score", ["p", "a"], descending=True)
    full = cum.filter(F.col("cum_p") >= P).agg(F.max("score")).first()[0]
    prev_a = F.col("cum_a") - F.col("a")
    prev_p = F.col("cum_p") - F.col("p")
    prev_precision = F.when(prev_a > 0, prev_p.cast("double") / prev_a).otherwise(F.lit(1.0))
    precision = F.col("cum_p").cast("double") / F.col("cum_a")
    term = (F.col("p").cast("double") / P) * (precision + prev_precision) / 2.0
    area = cum.filter(F.col("score") >= F.lit(full)).agg(F.sum(term)).first()[0]
    return float(area or 0.0)


def curve_points(judged: DataFrame, group: str) -> DataFrame:
    """ROC and precision-recall points of all groups at once, from columns ``group``, ``score`` and ``pos``.

    (group, figure, position, threshold, x, y), from the highest score down.
    ``roc`` has x the false- and y the true-positive rate, ``precision_recall``
    x recall and y precision, down to the first full recall. Position 1 is the
    starting point, without a threshold. A rate of an empty class is null.
    """
    counts = judged.groupBy(group, "score").agg(
        F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("q"), F.lit(1).alias("one"))
    totals = judged.groupBy(group).agg(F.count_if("pos").alias("all_p"), F.count_if(~F.col("pos")).alias("all_q"))
    c = F.col
    points = running_totals(counts, "score", ["p", "q", "one"], descending=True, group=[group])\
        .join(F.broadcast(totals), group)
    full = (c("all_p") > 0) & (c("cum_p") - c("p") >= c("all_p"))

    def rate(part: Column, whole: str) -> Column:
        return F.when(c(whole) > 0, part / c(whole))

    def point(figure: str, x: Column, y: Column) -> Column:
        return F.struct(F.lit(figure).alias("figure"), x.cast("double").alias("x"), y.cast("double").alias("y"))

    precision = F.when(c("all_p") > 0, c("cum_p") / (c("cum_p") + c("cum_q")))
    drawn = points.select(group, (c("cum_one") + 1).alias("position"), c("score").alias("threshold"), F.inline(F.array_compact(F.array(
        point("roc", rate(c("cum_q"), "all_q"), rate(c("cum_p"), "all_p")),
        F.when(~full, point("precision_recall", rate(c("cum_p"), "all_p"), precision))))))
    start = totals.select(
        group, F.lit(1).cast("long").alias("position"), F.lit(None).cast("double").alias("threshold"), F.inline(F.array(
            point("roc", rate(F.lit(0), "all_q"), rate(F.lit(0), "all_p")),
            point("precision_recall", rate(F.lit(0), "all_p"), F.when(c("all_p") > 0, 1.0)))))
    return drawn.unionByName(start)


def confusion(df: DataFrame, actual_anomalous: Column, predicted_anomalous: Column) -> DataFrame:
    """Two-by-two counts, every cell present."""
    a, p = actual_anomalous, predicted_anomalous
    row = df.agg(
        F.count_if(~a & ~p).alias("nn"), F.count_if(~a & p).alias("na"),
        F.count_if(a & ~p).alias("an"), F.count_if(a & p).alias("aa"))
    def cell(actual: str, predicted: str, col: str) -> Column:
        return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"),
                        F.col(col).alias("records"))

    return row.select(F.explode(F.array(
        cell("normal", "normal", "nn"), cell("normal", "anomalous", "na"),
        cell("anomalous", "normal", "an"), cell("anomalous", "anomalous", "aa"),
    )).alias("c")).select("c.actual", "c.predicted", F.col("c.records").cast("bigint").alias("records"))


def _report_row(label: str, p: Column, r: Column, f1: Column, support: Column) -> Column:
    return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                    support.alias("support"))


def classification_report(cm: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted means."""
    w = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("records")))
                 .alias(f"{a[0]}{p[0]}") for a in ("normal", "anomalous") for p in ("normal", "anomalous")])
    nn, na, an, aa = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("nn", "na", "an", "aa"))

    def div(x: Column, y: Column) -> Column:
        return F.when(y == 0, F.lit(0.0)).otherwise(x / y)

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    pn, rn = div(nn, nn + an), div(nn, nn + na)
    pa, ra = div(aa, aa + na), div(aa, aa + an)
    sn, sa = nn + na, aa + an
    total = sn + sa
    fn, fa = f1(pn, rn), f1(pa, ra)
    rows = [
        F.struct(F.lit("normal").alias("label"), pn.alias("precision"), rn.alias("recall"), fn.alias("f1"),
                 sn.alias("support")),
        _report_row("anomalous", pa, ra, fa, sa),
        _report_row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), div(nn + aa, total), total),
        _report_row("macro avg", (pn + pa) / 2, (rn + ra) / 2, (fn + fa) / 2, total),
        _report_row("weighted avg", div(pn * sn + pa * sa, total), div(rn * sn + ra * sa, total),
                    div(fn * sn + fa * sa, total), total),
    ]
    return w.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))


def histogram(df: DataFrame, value: str, group: str, bins: int = 45) -> DataFrame:
    """Equal-width bins per group over that group's own [min, max]; every bin present."""
    stats = df.groupBy(group).agg(F.min(value).alias("mn"), F.max(value).alias("mx"))
    stats = stats.select(
        group,
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("a"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("b"))
    stats = stats.withColumn("w", (F.col("b") - F.col("a")) / bins)
    bin_of = F.least(F.greatest(F.floor((F.col(value) - F.col("a")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    counts = df.join(F.broadcast(stats), group).groupBy(group, bin_of.cast("int").alias("bin")) \
               .agg(F.count(F.lit(1)).alias("records"))
    grid = stats.select(group, "a", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [group, "bin"], "left").select(
        group, "bin",
        (F.col("a") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("a") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def correlations(df: DataFrame, features: Sequence[str], score: str) -> DataFrame:
    """Pearson r of each feature with the score (0 when either is constant), one aggregation."""
    aggs = []
    for f in features:
        aggs += [F.covar_pop(f, score).alias(f"cov_{f}"), F.stddev_pop(f).alias(f"sd_{f}")]
    aggs.append(F.stddev_pop(score).alias("sd_score"))
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(f).alias("feature"),
                      F.coalesce(F.try_divide(F.col(f"cov_{f}"), F.col(f"sd_{f}") * F.col("sd_score")),
                                 F.lit(0.0)).alias("correlation")) for f in features]
    return row.select(F.explode(F.array(*pairs)).alias("c")).select("c.feature", "c.correlation")
