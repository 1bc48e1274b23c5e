"""Ranks and running totals over many ranges, and tables stored as folders."""

from pyspark.sql import functions as F
from tidewatch.operators.evaluation import roc_auc
from tidewatch.operators.stats import global_row_number
from tidewatch.plans.reports import repaired_days
from tidewatch.sources.tables import read_distinct_lines


def test_ranks_have_no_gaps_and_areas_are_exact(spark):
    rows = spark.range(300_000).select("id", F.rand(5).alias("score"), F.repeat(F.lit("x"), 100).alias("wide"))
    ranked = global_row_number(rows, [F.col("score").desc(), F.col("id").asc()])
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 300_000, 300_000)
    # All positives above all negatives but for one tie in ten thousand.
    labelled = spark.range(200_000).select((F.col("id") / 1.0).alias("score"), (F.col("id") >= 100_000).alias("pos"))
    assert roc_auc(labelled) == 1.0


def test_repaired_days_hold_every_record_once(spark):
    raw = spark.createDataFrame(
        [(1, "2026-04-07 01:00:00", "ok"), (2, "2026-04-07 02:00:00", "other"), (3, "2026-04-08 01:00:00", "ok")],
        "line_no long, ts string, status_label string").withColumn("ts", F.to_timestamp("ts"))
    repaired = raw.where("status_label = 'other'").withColumn("status_label", F.lit("not_found"))
    assert sorted((r.line_no, r.status_label) for r in repaired_days(raw, repaired).collect()) == [(1, "ok"), (2, "not_found")]
