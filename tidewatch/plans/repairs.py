"""Repair of stored records in place: only the day partitions whose labels change are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.plans.reports import repair_ssh_status, repair_web_status, unlabelled, write_daily_tables
from tidewatch.session import run_folder
from tidewatch.sources import sinks
from tidewatch.sources import tables as TB

# Stored tables, each with the column that names a record's source.
TABLES = {"raw_log": ("raw_logs", "model_type"), "prediction": ("predictions", "model")}


def repair_prediction_status(predictions: DataFrame) -> DataFrame:
    """Predictions labelled null or 'other', with a label from the status (web) or the event type (SSH)."""
    return predictions.filter(unlabelled()).withColumn("status_label", F.when(
        F.col("model") == "web", L.web_status_label(F.col("status"))).otherwise(L.ssh_status_label(F.col("event_type"))))


def relabelled(records: DataFrame, category: str) -> DataFrame:
    """All web and SSH records of a stored table, repaired where they need it, with the earlier label in ``_before``."""
    source = TABLES[category][1]
    records = records.where(F.col(source).isin("web", "ssh")).withColumn("_before", F.col("status_label"))
    if category == "prediction":
        repaired = repair_prediction_status(records)
    else:
        repaired = repair_web_status(records.where(F.col(source) == "web")).unionByName(repair_ssh_status(records.where(F.col(source) == "ssh")))
    return records.where(~unlabelled()).unionByName(repaired)


def repair_table(spark: SparkSession, table: str, category: str, staged: str) -> DataFrame:
    """Repair a stored table; returns how many labels changed per source, day and new label.

    Days with a changed label are first written whole to ``staged`` and then take the place of the old ones. Until the
    first step is complete the table stays as it is; should the second fail, ``replace_days`` can be run again.
    """
    source = TABLES[category][1]
    fixed = relabelled(spark.read.parquet(table), category)
    changed = fixed.where(~F.col("status_label").eqNullSafe(F.col("_before")))
    sinks.write_table(changed.groupBy(F.col(source).alias("model_type"), "day", "status_label").agg(F.count("*").alias("repaired")), f"{staged}/changes")
    changes = spark.read.schema("model_type string, day date, status_label string, repaired long").parquet(f"{staged}/changes")
    days = changes.select(F.col("model_type").alias("_source"), F.col("day").alias("_day")).distinct()
    whole = fixed.drop("_before").join(F.broadcast(days), (F.col(source) == F.col("_source")) & F.col("day").eqNullSafe(F.col("_day")), "left_semi")
    if not days.isEmpty():
        sinks.write_partitioned(TB.even_lines(whole), f"{staged}/days", [source, "day"])
        replace_days(spark, f"{staged}/days", table, source)
    return changes


def replace_days(spark: SparkSession, staged: str, table: str, source: str) -> None:
    """Put staged day partitions in the place of a table's; doing so twice changes nothing more."""
    sinks.write_partitioned(TB.even_lines(spark.read.parquet(staged)), table, [source, "day"])


def repair_stored_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair missing and 'other' status labels of the web and SSH records stored in ``out``, raw ones and predictions.

    Without ``out``, the daily tables are first written to a new folder. One row per table, source, day and label as read
    back after the repair, with all its records and those whose label was changed. Repairing again changes no label.
    """
    folder = out or run_folder(spark, "stored")
    if not out:
        write_daily_tables(spark, root, folder)
    staged = run_folder(spark, "repairs")
    counts = []
    for category, (name, source) in TABLES.items():
        changes = repair_table(spark, f"{folder}/{name}", category, f"{staged}/{name}").withColumnsRenamed({c: f"_{c}" for c in ("model_type", "day", "status_label")})
        stored = spark.read.parquet(f"{folder}/{name}").where(F.col(source).isin("web", "ssh")) \
            .groupBy(F.lit(category).alias("event_category"), F.col(source).alias("model_type"), "day", "status_label").agg(F.count("*").alias("records"))
        same = (F.col("model_type") == F.col("_model_type")) & F.col("day").eqNullSafe(F.col("_day")) & F.col("status_label").eqNullSafe(F.col("_status_label"))
        counts.append(stored.join(changes, same, "left").select(
            "event_category", "model_type", "day", "status_label", "records", F.coalesce("repaired", F.lit(0)).cast("long").alias("repaired")))
    return counts[0].unionByName(counts[1])
