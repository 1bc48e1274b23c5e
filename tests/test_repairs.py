"""Repair of stored daily tables, and what they report when a folder is used again."""

import os

import pytest
from pyspark.sql import functions as F
from tidewatch.plans import repairs, reports
from tidewatch.sources import sinks
from tidewatch.sources import tables as TB


def files(folder):
    return {os.path.join(d, name) for d, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def contents(spark, folder):
    return {name: sorted(map(str, spark.read.parquet(f"{folder}/{name}").select("file_path", "line_no", "status_label", "day").collect()))
            for name in ("raw_logs", "predictions")}


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    """Daily tables in which every third web and SSH record has lost its label."""
    first, folder = (str(tmp_path_factory.mktemp(name)) for name in ("first", "stored"))
    counts = reports.write_daily_partitions(spark, f"{data_dir}/sf0.001", first).collect()
    for name, source in repairs.TABLES.values():
        lost = (F.col("line_no") % 3 == 0) & F.col(source).isin("web", "ssh")
        sinks.write_partitioned(spark.read.parquet(f"{first}/{name}").withColumn("status_label", F.when(~lost, F.col("status_label"))),
                                f"{folder}/{name}", [source, "day"])
    return first, folder, {(r.event_category, r.model_type, r.day): r.records for r in counts}


def test_a_repair_replaces_changed_days_only_and_can_be_retried(spark, stored, monkeypatch):
    first, folder, counts = stored
    before, damaged = files(folder), contents(spark, folder)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(repairs, "replace_days", fail)
        with pytest.raises(OSError):
            repairs.repair_stored_records(spark, "", folder)
    assert contents(spark, folder) == damaged and files(folder) == before

    found = repairs.repair_stored_records(spark, "", folder).collect()
    records = {}
    for r in found:
        key = (r.event_category, r.model_type, r.day)
        records[key] = records.get(key, 0) + r.records
        assert 0 <= r.repaired <= r.records and r.status_label is not None
    assert records == {key: n for key, n in counts.items() if key[1] != "firewall"}
    raw = {r.file_path + str(r.line_no): r.status_label for r in spark.read.parquet(f"{first}/raw_logs").where("model_type = 'web'").collect()}
    now = {r.file_path + str(r.line_no): r.status_label for r in spark.read.parquet(f"{folder}/raw_logs").where("model_type = 'web'").collect()}
    # Labels come back as they were; some that were 'other' are recovered from the message as well.
    assert now.keys() == raw.keys() and all(now[key] == label for key, label in raw.items() if label != "other")
    after = files(folder)
    assert {f for f in before if "=firewall" in f} <= after and before != after

    again = repairs.repair_stored_records(spark, "", folder).collect()
    assert sum(r.repaired for r in again) == 0 and files(folder) == after


def test_a_folder_used_again_reports_its_new_partitions_only(spark, data_dir, stored, tmp_path):
    _, folder, counts = stored
    part = str(tmp_path / "tables")
    for name in ("firewall_lines", "web_access_lines", "auth_log_lines", "score_lines"):
        lines = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        lines.where(F.lit(name == "auth_log_lines")).write.parquet(f"{part}/{name}.parquet")
    found = {(r.event_category, r.model_type, r.day): r.records for r in reports.write_daily_partitions(spark, part, folder).collect()}
    assert found == {key: n for key, n in counts.items() if key[:2] == ("raw_log", "ssh")}


def test_lines_are_dealt_evenly_to_bounded_tasks(spark):
    lines = spark.range(3000).select(F.lit("a.log").alias("file_path"), F.col("id").alias("line_no"), F.lit("x").alias("value"),
                                     F.lit("2026-04-09").cast("timestamp").alias("file_mtime"))
    dealt = TB.distinct_lines(TB.even_lines(lines.union(lines), most=100, least=10))
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert dealt.count() == 3000 and max(sizes) < 200


def test_a_repair_sorts_a_bounded_number_of_records_in_a_task(spark, tmp_path, monkeypatch):
    table, staged = f"{tmp_path}/table", f"{tmp_path}/staged"
    records = spark.range(1000).selectExpr(
        "'made-up.log' as file_path", "id as line_no", "'web' as model", "date_add(date'2026-04-01', int(id % 3)) as day",
        "200 as status", "string(null) as event_type", "string(null) as status_label")
    sinks.write_partitioned(records.coalesce(1), table, ["model", "day"])
    deal = TB.even_lines
    monkeypatch.setattr(TB, "even_lines", lambda lines: deal(lines, most=100, least=10))
    repairs.repair_table(spark, table, "prediction", staged)
    for folder in (f"{staged}/days", table):
        stored = spark.read.parquet(folder)
        assert stored.where("status_label = 'success'").count() == stored.count() == 1000
        by_task = stored.groupBy(F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)).count().collect()
        assert len(by_task) > 5 and max(r["count"] for r in by_task) < 300
