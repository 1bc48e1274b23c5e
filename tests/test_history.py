"""The panels of every quarter hour against the panel jobs over one quarter hour's lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidewatch.functions.text import epoch_floor
from tidewatch.plans import history as H
from tidewatch.plans import reports as RP
from tidewatch.plans.catalog import LogTables
from tidewatch.sources import tables as TB

UTC = dt.timezone.utc
# For each panel the columns of its job that hold the term, the split, the count and the mean risk.
COLUMNS = {
    "prediction_trend": ("minute", "model", "predictions", None), "prediction_mix": ("model", "outcome", "predictions", None),
    "average_risk": ("model", None, "records", "avg_risk"), "raw_volume": ("model_type", None, "events", None),
    "firewall_actions": ("action", None, "events", None), "web_status_outcomes": ("status_label", None, "events", None),
    "ssh_login_status": ("status_label", None, "events", None), "top_ssh_source_risk": ("source_ip", None, "events", "avg_risk"),
    "ports_by_action": ("destination_port", "action", "events", None), "error_urls_by_status": ("url_path", "status_label", "events", None),
    "usernames_by_status": ("username", "status_label", "events", None), "risk_bands": ("band", "model", "events", None),
    "rule_hits_by_rule": ("rule_id", None, "hits", None), "rule_hits_by_severity": ("level", None, "hits", None)}


@pytest.fixture(scope="module")
def one_slot(spark, data_dir, tmp_path_factory):
    """Tables whose records are spread over 40 minutes, and a folder with only the lines of one quarter hour."""
    whole, part = (str(tmp_path_factory.mktemp(name)) for name in ("whole", "part"))
    root = f"{data_dir}/sf0.001"
    tables = LogTables(spark, root)
    slot = dt.datetime(2026, 4, 9, 10, 15, tzinfo=UTC)
    spread = F.timestamp_seconds(F.lit(int(slot.timestamp()) - 900) + F.pmod(F.xxhash64("file_path", "line_no"), F.lit(2400)))
    raw, predictions = RP.raw_records(tables).withColumn("ts", spread), tables.score_records().withColumn("ts", spread)
    inside = raw.where("ts is not null").unionByName(predictions, allowMissingColumns=True) \
        .where(epoch_floor(F.col("ts"), 900) == F.lit(slot)).select("file_path", "line_no")
    for name in (TB.FIREWALL_LINES, TB.WEB_LINES, TB.AUTH_LINES, TB.SCORE_LINES):
        spark.read.parquet(f"{root}/{name}.parquet").join(inside, ["file_path", "line_no"], "left_semi").write.parquet(f"{part}/{name}.parquet")
    found = H.panel_history(raw, predictions).where(F.col("slot") == F.lit(slot))
    return part, {(r.panel, r.term, r.split): r for r in found.collect()}


@pytest.mark.parametrize("panel", sorted(set(COLUMNS) - {"prediction_trend"}))
def test_a_slot_equals_the_panel_over_its_lines(spark, one_slot, panel):
    part, found = one_slot
    term, split, events, risk = COLUMNS[panel]
    want = {(panel, str(r[term]), str(r[split]) if split else ""): r for r in getattr(RP, panel)(spark, part).collect()}
    got = {key: r for key, r in found.items() if key[0] == panel}
    assert want and got.keys() == want.keys()
    for key, r in want.items():
        assert got[key].events == r[events]
        assert got[key].avg_risk == (pytest.approx(r[risk]) if risk and r[risk] is not None else None)


def test_minutes_and_times_of_the_history(spark):
    at = lambda *clock: dt.datetime(2026, 4, 9, *clock, tzinfo=UTC)
    predictions = spark.createDataFrame(
        [(at(9, 59, 59), "web", None, None), (at(10, 0), "web", True, 0.5), (at(10, 0, 59), "web", False, None), (None, "web", True, 0.9)],
        "ts timestamp, model string, is_anomaly boolean, risk_score double").select(
            "*", F.lit(None).cast("string").alias("source_ip"), F.lit(False).alias("sigma_match"),
            *[F.array().cast("array<string>").alias(c) for c in ("sigma_rule_id", "sigma_rule_level")])
    raw = spark.createDataFrame([], "ts timestamp, model_type string, status_label string, action string, destination_port string, "
                                    "http_status int, url_path string, username string")
    found = {(r.slot.astimezone(UTC).strftime("%H:%M"), r.panel, r.term, r.split): (r.events, r.avg_risk) for r in H.panel_history(raw, predictions).collect()}
    assert found == {
        ("09:45", "prediction_trend", "2026-04-09 09:59", "web"): (1, None), ("10:00", "prediction_trend", "2026-04-09 10:00", "web"): (2, None),
        ("09:45", "prediction_mix", "web", "Normal"): (0, None), ("09:45", "prediction_mix", "web", "Anomaly"): (0, None),
        ("10:00", "prediction_mix", "web", "Normal"): (1, None), ("10:00", "prediction_mix", "web", "Anomaly"): (1, None),
        ("09:45", "average_risk", "web", ""): (1, None), ("10:00", "average_risk", "web", ""): (2, 0.5),
        ("10:00", "risk_bands", "0.40-0.55", "web"): (1, None)}


def test_a_rerun_replaces_days_and_filters_hold_for_all_panels(spark, data_dir, scratch):
    root, out = f"{data_dir}/sf0.001", f"{scratch}/history"
    everything = sorted(map(str, H.dashboard_history(spark, root, out=out).collect()))
    start, end = dt.datetime(2026, 4, 9, 10, 15, tzinfo=UTC), dt.datetime(2026, 4, 10, 3, tzinfo=UTC)
    part = H.dashboard_history(spark, root, start, end, out=out)
    rows = part.collect()
    assert rows and {r.slot.astimezone(UTC) >= start and r.slot.astimezone(UTC) < end for r in rows} == {True}
    assert sorted(map(str, spark.read.parquet(out).select(*part.columns).collect())) == everything
    assert {r.panel for r in H.dashboard_history(spark, root, filters={"model_type": "web"}).collect()} \
        == {"raw_volume", "web_status_outcomes", "error_urls_by_status"}
