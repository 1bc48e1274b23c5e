"""Monitoring jobs: raw-log and prediction views, daily tables, repairs, search and panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.functions.text import epoch_floor, utc_day
from tidewatch.operators import parsing as P
from tidewatch.operators import reports as RP
from tidewatch.plans.catalog import LogTables
from tidewatch.session import reuse, run_folder
from tidewatch.sources import sinks
from tidewatch.sources import tables as TB

PREDICTION_MODELS = ["firewall", "web", "ssh"]
RISK_BANDS = [("0.00-0.40", None, 0.40), ("0.40-0.55", 0.40, 0.55), ("0.55-0.70", 0.55, 0.70),
              ("0.70-1.00", 0.70, 1.00)]


# ------------------------------------------------------------------- raw views
def raw_firewall_records(t: LogTables) -> DataFrame:
    """Firewall flows as raw records; the file's modification time stands in for the event time."""
    flows = P.firewall_flows_with_text(t.lines(TB.FIREWALL_LINES))
    return flows.select(*P.FIREWALL_FLOW_COLUMNS, F.col("file_mtime").alias("ts"), "message",
                        F.lit("raw_log").alias("event_category"), F.lit("firewall").alias("model_type"))


def raw_records(t: LogTables) -> DataFrame:
    """All raw records in one frame (union by name; absent columns are null)."""
    return (raw_firewall_records(t)
            .unionByName(t.raw_web(), allowMissingColumns=True)
            .unionByName(t.raw_ssh(), allowMissingColumns=True))


UNIFIED_COLUMNS = ["file_path", "line_no", "model_type", "event_category", "ts", "status_label", "action",
                   "source_ip", "client_ip", "message"]


def unified_views(spark: SparkSession, root: str) -> DataFrame:
    """One cross-source raw view; also registers raw_logs, raw_firewall, raw_web, raw_ssh and scores."""
    t = LogTables(spark, root)
    raw = raw_records(t)
    raw.createOrReplaceTempView("raw_logs")
    for model in PREDICTION_MODELS:
        raw.filter(F.col("model_type") == model).createOrReplaceTempView(f"raw_{model}")
    t.score_records().createOrReplaceTempView("scores")
    rest = [c for c in raw.columns if c not in UNIFIED_COLUMNS]
    return raw.select(*UNIFIED_COLUMNS, *rest)


def raw_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw records per log type."""
    raw = raw_records(LogTables(spark, root))
    return raw.groupBy("model_type").agg(F.count(F.lit(1)).alias("events"))


# ------------------------------------------------------------- daily tables
def daily_records(t: LogTables) -> tuple[DataFrame, DataFrame]:
    """Raw records and known-model predictions, each with its UTC ``day``."""
    raw = raw_records(t).withColumn("day", utc_day(F.col("ts")))
    pred = t.score_records().filter(F.col("model").isin(PREDICTION_MODELS)).withColumn("day", utc_day(F.col("ts")))
    return raw, pred


def write_daily_tables(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write raw records by (model_type, day) and predictions by (model, day); return partition counts."""
    raw, pred = daily_records(LogTables(spark, root, even=True))
    sinks.write_partitioned(raw, f"{out_dir}/raw_logs", ["model_type", "day"])
    sinks.write_partitioned(pred, f"{out_dir}/predictions", ["model", "day"])
    # Counted from the input: the folder may also hold partitions of earlier ones.
    return _partition_counts(raw, pred.drop("model_type").withColumnRenamed("model", "model_type"))


def _partition_counts(raw: DataFrame, pred: DataFrame) -> DataFrame:
    r = raw.groupBy(F.lit("raw_log").alias("event_category"), "model_type", "day").agg(F.count(F.lit(1)).alias("records"))
    p = pred.groupBy(F.lit("prediction").alias("event_category"), "model_type", "day").agg(
        F.count(F.lit(1)).alias("records"))
    return r.unionByName(p).select("event_category", "model_type", F.col("day").cast("date").alias("day"), "records")


def write_daily_partitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route raw records and predictions into day partitions per source; unknown models go nowhere.

    The tables are written to ``out``, by default a new folder under the
    session's shared storage; the result is one row per partition with its
    record count.
    """
    return write_daily_tables(spark, root, out or run_folder(spark, "daily"))


# ------------------------------------------------------------------ repairs
def _java_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def recovered_status(message: Column) -> Column:
    """Status code after the message's last double quote: '... "GET / HTTP/1.1" 404 12' gives 404."""
    tail = _java_trim(F.substring_index(message, '"', -1))
    has_tail = (F.instr(message, '"') > 0) & (F.substring_index(message, '"', -1) != "")
    token = F.substring_index(tail, " ", 1)
    ok = has_tail & (F.instr(tail, " ") > 1) & token.rlike(r"^[+-]?\d+$")
    return F.when(ok, token.try_cast("int"))


def unlabelled() -> Column:
    """Records whose status label is missing or 'other'."""
    return F.col("status_label").isNull() | (F.col("status_label") == "other")


def repair_web_status(raw_web: DataFrame) -> DataFrame:
    """Raw web records labelled null or 'other', with the status recovered where possible."""
    need = raw_web.filter(unlabelled())
    code = F.coalesce(F.col("http_status"), recovered_status(F.col("message")))
    return need.withColumn("http_status", code).withColumn("status_label", L.web_status_label(F.col("http_status")))


def repair_ssh_status(raw_ssh: DataFrame) -> DataFrame:
    """Raw SSH records labelled null or 'other', with the event type re-derived from the message."""
    need = raw_ssh.filter(unlabelled())
    m = F.col("message")
    derived = (F.when(m.contains("Accepted "), "accepted_login")
               .when(m.contains("Failed password for invalid user"), "failed_login_invalid")
               .when(m.contains("Failed password"), "failed_login")
               .when(m.contains("Invalid user "), "invalid_user")
               .when(m.contains("authentication failure;"), "auth_failure")
               .when(m.contains("Did not receive identification string"), "connection_scan")
               .when(m.contains("Connection closed by"), "connection_closed"))
    event = F.coalesce(derived, F.col("event_type"))
    return need.withColumn("event_type", event).withColumn("status_label", L.ssh_status_label(F.col("event_type")))


def repaired_days(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """All records of the days that have a repaired record, the repaired ones in place of the originals."""
    whole = raw.filter(~unlabelled()).unionByName(repaired).withColumn("day", utc_day(F.col("ts")))
    affected = repaired.select(utc_day(F.col("ts")).alias("_day")).distinct()
    # There are few days: sent to all tasks, they spare the records a shuffle that would put each day in one task.
    return whole.join(F.broadcast(affected), F.col("day").eqNullSafe(F.col("_day")), "left_semi")


def _write_repaired(spark: SparkSession, raw: DataFrame, repaired: DataFrame, name: str, out: str | None) -> None:
    sinks.write_partitioned(repaired_days(raw, repaired),
                            out or run_folder(spark, f"repaired/{name}"), ["day"])


def backfill_web_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair web raw records with a missing or 'other' label; return them.

    The affected days are written whole to ``out`` (a new folder by default),
    ready to take the place of the old partitions.
    """
    raw = LogTables(spark, root).raw_web()
    repaired = repair_web_status(raw)
    _write_repaired(spark, raw, repaired, "web", out)
    return repaired.select("file_path", "line_no", "http_status", "status_label")


def backfill_ssh_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair SSH raw records with a missing or 'other' label; return them. Days are written as for web records."""
    raw = LogTables(spark, root).raw_ssh()
    repaired = repair_ssh_status(raw)
    _write_repaired(spark, raw, repaired, "ssh", out)
    return repaired.select("file_path", "line_no", "event_type", "status_label")


# -------------------------------------------------------------------- search
HUNT_AS_OF = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
HUNT_LOOKBACK = dt.timedelta(days=14)
HUNT_RULE_ID = "det-web-traversal"


def hunt_presets(rule_id: str) -> dict[str, Column]:
    """The dashboard's preset filters over prediction records."""
    c = F.col
    return {
        "anomalies": F.coalesce(c("is_anomaly"), F.lit(False)),
        "high_risk": F.coalesce(c("risk_score") >= 0.55, F.lit(False)),
        "rule_hit": F.coalesce(c("sigma_match"), F.lit(False)),
        "high_severity": F.coalesce(F.array_contains(c("sigma_rule_level"), "high"), F.lit(False)),
        "rule": F.coalesce(F.array_contains(c("sigma_rule_id"), rule_id), F.lit(False)),
        "ssh_rule_hits": F.coalesce((c("model") == "ssh") & c("sigma_match"), F.lit(False)),
    }


def hunt(records: DataFrame, as_of: dt.datetime, lookback: dt.timedelta, rule_id: str) -> DataFrame:
    """One row per (preset, record) inside [as_of - lookback, as_of]; one pass over the records."""
    in_range = records.filter(F.col("ts").between(F.lit(as_of - lookback), F.lit(as_of)))
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in hunt_presets(rule_id).items()]))
    return in_range.select(F.explode(tags).alias("preset"), "file_path", "line_no", "ts", "model")


def hunt_events(spark: SparkSession, root: str) -> DataFrame:
    """Time-range search over prediction records with the preset filters, relative to an explicit time."""
    return hunt(LogTables(spark, root).score_records(), HUNT_AS_OF, HUNT_LOOKBACK, HUNT_RULE_ID)


def raw_hunt_presets() -> dict[str, Column]:
    """Preset filters over raw records: failed web requests, unknown SSH users, refused firewall traffic."""
    model, label = F.col("model_type"), F.col("status_label")
    return {
        "web_client_errors": (model == "web") & (label == "client_error"),
        "web_server_errors": (model == "web") & (label == "server_error"),
        "ssh_invalid_users": (model == "ssh") & (label == "invalid_user"),
        "firewall_non_allow": (model == "firewall") & ~F.col("action").eqNullSafe("allow"),
    }


def hunt_raw(records: DataFrame, as_of: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """Raw records inside [as_of - lookback, as_of] that a preset matches; one row per (preset, record)."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in raw_hunt_presets().items()]))
    return records.filter(F.col("ts").between(F.lit(as_of - lookback), F.lit(as_of))).select(
        F.explode(tags).alias("preset"), "file_path", "line_no", "ts", "model_type", "message")


def hunt_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """A week of raw logs searched with the four preset filters, relative to an explicit time."""
    return hunt_raw(raw_records(LogTables(spark, root)), HUNT_AS_OF, dt.timedelta(days=7))


# -------------------------------------------------------------------- panels
def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Top ten client addresses of the raw web records."""
    return RP.top_terms(LogTables(spark, root).raw_web(), F.col("client_ip"), 10)


def prediction_trend(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per UTC minute and model."""
    rec = LogTables(spark, root).score_records().filter(F.col("ts").isNotNull())
    return rec.groupBy(epoch_floor(F.col("ts"), 60).alias("minute"), RP.term_of(F.col("model")).alias("model")) \
              .agg(F.count(F.lit(1)).alias("predictions"))


def prediction_mix(spark: SparkSession, root: str) -> DataFrame:
    """Normal and Anomaly counts for the ten busiest models, zeros kept."""
    rec = LogTables(spark, root).score_records().withColumn("model", RP.term_of(F.col("model")))
    counts = rec.groupBy("model").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_if(F.col("is_anomaly") == F.lit(False)).alias("normal"),
                                      F.count_if(F.col("is_anomaly")).alias("anomaly"))
    top = counts.orderBy(F.desc("records"), F.asc("model")).limit(10)
    return top.select("model", F.explode(F.array(
        F.struct(F.lit("Normal").alias("outcome"), F.col("normal").alias("predictions")),
        F.struct(F.lit("Anomaly").alias("outcome"), F.col("anomaly").alias("predictions")))).alias("o")) \
        .select("model", "o.outcome", F.col("o.predictions").cast("bigint").alias("predictions"))


def average_risk(spark: SparkSession, root: str) -> DataFrame:
    """Mean risk score of the ten busiest models."""
    rec = LogTables(spark, root).score_records().withColumn("model", RP.term_of(F.col("model")))
    counts = rec.groupBy("model").agg(F.count(F.lit(1)).alias("records"), F.avg("risk_score").alias("avg_risk"))
    return counts.orderBy(F.desc("records"), F.asc("model")).limit(10)


def firewall_actions(spark: SparkSession, root: str) -> DataFrame:
    """Top ten firewall actions as written."""
    return RP.top_terms(LogTables(spark, root).firewall_flows(), F.col("action"), 10, term="action")


def web_status_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Web requests per status label, unparsed lines as other."""
    return RP.top_terms(LogTables(spark, root).raw_web(), F.col("status_label"), 10, term="status_label")


def ssh_login_status(spark: SparkSession, root: str) -> DataFrame:
    """SSH log lines per status label."""
    return RP.top_terms(LogTables(spark, root).raw_ssh(), F.col("status_label"), 10, term="status_label")


def top_ssh_source_risk(spark: SparkSession, root: str) -> DataFrame:
    """Mean risk of the ten busiest SSH sources, ranked by that risk."""
    rec = LogTables(spark, root).score_records().filter(F.col("model") == "ssh")
    counts = rec.groupBy(RP.term_of(F.col("source_ip")).alias("source_ip")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("risk_score").alias("avg_risk"))
    busiest = counts.orderBy(F.desc("events"), F.asc("source_ip")).limit(10)
    w = Window.orderBy(F.desc_nulls_last("avg_risk"), F.asc("source_ip"))
    return busiest.withColumn("rank", F.row_number().over(w).cast("int"))


def ports_by_action(spark: SparkSession, root: str) -> DataFrame:
    """Top ten destination ports (as text) and the top eight actions within each."""
    flows = LogTables(spark, root).firewall_flows()
    return RP.nested_top_terms(flows, F.col("destination_port"), F.col("action"), 10, 8,
                               "destination_port", "action", "port_rank", "action_rank")


def error_urls_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Among failed web requests: top ten URL paths and the top five labels within each."""
    raw = LogTables(spark, root).raw_web().filter(F.col("http_status") >= 400)
    return RP.nested_top_terms(raw, F.col("url_path"), F.col("status_label"), 10, 5,
                               "url_path", "status_label", "url_rank", "label_rank")


def usernames_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Top twelve SSH user names and the top eight labels within each."""
    raw = LogTables(spark, root).raw_ssh()
    return RP.nested_top_terms(raw, F.col("username"), F.col("status_label"), 12, 8,
                               "username", "status_label", "user_rank", "label_rank")


def risk_band(risk: Column) -> Column:
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(RISK_BANDS):
        cond = risk < hi if lo is None else (risk >= lo) & (risk < hi)
        band = F.when(cond, name).otherwise(band)
    return band


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Prediction counts per model in four risk bands (ten busiest models per band)."""
    rec = LogTables(spark, root).score_records()
    banded = rec.select(risk_band(F.col("risk_score")).alias("band"), RP.term_of(F.col("model")).alias("model")) \
                .filter(F.col("band").isNotNull())
    counts = banded.groupBy("band", "model").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("band").orderBy(F.desc("events"), F.asc("model"))
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 10).drop("_r")


def rule_hits_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Top twelve rule ids among matched records, each record counted once (its smallest id)."""
    rec = LogTables(spark, root).score_records().filter(F.col("sigma_match"))
    return RP.top_terms(rec, F.array_min("sigma_rule_id"), 12, term="rule_id", count="hits")


def rule_hits_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Top eight rule levels among matched records, each record counted once (its smallest level)."""
    rec = LogTables(spark, root).score_records().filter(F.col("sigma_match"))
    return RP.top_terms(rec, F.array_min("sigma_rule_level"), 8, term="level", count="hits")


# ------------------------------------------------------------ whole dashboard
def dashboard_panels(raw: DataFrame, predictions: DataFrame, start: dt.datetime, end: dt.datetime,
                     raw_filter: Column | None = None, prediction_filter: Column | None = None) -> DataFrame:
    """The fourteen panels over one time range, as long rows (panel, key, series, value, rank).

    ``raw`` and ``predictions`` are the daily tables (or any frames with their
    columns); the range filter is also a ``day`` filter, so day partitions
    outside the range are never read.
    """
    def in_range(df: DataFrame, extra: Column | None) -> DataFrame:
        cond = F.col("ts").between(F.lit(start), F.lit(end))
        if "day" in df.columns:
            cond = cond & F.col("day").between(F.lit(start.date()), F.lit(end.date()))
        return df.filter(cond if extra is None else cond & extra)

    r = in_range(raw, raw_filter)
    p = in_range(predictions, prediction_filter).withColumn("model", RP.term_of(F.col("model")))

    def long(panel: str, df: DataFrame, key: str, value: str, series: str | None = None,
             rank: str | None = None) -> DataFrame:
        return df.select(F.lit(panel).alias("panel"), F.col(key).cast("string").alias("key"),
                         (F.col(series).cast("string") if series else F.lit(None).cast("string")).alias("series"),
                         F.col(value).cast("double").alias("value"),
                         (F.col(rank).cast("int") if rank else F.lit(None).cast("int")).alias("rank"))

    trend = p.groupBy(epoch_floor(F.col("ts"), 60).alias("minute"), "model").agg(F.count(F.lit(1)).alias("n"))
    mix = p.groupBy("model").agg(F.count_if(F.col("is_anomaly") == F.lit(False)).alias("Normal"),
                                 F.count_if(F.col("is_anomaly")).alias("Anomaly")) \
           .select("model", F.expr("stack(2, 'Normal', Normal, 'Anomaly', Anomaly) as (outcome, n)"))
    risk = p.groupBy("model").agg(F.avg("risk_score").alias("avg_risk"))
    fw, web, ssh = (r.filter(F.col("model_type") == m) for m in ("firewall", "web", "ssh"))
    ssh_pred = p.filter(F.col("model") == "ssh")
    src = ssh_pred.groupBy(RP.term_of(F.col("source_ip")).alias("source_ip")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("risk_score").alias("avg_risk")) \
        .orderBy(F.desc("events"), F.asc("source_ip")).limit(10)
    bands = p.select(risk_band(F.col("risk_score")).alias("band"), "model").filter(F.col("band").isNotNull()) \
             .groupBy("band", "model").agg(F.count(F.lit(1)).alias("n"))
    matched = p.filter(F.col("sigma_match"))
    panels = [
        long("prediction_trend", trend, "minute", "n", "model"),
        long("prediction_mix", mix, "model", "n", "outcome"),
        long("average_risk", risk, "model", "avg_risk"),
        long("raw_volume", r.groupBy("model_type").agg(F.count(F.lit(1)).alias("n")), "model_type", "n"),
        long("firewall_actions", RP.top_terms(fw, F.col("action"), 10), "term", "events", rank="rank"),
        long("web_status_outcomes", RP.top_terms(web, F.col("status_label"), 10), "term", "events", rank="rank"),
        long("ssh_login_status", RP.top_terms(ssh, F.col("status_label"), 10), "term", "events", rank="rank"),
        long("top_ssh_source_risk", src, "source_ip", "avg_risk"),
        long("ports_by_action", RP.nested_top_terms(fw, F.col("destination_port"), F.col("action"), 10, 8,
                                                    "k", "s", "kr", "sr"), "k", "events", "s", "kr"),
        long("error_urls_by_status", RP.nested_top_terms(web.filter(F.col("http_status") >= 400), F.col("url_path"),
                                                         F.col("status_label"), 10, 5, "k", "s", "kr", "sr"),
             "k", "events", "s", "kr"),
        long("usernames_by_status", RP.nested_top_terms(ssh, F.col("username"), F.col("status_label"), 12, 8,
                                                        "k", "s", "kr", "sr"), "k", "events", "s", "kr"),
        long("risk_bands", bands, "band", "n", "model"),
        long("rule_hits_by_rule", RP.top_terms(matched, F.array_min("sigma_rule_id"), 12), "term", "events",
             rank="rank"),
        long("rule_hits_by_severity", RP.top_terms(matched, F.array_min("sigma_rule_level"), 8), "term", "events",
             rank="rank"),
    ]
    out = panels[0]
    for df in panels[1:]:
        out = out.unionByName(df)
    return out


def monitoring_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen panels over every dated record, however old or new."""
    raw, pred = daily_records(LogTables(spark, root))
    # the fourteen panels all read these two tables: parse the logs once
    raw, pred = reuse(raw), reuse(pred)
    first, last = raw.select("ts").union(pred.select("ts")).agg(
        F.min("ts").cast("double"), F.max("ts").cast("double")).first()
    start = dt.datetime.fromtimestamp(first or 0, dt.timezone.utc) - dt.timedelta(seconds=1)
    end = dt.datetime.fromtimestamp(last or 0, dt.timezone.utc) + dt.timedelta(seconds=1)
    return dashboard_panels(raw, pred, start, end)
