"""Jobs that turn raw log lines into typed events, features and labels.

Each job reads the line tables it needs from ``root`` (a folder holding
``<table>.parquet``), works on distinct lines, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.functions.text import utc_day
from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.operators import rules as R
from tidewatch.plans.catalog import LogTables
from tidewatch.sources import tables as TB


def web_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed web requests with their UTC hour; lines not in access-log shape are dropped."""
    return LogTables(spark, root).web_events()


def ssh_auth_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed SSH authentication events (seven types) from auth syslog lines."""
    return LogTables(spark, root).auth_events().select(P.AUTH_EVENT_COLUMNS)


def honeypot_events(spark: SparkSession, root: str) -> DataFrame:
    """Honeypot connection, login and command events with their session's source."""
    return LogTables(spark, root).honeypot_events()


def session_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each honeypot session line with the address bound by its session's latest connection."""
    return P.session_attribution(LogTables(spark, root).lines(TB.HONEYPOT_LINES))


def ssh_events(spark: SparkSession, root: str) -> DataFrame:
    """Auth and honeypot events in one table."""
    return LogTables(spark, root).ssh_events()


def firewall_flows(spark: SparkSession, root: str) -> DataFrame:
    """Typed firewall flows; headers, blanks and malformed rows skipped."""
    return LogTables(spark, root).firewall_flows()


def normalize_raw_web(spark: SparkSession, root: str) -> DataFrame:
    """Every web line as a raw record with whatever request fields it yields."""
    return LogTables(spark, root).raw_web()


def normalize_raw_ssh(spark: SparkSession, root: str) -> DataFrame:
    """Every auth line as a raw record with whatever sshd fields it yields."""
    return LogTables(spark, root).raw_ssh()


def parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and file: distinct lines, lines parsed and lines skipped."""
    t = LogTables(spark, root)
    # counts are distinct per (file, line), so copies need no separate removal
    web_lines, auth_lines = t.raw_lines(TB.WEB_LINES), t.raw_lines(TB.AUTH_LINES)
    hp_lines, fw_lines = t.lines(TB.HONEYPOT_LINES), t.raw_lines(TB.FIREWALL_LINES)
    parts = [
        P.parse_audit("web", web_lines, P.web_events(web_lines)),
        P.parse_audit("auth", auth_lines, P.ssh_auth_events(auth_lines)),
        P.parse_audit("honeypot", hp_lines, P.honeypot_events(hp_lines)),
        P.parse_audit("firewall", fw_lines, P.firewall_flows(fw_lines)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_audit_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept and skipped per source and UTC day, to see when a collector or a parser began to fail."""
    t = LogTables(spark, root)
    web, auth, honeypot, firewall = (t.raw_lines(n) for n in (TB.WEB_LINES, TB.AUTH_LINES, TB.HONEYPOT_LINES,
                                                              TB.FIREWALL_LINES))
    delivered = firewall.select("file_path", "line_no", "file_mtime")
    flows = P.firewall_flows(firewall).select("file_path", "line_no", F.lit(1).alias("parsed"))
    by_delivery = delivered.withColumn("parsed", F.lit(0)).unionByName(flows, allowMissingColumns=True) \
        .groupBy("file_path", "line_no").agg(F.max("file_mtime").alias("file_mtime"), F.max("parsed").alias("parsed")) \
        .groupBy(utc_day(F.col("file_mtime")).alias("day")).agg(F.count(F.lit(1)).alias("lines"), F.sum("parsed").alias("parsed")) \
        .select(F.lit("firewall").alias("source"), "day", "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("skipped"))
    found = [("web", web, P.web_events(web), "time"), ("auth", auth, P.ssh_auth_events(auth), "timestamp"),
             ("honeypot", honeypot, t.honeypot_events(), "timestamp")]
    out = by_delivery
    for source, lines, parsed, time in found:
        out = out.unionByName(P.parse_audit_by_day(source, lines, parsed.withColumn("day", utc_day(F.col(time)))))
    return out


def firewall_features(spark: SparkSession, root: str) -> DataFrame:
    """Each flow's nine model inputs."""
    return LogTables(spark, root).firewall_inputs().drop("action")


def web_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each request's status class label."""
    ev = LogTables(spark, root).web_events()
    return ev.select("file_path", "line_no", "status", L.web_status_label(F.col("status")).alias("status_label"))


def ssh_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each SSH event's status label."""
    ev = LogTables(spark, root).ssh_events()
    return ev.select("file_path", "line_no", "event_type",
                     L.ssh_status_label(F.col("event_type")).alias("status_label"))


def suspicious_commands(spark: SparkSession, root: str) -> DataFrame:
    """Honeypot command events with their suspicious-command flag."""
    ev = LogTables(spark, root).honeypot_events()
    return ev.filter(F.col("event_type") == "command").select(
        "file_path", "line_no", "command", "is_suspicious_command")


def web_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Per (host, UTC hour): thirteen model inputs plus status_200 and get_rate."""
    return LogTables(spark, root).web_windows()


def ssh_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Per (source_ip, 10-minute window): fifteen model inputs with first and last seen."""
    return FE.ssh_window_features(LogTables(spark, root).ssh_events())


def ssh_pseudo_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per SSH window: the attack behaviours seen and the derived 0/1 label."""
    return LogTables(spark, root).ssh_windows().select("source_ip", "window_start", "pseudo_reason", "pseudo_label")


def firewall_truth_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per flow: anomalous (1) unless the action is exactly 'allow'."""
    flows = LogTables(spark, root).firewall_flows()
    return flows.select("file_path", "line_no", "action", L.firewall_truth_label(F.col("action")).alias("true_label"))


def web_truth_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per host-hour: anomalous (1) when more than half of its requests failed."""
    w = LogTables(spark, root).web_windows()
    return w.select("host", "hour", "error_rate", L.web_truth_label(F.col("error_rate")).alias("true_label"))


def _exfil(df: DataFrame) -> F.Column:
    c = F.col
    return L.exfiltration_score(c("avg_bytes"), c("max_bytes"), c("large_req_count"), c("total_bytes"),
                                c("request_count"), c("post_rate"))


def exfiltration_score(spark: SparkSession, root: str) -> DataFrame:
    """Per host-hour: the weighted exfiltration score."""
    w = LogTables(spark, root).web_windows()
    return w.select("host", "hour", _exfil(w).alias("exfil_score"))


def web_running_features(spark: SparkSession, root: str) -> DataFrame:
    """Per request: its host-hour's inputs over the requests that arrived so far."""
    ev = LogTables(spark, root).web_events(with_mtime=True, columns=[
        "host", "hour", "url", "status", "method", "bytes", "file_mtime"])
    return FE.web_running_features(ev)


def ssh_running_features(spark: SparkSession, root: str) -> DataFrame:
    """Per auth event: its source window's inputs over the events that arrived so far."""
    ev = LogTables(spark, root).auth_events(with_mtime=True, columns=[
        "source_ip", "timestamp", "event_type", "username", "source_port", "file_mtime"])
    ev = ev.withColumn("password", F.lit(None).cast("string")) \
           .withColumn("is_suspicious_command", F.lit(0))
    return FE.ssh_running_features(ev)


def ssh_attack_windows(spark: SparkSession, root: str) -> DataFrame:
    """Auth-log source windows whose pseudo-label is 1: who attacked SSH, when and how."""
    w = LogTables(spark, root).ssh_windows(auth_only=True)
    return w.filter(F.col("pseudo_label") == 1).select(
        "source_ip", "window_start", "failed_login_count", "invalid_user_count", "unique_users",
        "connection_count", "pseudo_reason")


def _shipped(rule_id: str) -> R.Rule:
    for rule in R.load_shipped_rules():
        if rule.rule_id == rule_id:
            return rule
    raise KeyError(rule_id)


def ssh_window_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per auth-log source window: events, hits of each shipped SSH rule, and the pseudo-label."""
    ev = LogTables(spark, root).auth_ssh_events()
    fields = R.column_fields(ev)

    def hits(rule_id: str) -> F.Column:
        return F.count_if(R.selection_predicate(_shipped(rule_id).active_selection, fields))

    extra = {
        "events": F.count(F.lit(1)),
        "auth_failure_hits": hits("sigma-ssh-authentication-failure"),
        "scan_hits": hits("sigma-ssh-identification-scan"),
        "invalid_user_hits": hits("sigma-ssh-invalid-user"),
    }
    w = FE.with_pseudo_labels(FE.ssh_window_features(ev, extra))
    return w.select("source_ip", "window_start", "events", "auth_failure_hits", "scan_hits", "invalid_user_hits",
                    "pseudo_label", "pseudo_reason")


def web_window_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per host-hour: hits of each shipped web rule, probing requests, exfil score and truth label."""
    ev = LogTables(spark, root).web_events()
    fields = R.column_fields(ev, {"url_path": "url"})
    preds = [R.selection_predicate(_shipped(i).active_selection, fields) for i in
             ("sigma-web-admin-interface-probe", "sigma-web-path-traversal-probe", "sigma-web-sensitive-file-probe")]
    extra = {
        "admin_probe_hits": F.count_if(preds[0]),
        "traversal_hits": F.count_if(preds[1]),
        "sensitive_file_hits": F.count_if(preds[2]),
        "probing_requests": F.count_if(preds[0] | preds[1] | preds[2]),
    }
    w = FE.web_window_features(ev, extra)
    return w.select("host", "hour", "request_count", "admin_probe_hits", "traversal_hits", "sensitive_file_hits",
                    "probing_requests", _exfil(w).alias("exfil_score"),
                    L.web_truth_label(F.col("error_rate")).alias("true_label"))


def honeypot_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per honeypot session binding (a connection line and the events bound to it): what happened."""
    ev = P.honeypot_events_with_binding(LogTables(spark, root).lines(TB.HONEYPOT_LINES))
    ev = ev.filter(F.col("bound_line").isNotNull())
    is_conn = (F.col("event_type") == "connection") & (F.col("line_no") == F.col("bound_line"))
    agg = ev.groupBy("file_path", "bound_line").agg(
        F.max(F.when(is_conn, F.col("session_id"))).alias("session_id"),
        F.max(F.when(is_conn, F.col("source_ip"))).alias("source_ip"),
        F.max(F.when(is_conn, F.col("source_port"))).alias("source_port"),
        F.max(F.when(is_conn, F.col("sensor_ip"))).alias("sensor_ip"),
        F.max(F.when(is_conn, F.col("timestamp"))).alias("started"),
        F.max("timestamp").alias("last_seen"),
        F.count_if(F.col("event_type").isin("accepted_login", "failed_login")).alias("login_attempts"),
        F.coalesce(F.bool_or(F.col("event_type") == "accepted_login"), F.lit(False)).alias("succeeded"),
        F.count_distinct("password").alias("distinct_passwords"),
        F.count_if(F.col("event_type") == "command").alias("commands"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "command", F.col("is_suspicious_command"))), F.lit(0))
        .cast("bigint").alias("suspicious_commands"),
    )
    return agg.select("file_path", F.col("bound_line").alias("connection_line"), "session_id", "source_ip",
                      "source_port", "sensor_ip", "started", "last_seen", "login_attempts", "succeeded",
                      "distinct_passwords", "commands", "suspicious_commands")


def earliest_ssh_events(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """The first n SSH events by time (nulls last; ties by file and line), ranked."""
    ev = LogTables(spark, root).ssh_events()
    order = [F.col("timestamp").asc_nulls_last(), F.col("file_path").asc(), F.col("line_no").asc()]
    top = ev.select("file_path", "line_no", "timestamp", "source_ip", "event_type", "username", "log_type") \
            .orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class for each detector's labelled table, zeros included."""
    t = LogTables(spark, root)
    fw = t.firewall_flows().select(F.lit("firewall").alias("model"),
                                   L.firewall_truth_label(F.col("action")).alias("label"))
    web = t.web_windows().select(F.lit("web").alias("model"), L.web_truth_label(F.col("error_rate")).alias("label"))
    ssh = t.ssh_windows().select(F.lit("ssh").alias("model"), F.col("pseudo_label").alias("label"))
    counts = fw.unionByName(web).unionByName(ssh).groupBy("model").agg(
        F.count_if(F.col("label") == 0).alias("normal"), F.count_if(F.col("label") == 1).alias("anomalous"))
    grid = spark.createDataFrame([("firewall",), ("web",), ("ssh",)], "model string")
    full = grid.join(counts, "model", "left")
    return full.select("model", F.explode(F.array(
        F.struct(F.lit("normal").alias("class"), F.coalesce("normal", F.lit(0)).cast("bigint").alias("rows")),
        F.struct(F.lit("anomalous").alias("class"),
                 F.coalesce("anomalous", F.lit(0)).cast("bigint").alias("rows")))).alias("c")) \
        .select("model", "c.class", "c.rows")


def score_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed prediction records from scorer JSON lines."""
    return LogTables(spark, root).score_records()


def risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Each score record's logistic risk from its anomaly score."""
    rec = LogTables(spark, root).score_records()
    return rec.select("file_path", "line_no", "model", "anomaly_score",
                      L.risk_from_score(F.col("anomaly_score")).alias("risk"))


def credential_spray(spark: SparkSession, root: str) -> DataFrame:
    """Credential pairs tried against the honeypots: attempts, successes, distinct sources and sensors.

    One row per (username, password) seen in a login attempt (password null
    when the attempt had none). A pair tried from many addresses is a shared
    credential list; the aggregation is partial per task, so a pair tried
    millions of times still moves one row per task.
    """
    ev = LogTables(spark, root).honeypot_events().filter(
        F.col("event_type").isin("accepted_login", "failed_login"))
    return ev.groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("event_type") == "accepted_login").alias("successes"),
        F.count_distinct("source_ip").alias("sources"),
        F.count_distinct("sensor_ip").alias("sensors"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def ssh_break_ins(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted SSH login with the failures of its source in the ten minutes before; eight or more are suspect."""
    return FE.logins_after_failures(LogTables(spark, root).auth_events(columns=[
        "timestamp", "source_ip", "username", "sensor_ip", "event_type"]))


def attacker_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per address with any sign of attack, over SSH windows, web windows and flagged predictions.

    Each kind of evidence keeps its own count, so an address that attacks
    through several channels stands out (``channels`` = 2). Evidence is
    reduced to windows first, then added up per address with partial sums.
    """
    t = LogTables(spark, root)
    c = F.col

    def evidence(df: DataFrame, address: str, seen: str, channel: str, **counts: F.Column) -> DataFrame:
        names = ("ssh_attack_windows", "web_error_windows", "probing_requests", "flagged_predictions")
        return df.select(c(address).alias("address"), c(seen).alias("seen"), F.lit(channel).alias("channel"),
                         *[counts.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    flagged = t.score_records().filter("is_anomaly")
    found = evidence(t.ssh_windows().filter("pseudo_label = 1"), "source_ip", "window_start", "ssh", ssh_attack_windows=F.lit(1)) \
        .unionByName(evidence(web_window_rule_hits(spark, root).filter("true_label = 1 OR probing_requests > 0"), "host", "hour",
                              "web", web_error_windows=c("true_label") == 1, probing_requests=c("probing_requests"))) \
        .unionByName(evidence(flagged.filter("model = 'ssh'"), "source_ip", "ts", "ssh", flagged_predictions=F.lit(1))) \
        .unionByName(evidence(flagged.filter("model = 'web'"), "host", "ts", "web", flagged_predictions=F.lit(1)))
    return found.filter("address IS NOT NULL").groupBy("address").agg(
        F.sum("ssh_attack_windows").alias("ssh_attack_windows"), F.sum("web_error_windows").alias("web_error_windows"),
        F.sum("probing_requests").alias("probing_requests"), F.sum("flagged_predictions").alias("flagged_predictions"),
        (F.max((c("channel") == "ssh").cast("int")) + F.max((c("channel") == "web").cast("int"))).alias("channels"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
