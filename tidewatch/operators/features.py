"""Behaviour features: per-flow ratios, per-window aggregates and pseudo-labels.

Window aggregates are one ``groupBy`` each: partial aggregation runs before
the shuffle, so a host or source address that sends a large share of all
lines still moves only one partial row per task. Exact distinct counts are
planned by Spark as an aggregation on (group, value) first, which spreads a
hot group across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.functions.text import epoch_floor
from tidewatch.operators.running import first_occurrence, running_aggregates

FIREWALL_INPUTS = [
    "source_port", "destination_port", "bytes", "packets", "elapsed_time_sec",
    "bytes_per_packet", "packet_rate", "byte_rate", "port_diversity_ratio",
]
WEB_INPUTS = [
    "request_count", "unique_urls", "avg_bytes", "total_bytes", "error_rate",
    "status_404", "status_500", "post_rate", "url_diversity", "bytes_per_req",
    "error_to_ok_ratio", "max_bytes", "large_req_count",
]
SSH_INPUTS = [
    "connection_count", "failed_login_count", "auth_failure_count", "invalid_user_count",
    "accepted_login_count", "command_count", "suspicious_command_count", "unique_users",
    "unique_passwords", "source_port_count", "failure_rate", "invalid_user_rate",
    "commands_per_accepted", "success_after_fail", "burst_score",
]
SSH_WINDOW_SECONDS = 600


def _extra(extra: dict[str, Column] | None) -> list[Column]:
    return [col.alias(name) for name, col in (extra or {}).items()]


def firewall_inputs(df: DataFrame, keys: list[str]) -> DataFrame:
    """The nine firewall model inputs, all doubles: five raw fields and four smoothed ratios.

    A ratio whose smoothed divisor is zero (only possible with negative
    fields) is null rather than a failed job.
    """
    d = {c: F.col(c).cast("double") for c in
         ["source_port", "destination_port", "bytes", "packets", "elapsed_time_sec"]}
    return df.select(
        *keys, *[v.alias(k) for k, v in d.items()],
        F.try_divide(d["bytes"], d["packets"] + F.lit(1.0)).alias("bytes_per_packet"),
        F.try_divide(d["packets"], d["elapsed_time_sec"] + F.lit(0.001)).alias("packet_rate"),
        F.try_divide(d["bytes"], d["elapsed_time_sec"] + F.lit(0.001)).alias("byte_rate"),
        F.try_divide(d["destination_port"], d["source_port"] + F.lit(1.0)).alias("port_diversity_ratio"),
    )


def web_ratio_columns(n: Column, uniq: Column, total: Column, errors: Column, s404: Column, s500: Column,
                posts: Column, maxb: Column, large: Column, s200: Column) -> list[Column]:
    nd = n.cast("double")
    floor1 = F.greatest(nd, F.lit(1.0))
    return [
        n.cast("bigint").alias("request_count"),
        uniq.cast("bigint").alias("unique_urls"),
        (total.cast("double") / nd).alias("avg_bytes"),
        total.cast("bigint").alias("total_bytes"),
        (errors.cast("double") / nd).alias("error_rate"),
        s404.cast("bigint").alias("status_404"),
        s500.cast("bigint").alias("status_500"),
        (posts.cast("double") / nd).alias("post_rate"),
        (uniq.cast("double") / floor1).alias("url_diversity"),
        (total.cast("double") / floor1).alias("bytes_per_req"),
        (s404.cast("double") / F.greatest(s200.cast("double"), F.lit(1.0))).alias("error_to_ok_ratio"),
        maxb.cast("bigint").alias("max_bytes"),
        large.cast("bigint").alias("large_req_count"),
    ]


def web_window_features(events: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Thirteen model inputs plus status_200 and get_rate per (host, UTC hour).

    ``extra`` aggregates (name -> column) are computed in the same aggregation and kept.
    """
    agg = events.groupBy("host", "hour").agg(
        *_extra(extra),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("url").alias("uniq"),
        F.sum("bytes").alias("total"),
        F.count_if(F.col("status") >= 400).alias("errors"),
        F.count_if(F.col("status") == 404).alias("s404"),
        F.count_if(F.col("status") == 500).alias("s500"),
        F.count_if(F.col("status") == 200).alias("s200"),
        F.count_if(F.col("method") == "POST").alias("posts"),
        F.count_if(F.col("method") == "GET").alias("gets"),
        F.max("bytes").alias("maxb"),
        F.count_if(F.col("bytes") > 50000).alias("large"),
    )
    c = F.col
    return agg.select(
        "host", "hour",
        *web_ratio_columns(c("n"), c("uniq"), c("total"), c("errors"), c("s404"), c("s500"), c("posts"),
                     c("maxb"), c("large"), c("s200")),
        c("s200").cast("bigint").alias("status_200"),
        (c("gets").cast("double") / c("n")).alias("get_rate"),
        *[c(name) for name in (extra or {})],
    )


def arrival_order(prefix: str = "") -> list[str]:
    return [f"{prefix}file_mtime", f"{prefix}file_path", f"{prefix}line_no"]


def web_running_features(events: DataFrame, chunk_lines: int = 8192) -> DataFrame:
    """For each request, its host-hour's thirteen inputs over the requests that arrived so far.

    ``events`` carries ``file_mtime`` next to the request columns; arrival order
    is (file_mtime, file_path, line_no), which is not event time.
    """
    keys = ["host", "hour"]
    order = arrival_order()
    ordkey = F.struct(*[F.col(c) for c in order])
    flagged = first_occurrence(events, keys, "url", ordkey, "_new_url")
    chunk = F.struct(F.col("file_mtime"), F.col("file_path"), F.floor(F.col("line_no") / chunk_lines))
    one = F.lit(1).cast("bigint")

    def cnt(cond: Column) -> Column:
        return F.when(cond, one).otherwise(F.lit(0).cast("bigint"))

    specs = [
        ("_n", "sum", one),
        ("_uniq", "sum", F.col("_new_url").cast("bigint")),
        ("_total", "sum", F.col("bytes").cast("bigint")),
        ("_err", "sum", cnt(F.col("status") >= 400)),
        ("_404", "sum", cnt(F.col("status") == 404)),
        ("_500", "sum", cnt(F.col("status") == 500)),
        ("_200", "sum", cnt(F.col("status") == 200)),
        ("_post", "sum", cnt(F.col("method") == "POST")),
        ("_max", "max", F.col("bytes").cast("bigint")),
        ("_large", "sum", cnt(F.col("bytes") > 50000)),
    ]
    run = running_aggregates(flagged, keys, order, chunk, specs)
    c = F.col
    return run.select(
        "file_path", "line_no", "host", "hour", c("_n").try_cast("int").alias("window_events"),
        *web_ratio_columns(c("_n"), c("_uniq"), c("_total"), c("_err"), c("_404"), c("_500"), c("_post"),
                     c("_max"), c("_large"), c("_200")),
    )


def with_ssh_window(events: DataFrame) -> DataFrame:
    """Drop events without a source or time and add the 10-minute ``window_start``."""
    return events.filter(F.col("source_ip").isNotNull() & F.col("timestamp").isNotNull()) \
                 .withColumn("window_start", epoch_floor(F.col("timestamp"), SSH_WINDOW_SECONDS))


def ssh_ratio_columns(conn: Column, failed: Column, authf: Column, invalid: Column, accepted: Column,
                cmds: Column, susp: Column, users: Column, pwds: Column, ports: Column,
                first: Column, last: Column) -> list[Column]:

    def d(c: Column) -> Column:
        return c.cast("double")

    minutes = (F.unix_micros(last) - F.unix_micros(first)).cast("double") / 60e6
    return [
        conn.cast("bigint").alias("connection_count"),
        failed.cast("bigint").alias("failed_login_count"),
        authf.cast("bigint").alias("auth_failure_count"),
        invalid.cast("bigint").alias("invalid_user_count"),
        accepted.cast("bigint").alias("accepted_login_count"),
        cmds.cast("bigint").alias("command_count"),
        susp.cast("bigint").alias("suspicious_command_count"),
        users.cast("bigint").alias("unique_users"),
        pwds.cast("bigint").alias("unique_passwords"),
        ports.cast("bigint").alias("source_port_count"),
        (d(failed) / F.greatest(d(failed) + d(accepted), F.lit(1.0))).alias("failure_rate"),
        (d(invalid) / F.greatest(d(failed) + d(invalid), F.lit(1.0))).alias("invalid_user_rate"),
        (d(cmds) / F.greatest(d(accepted), F.lit(1.0))).alias("commands_per_accepted"),
        (d(accepted) / (d(failed) + d(authf) + F.lit(1.0))).alias("success_after_fail"),
        ((d(conn) + d(failed) + d(cmds)) / F.greatest(minutes, F.lit(1.0))).alias("burst_score"),
    ]


CONNECTION_TYPES = ["connection", "connection_scan", "connection_closed"]
FAILED_TYPES = ["failed_login", "failed_login_invalid"]
INVALID_TYPES = ["invalid_user", "failed_login_invalid"]


def ssh_window_features(events: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Fifteen model inputs with first and last seen per (source_ip, 10-minute window).

    ``extra`` aggregates (name -> column) are computed in the same aggregation and kept.
    """
    e = F.col("event_type")
    agg = with_ssh_window(events).groupBy("source_ip", "window_start").agg(
        *_extra(extra),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if(e.isin(CONNECTION_TYPES)).alias("conn"),
        F.count_if(e.isin(FAILED_TYPES)).alias("failed"),
        F.count_if(e == "auth_failure").alias("authf"),
        F.count_if(e.isin(INVALID_TYPES)).alias("invalid"),
        F.count_if(e == "accepted_login").alias("accepted"),
        F.count_if(e == "command").alias("cmds"),
        F.coalesce(F.sum("is_suspicious_command"), F.lit(0)).alias("susp"),
        F.count_distinct("username").alias("users"),
        F.count_distinct("password").alias("pwds"),
        F.count_distinct("source_port").alias("ports"),
    )
    c = F.col
    return agg.select(
        "source_ip", "window_start", "first_seen", "last_seen",
        *ssh_ratio_columns(c("conn"), c("failed"), c("authf"), c("invalid"), c("accepted"), c("cmds"),
                     c("susp"), c("users"), c("pwds"), c("ports"), c("first_seen"), c("last_seen")),
        *[c(name) for name in (extra or {})],
    )


def with_pseudo_labels(windows: DataFrame) -> DataFrame:
    """Add ``pseudo_reason`` and ``pseudo_label`` to SSH window features."""
    c = F.col
    reason = L.pseudo_reason(c("failed_login_count"), c("invalid_user_count"), c("unique_users"),
                             c("connection_count"), c("command_count"), c("suspicious_command_count"),
                             c("accepted_login_count"))
    return windows.withColumn("pseudo_reason", reason) \
                  .withColumn("pseudo_label", L.pseudo_label(F.col("pseudo_reason")))


def ssh_running_features(events: DataFrame, chunk_lines: int = 8192) -> DataFrame:
    """For each SSH event, its source window's fifteen inputs over the events that arrived so far.

    ``events`` are typed SSH events carrying ``file_mtime``; arrival order is
    (file_mtime, file_path, line_no). First and last seen are the running
    minimum and maximum event time.
    """
    keys = ["source_ip", "window_start"]
    order = arrival_order()
    ordkey = F.struct(*[F.col(c) for c in order])
    staged = with_ssh_window(events)
    for value, flag in [("username", "_nu"), ("password", "_np"), ("source_port", "_nport")]:
        staged = first_occurrence(staged, keys, value, ordkey, flag)
    chunk = F.struct(F.col("file_mtime"), F.col("file_path"), F.floor(F.col("line_no") / chunk_lines))
    one = F.lit(1).cast("bigint")
    e = F.col("event_type")

    def cnt(cond: Column) -> Column:
        return F.when(cond, one).otherwise(F.lit(0).cast("bigint"))

    specs = [
        ("_n", "sum", one),
        ("_first", "min", F.col("timestamp")),
        ("_last", "max", F.col("timestamp")),
        ("_conn", "sum", cnt(e.isin(CONNECTION_TYPES))),
        ("_failed", "sum", cnt(e.isin(FAILED_TYPES))),
        ("_authf", "sum", cnt(e == "auth_failure")),
        ("_invalid", "sum", cnt(e.isin(INVALID_TYPES))),
        ("_acc", "sum", cnt(e == "accepted_login")),
        ("_cmds", "sum", cnt(e == "command")),
        ("_susp", "sum", F.coalesce(F.col("is_suspicious_command"), F.lit(0)).cast("bigint")),
        ("_users", "sum", F.col("_nu").cast("bigint")),
        ("_pwds", "sum", F.col("_np").cast("bigint")),
        ("_ports", "sum", F.col("_nport").cast("bigint")),
    ]
    run = running_aggregates(staged, keys, order, chunk, specs)
    c = F.col
    return run.select(
        "file_path", "line_no", "source_ip", "window_start", c("_n").try_cast("int").alias("window_events"),
        *ssh_ratio_columns(c("_conn"), c("_failed"), c("_authf"), c("_invalid"), c("_acc"), c("_cmds"),
                     c("_susp"), c("_users"), c("_pwds"), c("_ports"), c("_first"), c("_last")),
    )


def logins_after_failures(events: DataFrame, seconds: int = 600, suspected_from: int = 8) -> DataFrame:
    """Each accepted login with its source's failed logins in the ``seconds`` up to it, both ends included.

    A failure counts from its own second until ``seconds`` later, and a user
    name until then or until its next failure takes over. Both counts are
    thus running sums of steps up and down along a source's time: no login
    is paired with failures, and a busy source is split by hour.
    """
    at = F.unix_seconds("timestamp")
    following = F.lead("_at").over(Window.partitionBy("source_ip", "username").orderBy("_at"))
    tries = events.filter(F.col("event_type").isin("failed_login", "failed_login_invalid")) \
                  .groupBy("source_ip", "username", at.alias("_at")).agg(F.count(F.lit(1)).alias("_n")) \
                  .withColumn("_next", following)
    end = F.col("_at") + seconds + 1
    named = F.col("username").isNotNull().cast("bigint")

    def step(when: Column, failures: Column, users: Column) -> Column:
        return F.struct(when.alias("_at"), failures.cast("bigint").alias("_failures"), users.cast("bigint").alias("_users"))

    steps = tries.select("source_ip", F.inline(F.array(
        step(F.col("_at"), F.col("_n"), named),
        step(end, -F.col("_n"), F.lit(0)),
        step(F.least(end, F.col("_next")), F.lit(0), -named)))) \
        .groupBy("source_ip", "_at").agg(F.sum("_failures").alias("_failures"), F.sum("_users").alias("_users"))
    logins = events.filter(F.col("event_type") == "accepted_login").select(
        "source_ip", at.alias("_at"), F.struct("file_path", "line_no", "timestamp", "username", "sensor_ip").alias("_login"))
    timeline = steps.unionByName(logins, allowMissingColumns=True).withColumn("_is_login", F.col("_login").isNotNull())
    counted = running_aggregates(timeline, ["source_ip"], ["_at", "_is_login"], F.floor(F.col("_at") / 3600), [
        ("failures", "sum", F.coalesce("_failures", F.lit(0))), ("users_tried", "sum", F.coalesce("_users", F.lit(0)))])
    return counted.filter("_is_login").select(
        "_login.file_path", "_login.line_no", "_login.timestamp", "source_ip", "_login.username", "_login.sensor_ip",
        "failures", "users_tried", (F.col("failures") >= suspected_from).alias("suspected"))
