"""Streaming jobs over folders of delivered line files.

Every job reads line tables as streams (``readStream`` over a folder of
Parquet files holding ``file_path, line_no, value, file_mtime``), drops
re-delivered copies, and writes to a checkpointed sink. A restart from the
checkpoint resumes where the last committed micro-batch ended, so nothing
is lost or written twice; ``availableNow`` runs drain what is there and stop.

The same column expressions as the batch jobs are used throughout, so a
stream and a batch replay of the same lines agree.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewatch.functions import labels as L
from tidewatch.functions.text import utc_day
from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.operators import rules as R
from tidewatch.operators.iforest import IsolationForestModel
from tidewatch.sources import scores as S
from tidewatch.sources.tables import LINE_SCHEMA, distinct_lines
from tidewatch.streaming import state as ST

KEYS = ["file_path", "line_no"]


# ----------------------------------------------------------------- sources
def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """A line table read as a stream of the Parquet files delivered into ``folder``.

    ``file_glob`` restricts the files taken (for a folder holding several
    tables); ``max_files_per_trigger`` caps the files per micro-batch; with
    ``recursive`` files in delivery sub-folders are taken too.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_stream(lines: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop re-delivered copies of a line.

    Without ``horizon`` every key is remembered (exact). With a horizon such
    as "2 days", keys are remembered for that long after their file's
    modification time, which bounds state for long-running jobs; copies that
    arrive later than that are not recognised.
    """
    if horizon:
        return lines.withWatermark("file_mtime", horizon).dropDuplicatesWithinWatermark(KEYS)
    return lines.dropDuplicates(KEYS)


# State lives on local disk with bounded memory: the lines remembered to drop copies outgrow an executor's heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start queries with ``n`` state partitions (default: twice the cluster's cores) and their state on disk.

    A stateful query keeps the partition count and the kind of store it
    started with in its checkpoint, so the session settings are restored
    afterwards.
    """
    settings = {"spark.sql.shuffle.partitions": str(n or 2 * spark.sparkContext.defaultParallelism), **STATE_STORE}
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
          partition_by: list[str] | None = None, available_now: bool = True, partitions: int | None = None):
    """Append a stream to a file sink with a checkpoint; with ``available_now``, run until drained."""
    writer = df.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint) \
               .outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(df.sparkSession, partitions):
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()


# ----------------------------------------------------------- log lines (X1)
def log_lines(lines: DataFrame, from_start: bool = True, start_time: dt.datetime | None = None,
              horizon: str | None = None) -> DataFrame:
    """Distinct delivered lines, all of them or only those of files modified at or after ``start_time`` (now, if not given)."""
    if not from_start:
        lines = lines.filter(F.col("file_mtime") >= F.lit(start_time or dt.datetime.now(dt.timezone.utc)))
    return distinct_stream(lines, horizon).select("file_path", "line_no", "value", "file_mtime")


# ---------------------------------------------------------- scoring (X2-X4)
def firewall_scores(lines: DataFrame, model: IsolationForestModel, horizon: str | None = None) -> DataFrame:
    """Each flow scored on its own; ``horizon`` as in :func:`distinct_stream`."""
    flows = P.firewall_flows(distinct_stream(lines, horizon))
    scored = model.transform(FE.firewall_inputs(flows, KEYS + ["action"]))
    return scored.select(
        *KEYS, F.lit("firewall").alias("model"), "action",
        F.col("source_port").cast("int").alias("source_port"),
        F.col("destination_port").cast("int").alias("destination_port"),
        F.col("bytes").cast("bigint").alias("bytes"), F.col("packets").cast("bigint").alias("packets"),
        "elapsed_time_sec", "anomaly_score", "prediction", "is_anomaly",
        L.risk_from_score(F.col("anomaly_score")).alias("risk_score"))


def web_running_stream(lines: DataFrame, watermark: str | None = None, horizon: str | None = None) -> DataFrame:
    """Each request with its host-hour's running features (keyed state)."""
    ev = P.web_events(distinct_stream(lines, horizon), ("file_mtime",))
    ev = ev.select(*KEYS, "host", "hour", "url", "status", "method", "bytes", "time",
                   F.unix_micros("hour").alias("hour_us"), F.unix_micros("file_mtime").alias("mtime_us"))
    timeout, update = GroupStateTimeout.NoTimeout, ST.web_window_update
    if watermark:
        ev = ev.withWatermark("time", watermark)
        timeout, update = GroupStateTimeout.EventTimeTimeout, ST.bounded_web_window_update
    out = ev.withColumn("share", ST.share_of(F.col("host"), ST.WEB_SHARES)).groupBy("share", "hour_us").applyInPandasWithState(
        update, ST.WEB_OUT, ST.WEB_STATE, "append", timeout)
    c = F.col
    return out.select(
        *KEYS, "host", F.timestamp_micros("hour_us").alias("hour"), "url", "status", "method", "bytes",
        c("c_n").try_cast("int").alias("window_events"),
        *FE.web_ratio_columns(c("c_n"), c("c_uniq"), c("c_total"), c("c_err"), c("c_s404"), c("c_s500"), c("c_post"),
                        c("c_maxb"), c("c_large"), c("c_s200")))


def web_scores(lines: DataFrame, model: IsolationForestModel, watermark: str | None = None,
               horizon: str | None = None) -> DataFrame:
    """Each request scored on its host-hour so far."""
    scored = model.transform(web_running_stream(lines, watermark, horizon))
    return scored.select(
        *KEYS, F.lit("web").alias("model"), "host", "hour", "url", "status", F.col("method").alias("http_method"),
        L.web_status_label(F.col("status")).alias("status_label"), F.col("bytes").alias("response_bytes"),
        "window_events", *FE.WEB_INPUTS, "anomaly_score", "prediction", "is_anomaly",
        L.risk_from_score(F.col("anomaly_score")).alias("risk_score"))


def ssh_window_counts(lines: DataFrame, watermark: str | None = None, horizon: str | None = None) -> DataFrame:
    """Each auth event with its source window's counts over the events so far (keyed state)."""
    ev = P.ssh_auth_events(distinct_stream(lines, horizon), 2026, ("file_mtime",))
    ev = FE.with_ssh_window(ev).select(
        *KEYS, "source_ip", "sensor_ip", "source_port", "username", "event_type", "timestamp",
        F.lit(None).cast("string").alias("password"), F.lit(0).alias("is_suspicious_command"),
        F.unix_micros("window_start").alias("window_us"), F.unix_micros("timestamp").alias("ts_us"),
        F.unix_micros("file_mtime").alias("mtime_us"))
    timeout, update = GroupStateTimeout.NoTimeout, ST.ssh_window_update
    if watermark:
        ev = ev.withWatermark("timestamp", watermark)
        timeout, update = GroupStateTimeout.EventTimeTimeout, ST.bounded_ssh_window_update
    return ev.withColumn("share", ST.share_of(F.col("source_ip"), ST.SSH_SHARES)).groupBy("share", "window_us").applyInPandasWithState(
        update, ST.SSH_OUT, ST.SSH_STATE, "append", timeout)


def ssh_running_stream(lines: DataFrame, watermark: str | None = None, horizon: str | None = None) -> DataFrame:
    """Each auth event with its source window's running features."""
    c = F.col
    return ssh_window_counts(lines, watermark, horizon).select(
        *KEYS, "source_ip", F.timestamp_micros("window_us").alias("window_start"), "sensor_ip", "source_port",
        "username", "event_type", c("c_n").try_cast("int").alias("window_events"),
        *FE.ssh_ratio_columns(c("c_conn"), c("c_failed"), c("c_authf"), c("c_invalid"), c("c_acc"), c("c_cmds"),
                        c("c_susp"), c("c_users"), c("c_pwds"), c("c_ports"),
                        F.timestamp_micros("c_first_us"), F.timestamp_micros("c_last_us")))


def ssh_scores(lines: DataFrame, model: IsolationForestModel, watermark: str | None = None,
               horizon: str | None = None) -> DataFrame:
    """Each auth event scored on its source window so far."""
    scored = model.transform(ssh_running_stream(lines, watermark, horizon))
    return scored.select(
        *KEYS, F.lit("ssh").alias("model"), F.col("sensor_ip").alias("ssh_sensor"), "source_ip", "source_port",
        "username", "event_type", L.ssh_status_label(F.col("event_type")).alias("status_label"), "window_start",
        "window_events", *FE.SSH_INPUTS, "anomaly_score", "prediction", "is_anomaly",
        L.risk_from_score(F.col("anomaly_score")).alias("risk_score"))


def attack_alerts(lines: DataFrame, watermark: str | None = None, horizon: str | None = None) -> DataFrame:
    """One alert for each attack behaviour of a source window, at the event that first shows it.

    An event raises a behaviour if the window's counts show it with the event
    and don't without it. Counts only grow, so this happens once, and what has
    been reported needs no state of its own: a restart or another split into
    micro-batches can neither lose nor repeat an alert.
    """
    c, event = F.col, F.col("event_type")
    last = {"c_failed": event.isin(FE.FAILED_TYPES).cast("long"), "c_invalid": event.isin(FE.INVALID_TYPES).cast("long"),
            "c_users": c("new_user"), "c_conn": event.isin(FE.CONNECTION_TYPES).cast("long"),
            "c_cmds": (event == "command").cast("long"), "c_susp": F.lit(0), "c_acc": (event == "accepted_login").cast("long")}
    now, before = L.ssh_behaviours(*map(c, last)), L.ssh_behaviours(*[c(name) - step for name, step in last.items()])
    raised = F.array_compact(F.array(*[F.when(now[name] & ~before[name], name) for name in now]))
    return ssh_window_counts(lines, watermark, horizon).select(
        "source_ip", F.timestamp_micros("window_us").alias("window_start"), F.explode(raised).alias("behaviour"),
        *KEYS, F.timestamp_micros("ts_us").alias("alert_time"), c("c_n").try_cast("int").alias("window_events"))


# -------------------------------------------------------- enrichment (X5)
ENRICHED_COLUMNS = ["model", "source_file", "source_line", "window_events", "anomaly_score", "risk_score",
                    "is_anomaly", "sigma_match", "sigma_rule_count", "sigma_engine", "sigma_rule_id",
                    "sigma_rule_title", "sigma_rule_level", "sigma_rule_tags"]


def _record_map(df: DataFrame, names: dict[str, str]) -> F.Column:
    """The score record as a map field name -> text, for rule matching."""
    parts = []
    for field, col in names.items():
        parts += [F.lit(field), F.col(col).cast("string")]
    return F.create_map(*parts)


def enrich(scored: DataFrame, fields: dict[str, str], rules: list[R.Rule]) -> DataFrame:
    """Score record plus the rule pack's seven sigma columns."""
    staged = scored.select(
        "model", F.col("file_path").alias("source_file"), F.col("line_no").alias("source_line"),
        (F.col("window_events") if "window_events" in scored.columns else F.lit(None)).cast("int")
        .alias("window_events"),
        "anomaly_score", "risk_score", "is_anomaly", _record_map(scored, fields).alias("_fields"))
    keep = ["model", "source_file", "source_line", "window_events", "anomaly_score", "risk_score", "is_anomaly"]
    return R.enrich_with_rules(staged, rules, R.map_fields("_fields"), F.col("model"), keep)


_COMMON = {"model": "model", "anomaly_score": "anomaly_score", "risk_score": "risk_score",
           "is_anomaly": "is_anomaly", "prediction": "prediction"}
FIREWALL_FIELDS = {**_COMMON, "action": "action", "source_port": "source_port",
                   "destination_port": "destination_port", "bytes": "bytes", "packets": "packets",
                   "elapsed_time_sec": "elapsed_time_sec"}
WEB_FIELDS = {**_COMMON, "host": "host", "client_ip": "host", "url": "url", "url_path": "url", "status": "status",
              "http_status": "status", "http_method": "http_method", "status_label": "status_label",
              "response_bytes": "response_bytes", "window_events": "window_events"}
SSH_FIELDS = {**_COMMON, "ssh_sensor": "ssh_sensor", "source_ip": "source_ip", "source_port": "source_port",
              "username": "username", "event_type": "event_type", "status_label": "status_label",
              "window_events": "window_events"}


def enriched_scores(firewall_lines: DataFrame, web_lines: DataFrame, auth_lines: DataFrame,
                    models: dict[str, IsolationForestModel], rules: list[R.Rule],
                    horizon: str | None = None) -> dict[str, DataFrame]:
    """The three scored streams, tagged with the rule pack, one stream per model.

    Each keyed-state stream runs as its own query (one stateful Python
    operator per query), appending to its own ``model=<name>`` folder.
    """
    return {
        "firewall": enrich(firewall_scores(firewall_lines, models["firewall"], horizon), FIREWALL_FIELDS, rules),
        "web": enrich(web_scores(web_lines, models["web"], horizon=horizon), WEB_FIELDS, rules),
        "ssh": enrich(ssh_scores(auth_lines, models["ssh"], horizon=horizon), SSH_FIELDS, rules),
    }


# ------------------------------------------------------------ ingest (X6)
def raw_ingest_streams(firewall_lines: DataFrame, web_lines: DataFrame, auth_lines: DataFrame,
                       score_lines: DataFrame, horizon: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(raw records, predictions) as streams, each with its UTC ``day``; unknown models are dropped."""
    fw = P.firewall_flows_with_text(distinct_stream(firewall_lines, horizon)).select(
        *P.FIREWALL_FLOW_COLUMNS, F.col("file_mtime").alias("ts"), "message",
        F.lit("raw_log").alias("event_category"), F.lit("firewall").alias("model_type"))
    raw = (fw.unionByName(P.normalize_raw_web(distinct_stream(web_lines, horizon)), allowMissingColumns=True)
           .unionByName(P.normalize_raw_ssh(distinct_stream(auth_lines, horizon)), allowMissingColumns=True)
           .withColumn("day", utc_day(F.col("ts"))))
    pred = S.score_records(distinct_stream(score_lines, horizon)).filter(F.col("model").isin("firewall", "web", "ssh")) \
            .withColumn("day", utc_day(F.col("ts")))
    return raw, pred


def ingest_manifest(raw: DataFrame, pred: DataFrame) -> DataFrame:
    """One row per written record: category, source, day and source line."""
    r = raw.select("event_category", "model_type", "day", F.col("file_path").alias("source_file"),
                   F.col("line_no").alias("source_line"))
    p = pred.select("event_category", F.col("model").alias("model_type"), "day",
                    F.col("file_path").alias("source_file"), F.col("line_no").alias("source_line"))
    return r.unionByName(p)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's sinks and checkpoints under the shared storage folder."""
    from tidewatch.session import storage_dir
    return storage_dir(spark, f"streams/{name}/{uuid.uuid4().hex}")


# ------------------------------------------------------------ batch replay
def enriched_replay(firewall_lines: DataFrame, web_lines: DataFrame, auth_lines: DataFrame,
                    models: dict[str, IsolationForestModel], rules: list[R.Rule]) -> DataFrame:
    """The records the enriched live stream emits, computed in batch over whole line tables.

    Web and SSH events are scored on their window's running features in
    arrival order, exactly as the live state does; use it to backfill history
    or to check a stream.
    """
    fw = firewall_scores(firewall_lines, models["firewall"])  # stateless: the same on a batch frame

    ev = P.web_events(distinct_lines(web_lines), ("file_mtime",))
    run = FE.web_running_features(ev).join(ev.select(*KEYS, "url", "status", "method", "bytes"), KEYS)
    web = models["web"].transform(run).select(
        *KEYS, F.lit("web").alias("model"), "host", "hour", "url", "status", F.col("method").alias("http_method"),
        L.web_status_label(F.col("status")).alias("status_label"), F.col("bytes").alias("response_bytes"),
        "window_events", "anomaly_score", "prediction", "is_anomaly",
        L.risk_from_score(F.col("anomaly_score")).alias("risk_score"))

    auth = P.ssh_auth_events(distinct_lines(auth_lines), 2026, ("file_mtime",)) \
            .withColumn("password", F.lit(None).cast("string")).withColumn("is_suspicious_command", F.lit(0))
    srun = FE.ssh_running_features(auth).join(
        auth.select(*KEYS, "sensor_ip", "source_port", "username", "event_type"), KEYS)
    ssh = models["ssh"].transform(srun).select(
        *KEYS, F.lit("ssh").alias("model"), F.col("sensor_ip").alias("ssh_sensor"), "source_ip", "source_port",
        "username", "event_type", L.ssh_status_label(F.col("event_type")).alias("status_label"), "window_start",
        "window_events", "anomaly_score", "prediction", "is_anomaly",
        L.risk_from_score(F.col("anomaly_score")).alias("risk_score"))

    return (enrich(fw, FIREWALL_FIELDS, rules)
            .unionByName(enrich(web, WEB_FIELDS, rules))
            .unionByName(enrich(ssh, SSH_FIELDS, rules)))
