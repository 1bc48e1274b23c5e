"""Jobs that apply detection rule packs: the table's rule folder and the shipped rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import rules as R
from tidewatch.plans.catalog import LogTables
from tidewatch.sources.scores import as_boolean, as_double, as_integral, field

KEYS = ["file_path", "line_no"]

# Score-record keys whose JSON text is converted to a number or boolean before rules see it.
COERCED_FIELDS = {
    "prediction": "int", "anomaly_score": "double", "risk_score": "double", "bytes": "bigint",
    "packets": "bigint", "elapsed_time_sec": "double", "response_bytes": "bigint", "source_port": "int",
    "destination_port": "int", "status": "int", "http_status": "int", "window_events": "int",
    "sigma_match": "boolean", "sigma_rule_count": "int",
}


def record_fields(name: str) -> F.Column:
    """A score record's field for rule matching: its JSON key, converted where the record type is numeric."""
    kind = COERCED_FIELDS.get(name)
    raw = field(name)
    if kind is None:
        return raw
    if kind == "double":
        return as_double(raw).cast("string")
    if kind == "boolean":
        return as_boolean(raw).cast("string")
    return as_integral(raw, kind).cast("string")


def _records_and_rules(spark: SparkSession, root: str):
    t = LogTables(spark, root)
    return t.score_records(with_fields=True), R.load_rule_table(t.rule_files())


def rule_selection_filter(spark: SparkSession, root: str) -> DataFrame:
    """(rule file, selection, record) for every selection of every rule that a record satisfies."""
    records, rules = _records_and_rules(spark, root)
    return R.selection_hits(records, rules, record_fields, KEYS)


def rule_pack_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per (score record, firing rule), each rule routed to its own source."""
    records, rules = _records_and_rules(spark, root)
    return R.rule_hits(records, rules, record_fields, F.col("model"), KEYS)


def rule_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every score record with the seven sigma columns derived from the rule pack."""
    records, rules = _records_and_rules(spark, root)
    return R.enrich_with_rules(records, rules, record_fields, F.col("model"), KEYS)


def _shipped(rule_id: str) -> R.Rule:
    return next(r for r in R.load_shipped_rules() if r.rule_id == rule_id)


def _detect(df: DataFrame, rule_id: str, keep: str, aliases: dict[str, str] | None = None) -> DataFrame:
    rule = _shipped(rule_id)
    hits = R.single_rule_matches(df, rule, R.column_fields(df, aliases))
    return hits.select(*KEYS, keep, F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.level).alias("rule_level"),
                       F.lit(rule.tags[0] if rule.tags else None).cast("string").alias("tag"))


def detect_firewall_denied(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: flows denied, dropped or reset."""
    return _detect(LogTables(spark, root).firewall_flows(), "sigma-firewall-denied-or-dropped", "action")


def detect_large_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: flows of more than 100,000 bytes."""
    return _detect(LogTables(spark, root).firewall_flows(), "sigma-firewall-large-transfer", "bytes")


def detect_sensitive_port(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: flows to administrative or infrastructure ports."""
    return _detect(LogTables(spark, root).firewall_flows(), "sigma-firewall-sensitive-destination-port",
                   "destination_port")


def detect_ssh_auth_failure(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: auth failures and failed logins of existing users."""
    return _detect(LogTables(spark, root).auth_events(), "sigma-ssh-authentication-failure", "event_type")


def detect_ssh_scan(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: connections that never sent an identification string."""
    return _detect(LogTables(spark, root).auth_events(), "sigma-ssh-identification-scan", "source_ip")


def detect_ssh_invalid_user(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: attempts for user names that do not exist."""
    return _detect(LogTables(spark, root).auth_events(), "sigma-ssh-invalid-user", "username")


def detect_admin_probe(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: requests for administrative interfaces."""
    return _detect(LogTables(spark, root).web_events(), "sigma-web-admin-interface-probe", "url", {"url_path": "url"})


def detect_path_traversal(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: directory traversal and system file reads."""
    return _detect(LogTables(spark, root).web_events(), "sigma-web-path-traversal-probe", "url", {"url_path": "url"})


def detect_sensitive_file(spark: SparkSession, root: str) -> DataFrame:
    """Shipped rule: requests for configuration and secret files."""
    return _detect(LogTables(spark, root).web_events(), "sigma-web-sensitive-file-probe", "url", {"url_path": "url"})
