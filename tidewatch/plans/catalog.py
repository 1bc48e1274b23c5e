"""Typed views of the log tables under one root folder, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.sources import scores as S
from tidewatch.sources import tables as TB

AUTH_YEAR = 2026

# Parsed columns the window aggregations read.
WEB_WINDOW_COLUMNS = ["host", "hour", "url", "status", "method", "bytes"]
SSH_WINDOW_COLUMNS = ["source_ip", "timestamp", "event_type", "username", "password", "source_port",
                      "is_suspicious_command", "log_type"]


def distinct_parsed(parsed: DataFrame, columns: list[str] | None) -> DataFrame:
    """Keep the needed parsed columns, then drop re-delivered copies.

    A copy repeats its whole line, so it parses to the same row; removing
    copies after parsing and projecting shuffles only the columns a job
    uses instead of the raw text.
    """
    if columns:
        parsed = parsed.select("file_path", "line_no", *[c for c in columns if c not in ("file_path", "line_no")])
    return parsed.distinct()


class LogTables:
    """Distinct lines and parsed tables of one table folder; with ``even``, lines are dealt evenly to bounded tasks."""

    def __init__(self, spark: SparkSession, root: str, even: bool = False):
        self.spark = spark
        self.root = root
        self.even = even

    def lines(self, name: str) -> DataFrame:
        """Distinct lines (one row per file and line number)."""
        if self.even:
            return TB.distinct_lines(TB.even_lines(self.raw_lines(name)))
        return TB.read_distinct_lines(self.spark, self.root, name)

    def raw_lines(self, name: str) -> DataFrame:
        """Lines as delivered, copies included."""
        return TB.read_lines(self.spark, self.root, name)

    # ---- parsed events
    def web_events(self, with_mtime: bool = False, columns: list[str] | None = None) -> DataFrame:
        parsed = P.web_events(self.raw_lines(TB.WEB_LINES), ("file_mtime",) if with_mtime else ())
        return distinct_parsed(parsed, columns)

    def auth_events(self, with_mtime: bool = False, columns: list[str] | None = None) -> DataFrame:
        parsed = P.ssh_auth_events(self.raw_lines(TB.AUTH_LINES), AUTH_YEAR, ("file_mtime",) if with_mtime else ())
        return distinct_parsed(parsed, columns)

    def auth_ssh_events(self, columns: list[str] | None = None) -> DataFrame:
        """Auth events with the SSH event columns they lack (no password, command or flag)."""
        return distinct_parsed(P.ssh_events(self.raw_lines(TB.AUTH_LINES), None, AUTH_YEAR), columns)

    def honeypot_events(self) -> DataFrame:
        return P.honeypot_events(self.lines(TB.HONEYPOT_LINES))

    def ssh_events(self, columns: list[str] | None = None) -> DataFrame:
        auth = self.auth_ssh_events(columns)
        hp = self.honeypot_events()
        return auth.unionByName(hp.select(*auth.columns)) if columns else auth.unionByName(hp)

    def firewall_flows(self) -> DataFrame:
        return distinct_parsed(P.firewall_flows(self.raw_lines(TB.FIREWALL_LINES)), None)

    def firewall_inputs(self) -> DataFrame:
        """Flows with their action and nine model inputs."""
        flows = self.firewall_flows()
        return FE.firewall_inputs(flows, ["file_path", "line_no", "action"])

    def raw_web(self) -> DataFrame:
        return P.normalize_raw_web(self.lines(TB.WEB_LINES))

    def raw_ssh(self) -> DataFrame:
        return P.normalize_raw_ssh(self.lines(TB.AUTH_LINES), AUTH_YEAR)

    def score_records(self, with_fields: bool = False) -> DataFrame:
        lines = self.lines(TB.SCORE_LINES)
        return S.score_records_with_fields(lines) if with_fields else S.score_records(lines)

    def rule_files(self) -> DataFrame:
        return TB.read_rule_files(self.spark, self.root)

    def scenarios(self) -> DataFrame:
        return TB.read_scenarios(self.spark, self.root)

    # ---- windows
    def web_windows(self) -> DataFrame:
        return FE.web_window_features(self.web_events(columns=WEB_WINDOW_COLUMNS))

    def ssh_windows(self, auth_only: bool = False) -> DataFrame:
        events = self.auth_ssh_events(SSH_WINDOW_COLUMNS) if auth_only else self.ssh_events(SSH_WINDOW_COLUMNS)
        return FE.with_pseudo_labels(FE.ssh_window_features(events))
