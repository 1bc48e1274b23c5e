"""Labels, flags and scores derived row by row from typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a honeypot command as a download, shell or transfer
# attempt. Spaces are significant; they are matched inside the lower-cased
# command padded with one space on each side.
SUSPICIOUS_COMMAND_TOKENS = [
    "wget", "curl", "chmod", "busybox", "nc ", "netcat", "python -",
    "perl ", "bash -", "/tmp", "tftp", "scp", "ssh ",
]

# SSH event type -> status label.
SSH_STATUS_LABELS = {
    "accepted_login": "accepted",
    "failed_login": "failed",
    "failed_login_invalid": "invalid_user",
    "invalid_user": "invalid_user",
    "auth_failure": "auth_failure",
    "connection": "connection",
    "connection_scan": "connection",
    "connection_closed": "connection",
    "command": "command",
}


def web_status_label(status: Column) -> Column:
    """success / redirect / client_error / server_error by status class, else other."""
    return (
        F.when(status.between(200, 299), "success")
        .when(status.between(300, 399), "redirect")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .otherwise("other")
    )


def ssh_status_label(event_type: Column) -> Column:
    """Six status labels from the SSH event type (exact match), else other."""
    mapping = F.create_map(*[F.lit(x) for kv in SSH_STATUS_LABELS.items() for x in kv])
    return F.coalesce(mapping[event_type], F.lit("other"))


def suspicious_command(command: Column) -> Column:
    """1 when the command holds a suspicious token (case-insensitive), else 0."""
    padded = F.concat(F.lit(" "), F.lower(command), F.lit(" "))
    hit = F.lit(False)
    for token in SUSPICIOUS_COMMAND_TOKENS:
        hit = hit | padded.contains(token)
    return F.when(command.isNull() | (command == ""), 0).when(hit, 1).otherwise(0)


def exfiltration_score(avg_bytes: Column, max_bytes: Column, large_req_count: Column,
                       total_bytes: Column, request_count: Column, post_rate: Column) -> Column:
    """Weighted five-condition exfiltration score of a web window, capped at 1."""
    parts = [
        F.when(avg_bytes > 50000, 0.35).otherwise(0.0),
        F.when(max_bytes > 80000, 0.25).otherwise(0.0),
        F.when(large_req_count > 3, 0.20).otherwise(0.0),
        F.when((total_bytes > 500000) & (request_count < 20), 0.20).otherwise(0.0),
        F.when(post_rate > 0.5, 0.15).otherwise(0.0),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.least(total, F.lit(1.0)).cast("double")


def risk_from_score(anomaly_score: Column) -> Column:
    """Logistic risk in (0, 1): 0.5 at score 0, rising with the score."""
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-anomaly_score.cast("double"))))


def hybrid_verdict(prediction: Column, exfil: Column, eligible: Column) -> Column:
    """-1 when the model flags the row, or the row is eligible and exfil >= 0.6."""
    return F.when(
        (prediction == -1) | (F.coalesce(eligible, F.lit(False)) & (exfil >= 0.6)), -1
    ).otherwise(1)


def firewall_truth_label(action: Column) -> Column:
    """1 unless the action is exactly 'allow' (null counts as anomalous)."""
    return F.when(action.eqNullSafe("allow"), 0).otherwise(1)


def web_truth_label(error_rate: Column) -> Column:
    """1 when more than half of a window's requests failed."""
    return F.when(error_rate > 0.5, 1).otherwise(0)


def ssh_behaviours(failed: Column, invalid: Column, unique_users: Column, connections: Column,
                   commands: Column, suspicious: Column, accepted: Column) -> dict[str, Column]:
    """Attack behaviours of an SSH window, each with the condition on the window's counts at which it holds."""
    return {
        "brute_force": failed >= 8,
        "user_enumeration": (invalid >= 4) | (unique_users >= 6),
        "connection_burst": connections >= 12,
        "post_login_activity": commands >= 8,
        "suspicious_command": suspicious >= 1,
        "honeypot_session": (accepted >= 1) & (commands >= 1),
    }


def pseudo_reason(failed: Column, invalid: Column, unique_users: Column, connections: Column,
                  commands: Column, suspicious: Column, accepted: Column) -> Column:
    """Attack behaviours of an SSH window joined with '+', or 'low_activity'."""
    holds = ssh_behaviours(failed, invalid, unique_users, connections, commands, suspicious, accepted)
    reasons = F.concat_ws("+", *[F.when(condition, name) for name, condition in holds.items()])
    return F.coalesce(F.nullif(reasons, F.lit("")), F.lit("low_activity"))


def pseudo_label(reason: Column) -> Column:
    return F.when(reason == "low_activity", 0).otherwise(1)
