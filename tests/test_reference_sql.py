"""Jobs compared with DuckDB SQL that states their result from the line tables."""

import datetime as dt
import math
import os

import duckdb
import pytest
from tidewatch.plans import evaluation, events, reference_sql, reports, rules

TABLES = ["auth_log_lines", "firewall_lines", "score_lines", "web_access_lines", "honeypot_lines"]

CASES = [
    (events.ssh_attack_windows, reference_sql.SSH_ATTACK_WINDOWS_SQL, ["source_ip", "window_start"]),
    (reports.firewall_actions, reference_sql.FIREWALL_ACTIONS_SQL, ["action"]),
    (rules.detect_large_transfer, reference_sql.LARGE_TRANSFER_SQL, ["file_path", "line_no"]),
    (evaluation.score_summary, reference_sql.SCORE_SUMMARY_SQL, ["model"]),
    (evaluation.alert_rate_health, reference_sql.ALERT_RATE_HEALTH_SQL, ["model"]),
    (reports.risk_bands, reference_sql.RISK_BANDS_SQL, ["band", "model"]),
    (reports.rule_hits_by_severity, reference_sql.RULE_HITS_BY_SEVERITY_SQL, ["level"]),
    (reports.ports_by_action, reference_sql.PORTS_BY_ACTION_SQL, ["destination_port", "action"]),
    (reports.prediction_mix, reference_sql.PREDICTION_MIX_SQL, ["model", "outcome"]),
    (reports.average_risk, reference_sql.AVERAGE_RISK_SQL, ["model"]),
    (reports.top_ssh_source_risk, reference_sql.TOP_SSH_SOURCE_RISK_SQL, ["source_ip"]),
    (reports.rule_hits_by_rule, reference_sql.RULE_HITS_BY_RULE_SQL, ["rule_id"]),
    (reports.hunt_events, reference_sql.HUNT_EVENTS_SQL, ["preset", "file_path", "line_no"]),
    (evaluation.confusion_matrix, reference_sql.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (evaluation.roc_auc, reference_sql.ROC_AUC_SQL, []),
    (evaluation.pr_auc, reference_sql.PR_AUC_SQL, []),
    (evaluation.contamination_threshold, reference_sql.CONTAMINATION_THRESHOLD_SQL, ["model"]),
    (evaluation.score_histogram, reference_sql.SCORE_HISTOGRAM_SQL, ["class", "bin"]),
    (events.web_window_features, reference_sql.WEB_WINDOW_FEATURES_SQL, ["host", "hour"]),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))
    return _norm(a) == _norm(b)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql, key):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = {tuple(_norm(r[cols.index(k)]) for k in key): dict(zip(cols, r)) for r in rel.fetchall()}
    got_df = job(spark, root)
    got = {tuple(_norm(r[k]) for k in key): r.asDict() for r in got_df.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in cols:
            assert _same(got[k][c], w[c]), (k, c, got[k][c], w[c])
