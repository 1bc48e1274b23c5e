"""Jobs over the smallest given tables against the plain-Python versions."""

import datetime as dt
import math
import os
import duckdb
import numpy as np
import pytest
import yaml
from tidewatch.plans import events as EV


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _lines(root, name):
    rows = duckdb.sql(f"select file_path, line_no, value, file_mtime from '{root}/{name}.parquet'").fetchall()
    return [dict(file_path=a, line_no=b, value=c, file_mtime=d) for a, b, c, d in rows]


def _nv(x):
    return x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x


def _check(spark_rows, brute_rows, key, cols):
    s = {tuple(_nv(r[k]) for k in key): r for r in spark_rows}
    b = {tuple(_nv(r[k]) for k in key): r for r in brute_rows}
    assert set(s) == set(b)
    for k in b:
        for c in cols:
            x, y = _nv(s[k][c]), _nv(b[k][c])
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, c)
            else:
                assert x == y, (k, c, x, y)


def _honeypot_events(spark, root):
    return [dict(r.asDict(), timestamp=r.timestamp.astimezone(dt.timezone.utc)) for r in EV.honeypot_events(spark, root).collect()]


def test_auth_events_say_what_their_lines_say(spark, root):
    said = {"failed_login": "Failed password for ", "failed_login_invalid": "Failed password for invalid user ", "invalid_user": "Invalid user ",
            "accepted_login": "Accepted ", "auth_failure": "authentication failure;", "connection_scan": "Did not receive identification string",
            "connection_closed": "Connection closed by "}
    lines = {(r["file_path"], r["line_no"]): r["value"] for r in _lines(root, "auth_log_lines")}
    events = EV.ssh_auth_events(spark, root).collect()
    assert {r.event_type for r in events} == set(said)
    for r in events:
        line = lines[r.file_path, r.line_no]
        assert said[r.event_type] in line and r.source_ip in line and (r.username or "") in line
        assert f"{r.timestamp:%b} {r.timestamp.day:2d} {r.timestamp:%H:%M:%S} {r.sensor_ip} " in line


def test_every_ssh_window_has_one_label(spark, root):
    windows = {(r.source_ip, int(r.timestamp.timestamp()) // 600) for r in EV.ssh_events(spark, root).collect() if r.source_ip and r.timestamp}
    labels = EV.ssh_pseudo_labels(spark, root).collect()
    assert len(labels) == len(windows) and {(r.source_ip, int(r.window_start.timestamp()) // 600) for r in labels} == windows
    assert all(r.pseudo_label == (r.pseudo_reason != "low_activity") for r in labels) and {r.pseudo_label for r in labels} == {0, 1}
