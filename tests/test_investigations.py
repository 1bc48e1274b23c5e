"""Break-ins, attacker profiles, raw-log search and day-wise parse counts."""

import collections
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.plans import events as EV
from tidewatch.plans import reports as RP
from tidewatch.plans.catalog import LogTables

UTC = dt.timezone.utc
EVENTS = "file_path string, line_no long, timestamp timestamp, source_ip string, username string, sensor_ip string, event_type string"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_both_ends_of_the_ten_minutes_count(spark):
    def event(i, h, m, s, kind, user="root"):
        return ("auth.log", i, dt.datetime(2026, 4, 9, h, m, s, tzinfo=UTC), "10.0.0.1", user, "gw", kind)
    # made-up events
    rows = [event(1, 9, 55, 0, "failed_login"), event(2, 10, 5, 0, "failed_login_invalid", "Root"),
            event(3, 10, 5, 0, "accepted_login"), event(4, 10, 5, 1, "accepted_login"), event(5, 12, 0, 0, "accepted_login")]
    got = {r.line_no: (r.failures, r.users_tried, r.suspected) for r in
           FE.logins_after_failures(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {3: (2, 2, False), 4: (1, 1, False), 5: (0, 0, False)}


def test_failures_before_logins_equal_a_plain_count(spark):
    rnd = random.Random(5)
    start = dt.datetime(2026, 4, 9, 9, 30, tzinfo=UTC)
    # made-up events of two sources over two hours
    rows = [("auth.log", i, start + dt.timedelta(seconds=rnd.randrange(7200)), rnd.choice(["10.0.0.1", "10.0.0.2"]),
             rnd.choice(["a", "b", "c", "d", None]), "gw", rnd.choice(["failed_login"] * 4 + ["accepted_login", "auth_failure"]))
            for i in range(400)]
    got = {r.line_no: (r.failures, r.users_tried, r.suspected) for r in
           FE.logins_after_failures(spark.createDataFrame(rows, EVENTS)).collect()}
    want = {}
    for login in (r for r in rows if r[6] == "accepted_login"):
        near = [r[4] for r in rows if r[6] == "failed_login" and r[3] == login[3]
                and dt.timedelta(0) <= login[2] - r[2] <= dt.timedelta(minutes=10)]
        want[login[1]] = (len(near), len(set(near) - {None}), len(near) >= 8)
    assert got == want


def test_skipped_lines_take_the_day_of_their_neighbours(spark):
    delivered = dt.datetime(2026, 4, 20, 3, tzinfo=UTC)
    lines = spark.createDataFrame([(f, n, "", delivered) for f, n in
                                   [("a", 1), ("a", 2), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1)]],
                                  "file_path string, line_no long, value string, file_mtime timestamp")
    parsed = spark.createDataFrame([("a", 2, dt.date(2026, 4, 7)), ("a", 4, dt.date(2026, 4, 8))],
                                   "file_path string, line_no long, day date")
    for chunk in (2, 65536):
        got = {(r.day.day, r.lines, r.parsed, r.skipped) for r in P.parse_audit_by_day("x", lines, parsed, chunk).collect()}
        assert got == {(7, 3, 1, 2), (8, 2, 1, 1), (20, 1, 0, 1)}


def test_days_add_up_to_files(spark, root):
    def totals(df):
        return {r[0]: r[1:] for r in df.groupBy("source").agg(F.sum("lines"), F.sum("parsed"), F.sum("skipped")).collect()}
    assert totals(EV.parse_audit_by_day(spark, root)) == totals(EV.parse_audit(spark, root))


def test_raw_search_presets(spark, root):
    got = collections.Counter(r.preset for r in RP.hunt_raw_logs(spark, root).collect())
    want = collections.Counter()
    low, high = dt.datetime(2026, 4, 13, tzinfo=UTC).timestamp(), dt.datetime(2026, 4, 20, tzinfo=UTC).timestamp()
    for r in RP.raw_records(LogTables(spark, root)).select(
            F.unix_micros("ts").alias("us"), "model_type", "status_label", "action").collect():
        if r.us is None or not low <= r.us / 1e6 <= high:
            continue
        if r.model_type == "firewall":
            want["firewall_non_allow"] += r.action != "allow"
        else:
            name = {("web", "client_error"): "web_client_errors", ("web", "server_error"): "web_server_errors",
                    ("ssh", "invalid_user"): "ssh_invalid_users"}.get((r.model_type, r.status_label))
            want[name] += 1
    del want[None]
    assert got == want and len(got) == 4


def test_attacker_profiles_count_each_kind_of_evidence(spark, root):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in EV.ssh_pseudo_labels(spark, root).filter("pseudo_label = 1").collect():
        want[r.source_ip][0] += 1
    for r in EV.web_window_rule_hits(spark, root).collect():
        if r.true_label == 1 or r.probing_requests:
            want[r.host][1] += r.true_label == 1
            want[r.host][2] += r.probing_requests
    for r in EV.score_records(spark, root).collect():
        address = {"ssh": r.source_ip, "web": r.host}.get(r.model)
        if r.is_anomaly and address is not None:
            want[address][3] += 1
    got = {r.address: list(r)[1:5] for r in EV.attacker_profiles(spark, root).collect()}
    assert got == dict(want)
