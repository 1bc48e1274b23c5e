"""Window and running features of made-up lines, with results worked out by hand."""

import datetime as dt
import random

from linehelp import line_rows, lines_df
from pyspark.sql import functions as F
from tidewatch.functions import labels as L
from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.sources.tables import distinct_lines

UTC = dt.timezone.utc


def made_up_web_rows(n=400, seed=7):
    """Made-up access-log lines: a hot host in one hour, repeated URLs, several files and mtimes."""
    rng = random.Random(seed)
    rows = []
    for f in range(3):
        mtime = dt.datetime(2026, 4, 10 + f, tzinfo=UTC)
        path = f"web/s/www{f}/access.log"
        for i in range(n):
            host = "hot.example" if rng.random() < 0.6 else f"10.0.0.{rng.randint(1, 5)}"
            minute = rng.randint(0, 119)
            url = f"/p{rng.randint(0, 30)}"
            status = rng.choice([200, 200, 304, 404, 500, 403])
            size = rng.choice(["-", str(rng.randint(0, 90000))])
            method = rng.choice(["GET", "GET", "POST", "HEAD"])
            stamp = (dt.datetime(2026, 4, 9, 10, tzinfo=UTC) + dt.timedelta(minutes=minute)).strftime(
                "%d/%b/%Y:%H:%M:%S +0000")
            rows.append(dict(file_path=path, line_no=i + 1, file_mtime=mtime,
                             value=f'{host} - - [{stamp}] "{method} {url} HTTP/1.1" {status} {size}'))
    return rows + rows[:5]


# Made-up requests of one host in one hour.
REQUESTS = ['"GET /x HTTP/1.0" 200 100', '"GET /x HTTP/1.0" 404 0', '"POST /y HTTP/1.0" 500 60000', '"GET /z HTTP/1.0" 200 40']


def request_events(spark):
    rows = [dict(file_path="web/s/www1/access.log", line_no=i + 1, file_mtime=dt.datetime(2026, 4, 20, tzinfo=UTC),
                 value=f"10.1.1.1 - - [08/Apr/2026:10:0{i}:00 +0000] {r}") for i, r in enumerate(REQUESTS)]
    return P.web_events(distinct_lines(lines_df(spark, rows)), ("file_mtime",))


def test_web_window_features_of_four_requests(spark):
    [row] = FE.web_window_features(request_events(spark)).collect()
    want = dict(request_count=4, unique_urls=3, total_bytes=60140, avg_bytes=15035, error_rate=0.5, status_404=1, status_500=1,
                post_rate=0.25, url_diversity=0.75, bytes_per_req=15035, error_to_ok_ratio=0.5, max_bytes=60000,
                large_req_count=1)
    assert {k: float(row[k]) for k in want} == want


def test_web_running_features_after_three_requests(spark):
    row = {r.line_no: r for r in FE.web_running_features(request_events(spark)).collect()}[3]
    want = dict(window_events=3, unique_urls=2, total_bytes=60100, error_rate=2 / 3, status_404=1, max_bytes=60000,
                large_req_count=1, error_to_ok_ratio=1, post_rate=1 / 3)
    assert all(abs(row[k] - v) < 1e-9 for k, v in want.items())


def test_web_running_features_do_not_depend_on_chunks(spark):
    ev = P.web_events(distinct_lines(lines_df(spark, made_up_web_rows())), ("file_mtime",))
    small, large = ({(r.file_path, r.line_no): r.asDict() for r in FE.web_running_features(ev, chunk_lines=n).collect()}
                    for n in (7, 10_000))
    assert small.keys() == large.keys()
    for k, row in large.items():
        for c, v in row.items():
            assert abs(small[k][c] - v) < 1e-9 if isinstance(v, float) else small[k][c] == v, (k, c)


def made_up_auth_rows(n=300, seed=3):
    """Made-up sshd lines from a brute-forcing source and a few quiet ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        src = "10.250.13.37" if rng.random() < 0.5 else f"10.1.0.{rng.randint(1, 4)}"
        t = dt.datetime(2026, 4, 9, 10, tzinfo=UTC) + dt.timedelta(seconds=rng.randint(0, 3600))
        user = rng.choice(["root", "ROOT", "admin", "pi", "x" * 300])
        kind = rng.randint(0, 4)
        msg = [f"Failed password for {user} from {src} port {rng.randint(1, 65000)} ssh2",
               f"Failed password for invalid user {user} from {src} port 22 ssh2",
               f"Accepted password for {user} from {src} port 22 ssh2",
               f"Invalid user {user} from {src}",
               f"Did not receive identification string from {src}"][kind]
        rows.append(dict(file_path="auth/s/gw/auth.log.anon", line_no=i + 1,
                         file_mtime=dt.datetime(2026, 4, 20, tzinfo=UTC),
                         value=f"{t.strftime('%b %e %H:%M:%S')} gw sshd[{i}]: {msg}"))
    return rows


# Made-up lines of one source: five events in one window, and one in the next.
SSH_LINES = ["10:00:00 gw sshd[1]: Failed password for root from 10.0.0.1 port 1000 ssh2",
             "10:02:00 gw sshd[1]: Failed password for invalid user bob from 10.0.0.1 port 1001 ssh2",
             "10:04:00 gw sshd[1]: Accepted password for root from 10.0.0.1 port 1000 ssh2",
             "10:05:00 gw sshd[1]: Invalid user eve from 10.0.0.1",
             "10:06:00 gw sshd[1]: Did not receive identification string from 10.0.0.1",
             "10:10:00 gw sshd[1]: Failed password for root from 10.0.0.1 port 1000 ssh2"]


def test_ssh_window_features_of_six_events(spark):
    lines = lines_df(spark, line_rows("auth/s/gw/auth.log.anon", [f"Apr  9 {line}" for line in SSH_LINES]))
    rows = FE.with_pseudo_labels(FE.ssh_window_features(P.ssh_events(distinct_lines(lines), None))).orderBy("window_start").collect()
    inputs = ["connection_count", "failed_login_count", "auth_failure_count", "invalid_user_count", "accepted_login_count", "command_count",
              "unique_users", "unique_passwords", "source_port_count", "failure_rate", "invalid_user_rate", "success_after_fail", "burst_score"]
    assert [[r[c] for c in inputs] for r in rows] == [
        [1, 2, 0, 2, 1, 0, 3, 0, 2, 2 / 3, 0.5, 1 / 3, 0.5],
        [0, 1, 0, 0, 0, 0, 1, 0, 1, 1.0, 0.0, 0.0, 1.0]]
    at = lambda minute: dt.datetime(2026, 4, 9, 10, minute)
    assert [(r.window_start.replace(tzinfo=None), r.first_seen.replace(tzinfo=None), r.last_seen.replace(tzinfo=None)) for r in rows] \
        == [(at(0), at(0), at(6)), (at(10), at(10), at(10))]
    assert {(r.pseudo_reason, r.pseudo_label) for r in rows} == {("low_activity", 0)}


def test_behaviours_begin_at_their_limits(spark):
    # failed, invalid, users, connections, commands, suspicious, accepted -> what the window shows
    cases = [((7, 3, 5, 11, 7, 0, 0), "low_activity"), ((8, 0, 1, 0, 0, 0, 0), "brute_force"), ((0, 4, 0, 0, 0, 0, 0), "user_enumeration"),
             ((0, 0, 6, 0, 0, 0, 0), "user_enumeration"), ((0, 0, 0, 12, 0, 0, 0), "connection_burst"), ((0, 0, 0, 0, 8, 0, 0), "post_login_activity"),
             ((0, 0, 0, 0, 0, 1, 0), "suspicious_command"), ((0, 0, 0, 0, 1, 0, 1), "honeypot_session"), ((0, 0, 0, 0, 0, 0, 1), "low_activity"),
             ((9, 9, 9, 99, 9, 9, 9), "brute_force+user_enumeration+connection_burst+post_login_activity+suspicious_command+honeypot_session")]
    frame = spark.createDataFrame([(*counts, want) for counts, want in cases], "a int, b int, c int, d int, e int, f int, g int, want string")
    for row in frame.withColumn("got", L.pseudo_reason(*map(F.col, "abcdefg"))).withColumn("label", L.pseudo_label(F.col("got"))).collect():
        assert row.got == row.want and row.label == (row.want != "low_activity")


def test_the_last_running_features_are_those_of_the_window(spark):
    ev = P.ssh_auth_events(distinct_lines(lines_df(spark, made_up_auth_rows())), 2026, ("file_mtime",)) \
          .selectExpr("*", "CAST(NULL AS STRING) AS password", "0 AS is_suspicious_command")
    last = {}
    for r in FE.ssh_running_features(ev, chunk_lines=5).orderBy("window_events").collect():
        last[r.source_ip, r.window_start] = r
    windows = FE.ssh_window_features(ev, {"events": F.count("*")}).collect()
    assert set(last) == {(w.source_ip, w.window_start) for w in windows}
    for w in windows:
        r = last[w.source_ip, w.window_start]
        assert r.window_events == w.events
        assert all(abs(r[c] - w[c]) < 1e-9 for c in FE.SSH_INPUTS)
