"""Parsers against plain-Python versions, on made-up lines that include malformed ones."""

import datetime as dt
from linehelp import line_rows, lines_df
from tidewatch.operators import parsing as P
from tidewatch.sources.tables import distinct_lines

# All log lines below are made up for the tests.
WEB_LINES = [
    '10.0.0.1 - - [09/Apr/2026:07:29:19 -0400] "GET /a.html HTTP/1.0" 200 12452',
    '  10.0.0.1 - - [09/Apr/2026:07:30:00 -0400] "POST /login HTTP/1.1" 404 -\t',
    'host.example - - [9/Apr/2026:11:00:00 +0530] "get /x?q=%2e%2e/ HTTP/1.1" 500 70000 "-" "curl/8"',
    '10.0.0.2 - alice [09/Apr/2026:07:29:19 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.3 - - [31/Apr/2026:07:29:19 +0000] "GET / HTTP/1.1" 200 1',
    '10.0.0.4 - - [09/Apr/2026:07:29:19 +0000] "GET /" 200 1',
    '10.0.0.5 - - [09/Apr/2026:07:29:19 +0000] "GET / HTTP/1.1" 200 12k',
    '',
    '\x00\x01 binary junk �',
    '10.0.0.1 - - [09/Apr/2026:07:29:19 -0400] "GET /a.html HTTP/1.0" 200 12452',
]

AUTH_LINES = [
    "Apr  8 05:39:41 gw-1 sshd[41534]: Failed password for invalid user josé from 10.1.0.9 port 2020 ssh2",
    "Apr 13 12:55:41 gw-1 sshd[18914]: Failed password for root from 10.100.0.37 port 20773 ssh2",
    "Apr 13 12:56:00 gw-1 sshd[1]: Invalid user admin from 10.2.0.1 port 22",
    "Apr 13 12:57:00 gw-1 sshd: Accepted password for deploy from 10.3.0.1 port 5555 ssh2",
    "Apr 13 12:58:00 gw-1 sshd[2]: pam_unix(sshd:auth): authentication failure; logname= uid=0 ruser=x rhost=10.4.0.1",
    "Apr 13 12:58:30 gw-1 sshd[2]: pam_unix(sshd:auth): authentication failure; rhost=10.4.0.2  user=bob",
    "Apr 13 12:59:00 gw-1 sshd[3]: Did not receive identification string from 10.5.0.1 port 1",
    "Apr 13 13:00:00 gw-1 sshd[4]: Connection closed by 10.6.0.1 port 2 [preauth]",
    "Apr 31 13:00:00 gw-1 sshd[4]: Connection closed by 10.6.0.1 port 2 [preauth]",
    "Apr 13 13:00:00 gw-1 sshd[4]: Failed password for root from 2001:db8::1 port 2 ssh2",
    "Apr 13 13:01:00 gw-1 CRON[9]: pam_unix(cron:session): session opened for user root",
    "garbage",
]

HONEYPOT_LINES = [
    "2026-04-07 07:00:00+0000 [kippo.core.honeypot.HoneyPotSSHFactory] New connection: 10.9.0.1:4000 (10.0.0.1:22) [session: 1]",
    "2026-04-07 07:00:01+0000 [SSHService ssh-userauth on HoneyPotTransport,1,10.9.0.1] login attempt [root/toor] failed",
    "2026-04-07 07:00:02+0000 [SSHService ssh-userauth on HoneyPotTransport,1,10.9.0.1] login attempt [root/a/b] succeeded",
    "2026-04-07 07:00:03+0000 [SSHChannel session (0) on HoneyPotTransport,1,10.9.0.1] CMD: wget http://x/y",
    "2026-04-07 07:00:04+0000 [SSHChannel session (0) on HoneyPotTransport,2,10.9.9.9] CMD: ls",
    "2026-04-07 07:00:05+0000 [SSHService ssh-userauth on HoneyPotTransport,3,nohost] login attempt [nouser] failed",
    "2026-04-07 07:00:06+0000 [kippo] New connection: 10.8.0.1:5000 (10.0.0.1:22) [session: 1]",
    "2026-04-07 07:00:07+0000 [SSHChannel session (0) on HoneyPotTransport,1,10.9.0.1] CMD: echo hi",
    "2026-02-30 07:00:08+0000 [SSHChannel session (0) on HoneyPotTransport,1,10.9.0.1] CMD: chmod +x a",
    "2026-04-07 07:00:09-0500 [HoneyPotTransport,1,10.9.0.1] connection lost",
]

FIREWALL_LINES = [
    "Source Port,Destination Port,NAT Source Port,NAT Destination Port,Action,Bytes,Bytes Sent,Bytes Received,"
    "Packets,Elapsed Time (sec),pkts_sent,pkts_received",
    "53634,445,0,0,deny,74,74,0,1,0.0,1,0\r",
    "25518,53,5299,53, Allow ,131,66,65,1,5.0,1,0",
    "443.0,80,0,0,drop,1,1,0,1,0,1,0",
    "1,2,3,4,allow,n/a,1,1,1,1,1,1",
    "1,2,3,4,allow,5,1,1,1,1,1",
    "",
    "1.5,2,3,4,allow,5,1,1,1,1,1,1",
]


def _rows(path, lines):
    rows = line_rows(path, lines)
    return rows + [dict(rows[0])]  # a re-delivered copy


def test_auth_events(spark):
    rows = _rows("auth/s/gw-1/auth.log.anon", AUTH_LINES)
    got = P.ssh_auth_events(distinct_lines(lines_df(spark, rows))).collect()
    at = lambda day, *clock: dt.datetime(2026, 4, day, *clock, tzinfo=dt.timezone.utc)
    columns = ("event_type", "source_ip", "source_port", "username")
    assert {r.line_no: (*[r[c] for c in columns], r.timestamp.replace(tzinfo=dt.timezone.utc)) for r in got} == {
        1: ("failed_login_invalid", "10.1.0.9", 2020, "josé", at(8, 5, 39, 41)),
        2: ("failed_login", "10.100.0.37", 20773, "root", at(13, 12, 55, 41)),
        3: ("invalid_user", "10.2.0.1", None, "admin", at(13, 12, 56)),
        4: ("accepted_login", "10.3.0.1", 5555, "deploy", at(13, 12, 57)),
        5: ("auth_failure", "10.4.0.1", None, None, at(13, 12, 58)),
        6: ("auth_failure", "10.4.0.2", None, "bob", at(13, 12, 58, 30)),
        7: ("connection_scan", "10.5.0.1", None, None, at(13, 12, 59)),
        8: ("connection_closed", "10.6.0.1", None, None, at(13, 13, 0))}
    assert len(got) == 8 and {r.sensor_ip for r in got} == {"gw-1"}


def test_honeypot_events_and_binding(spark):
    rows = _rows("honeypot/s/hp-1/kippo.log.anon", HONEYPOT_LINES)
    df = distinct_lines(lines_df(spark, rows))
    got = {r.line_no: r.asDict() for r in P.honeypot_events(df).collect()}
    columns = ("source_ip", "source_port", "event_type", "username", "password", "command", "is_suspicious_command")
    assert {k: tuple(r[c] for c in columns) for k, r in got.items()} == {
        1: ("10.9.0.1", 4000, "connection", None, None, None, 0),
        2: ("10.9.0.1", 4000, "failed_login", "root", "toor", None, 0),
        3: ("10.9.0.1", 4000, "accepted_login", "root", "a/b", None, 0),
        4: ("10.9.0.1", 4000, "command", None, None, "wget http://x/y", 1),
        5: ("10.9.9.9", None, "command", None, None, "ls", 0),
        7: ("10.8.0.1", 5000, "connection", None, None, None, 0),
        8: ("10.8.0.1", 5000, "command", None, None, "echo hi", 0),
    }
    assert {r["sensor_ip"] for r in got.values()} == {"hp-1"}
    assert got[8]["source_ip"] == "10.8.0.1"  # rebound by the second connection of session 1
    assert got[3]["password"] == "a/b"
    att = {r.line_no: r for r in P.session_attribution(df).collect()}
    assert att[2].bound_ip == "10.9.0.1" and att[2].bound_port == 4000
    assert att[5].bound_ip is None and att[5].context_ip == "10.9.9.9"
    assert att[8].bound_ip == "10.8.0.1"
    assert {k: (r.session_id, r.bound_port) for k, r in att.items()} == {
        2: (1, 4000), 3: (1, 4000), 4: (1, 4000), 5: (2, None), 6: (3, None), 8: (1, 5000), 10: (1, 5000)}


def test_honeypot_session_summary(spark, scratch):
    from tidewatch.plans.events import honeypot_session_summary
    lines_df(spark, _rows("honeypot/s/hp-1/kippo.log.anon", HONEYPOT_LINES)).write.parquet(f"{scratch}/honeypot_lines.parquet")
    rows = {r.connection_line: r for r in honeypot_session_summary(spark, scratch).collect()}
    columns = ("source_ip", "source_port", "login_attempts", "succeeded", "distinct_passwords", "commands", "suspicious_commands")
    assert {k: tuple(r[c] for c in columns) for k, r in rows.items()} == {
        1: ("10.9.0.1", 4000, 2, True, 2, 1, 1), 7: ("10.8.0.1", 5000, 0, False, 0, 1, 0)}


def test_raw_normalisers_keep_every_line(spark):
    web = distinct_lines(lines_df(spark, _rows("web/s/www0/a.log", WEB_LINES)))
    raw = {r.line_no: r for r in P.normalize_raw_web(web).collect()}
    assert len(raw) == len(WEB_LINES)
    assert raw[2].response_bytes is None and raw[2].status_label == "client_error"
    assert raw[8].status_label == "other" and raw[8].ts is None
    assert raw[7].response_bytes == 12  # an integer prefix of '12k' is taken, as the pattern is unanchored
    auth = distinct_lines(lines_df(spark, _rows("auth/s/gw-1/auth.log.anon", AUTH_LINES)))
    rs = {r.line_no: r for r in P.normalize_raw_ssh(auth).collect()}
    assert len(rs) == len(AUTH_LINES)
    assert rs[4].event_type == "other_ssh_event" and rs[4].status_label == "other"  # no sshd[pid] header
    assert rs[5].username == "x" and rs[5].event_type == "auth_failure"  # ruser= counts here
    assert rs[9].ts is None and rs[9].event_type == "connection_closed"
    assert rs[10].source_ip == "2001:db8::1" and rs[10].status_label == "failed"
    assert rs[11].status_label == "other" and rs[11].event_type == "other_ssh_event"


def _uses(df, pattern):
    """How often the optimised plan of a table runs a regular expression."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(pattern)


def test_access_lines_are_matched_once(spark):
    lines = spark.createDataFrame([("f", 1, "x", None)], "file_path string, line_no long, value string, file_mtime timestamp")
    assert _uses(P.web_events(lines), P.WEB_LINE) == 1


def test_each_auth_message_test_runs_once_and_reads_its_fields_once(spark):
    lines = spark.createDataFrame([("f", 1, "x", None)], "file_path string, line_no long, value string, file_mtime timestamp")
    events = P.ssh_auth_events(lines)
    assert _uses(events, P.AUTH_HEADER) == 2
    assert _uses(events, P.AUTH_CLOSED) == 2


def test_access_lines_with_odd_spaces(spark):
    # made-up access-log lines
    values = ['h - - [05/Apr/2026:20:02:00 -0400] "GET /a HTTP/1.1" 200 12\tx y', 'h - - [05/Apr/2026:20:02:00  -0400] "GET /a HTTP/1.1" 200 12',
              'h - - [05/Apr/2026:20:02:00 -0400 x] "GET /a HTTP/1.1" 200 5', 'h - - [05/Apr/2026:20:02:00 -0400] "GET /a b HTTP/1.1" 200 5',
              ' h - - [05/Apr/2026:20:02:00 -0400] ""GET "/a" HTTP/1.1" 404 -\r']
    lines = spark.createDataFrame([("f", i, v, None) for i, v in enumerate(values)], "file_path string, line_no long, value string, file_mtime timestamp")
    got = {r.line_no: (r.host, r.method, r.url, r.status, r.bytes) for r in P.web_events(lines).collect()}
    assert got == {0: ("h", "GET", "/a", 200, 12), 4: ("h", '"GET', '"/a"', 404, 0)}
