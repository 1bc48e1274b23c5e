"""Stream equals batch: running features over micro-batches and across a restart."""

import datetime as dt
import time

from pyspark.sql import functions as F
from test_features import made_up_web_rows
from tidewatch.operators import features as FE
from tidewatch.operators import parsing as P
from tidewatch.sources.tables import LINE_SCHEMA, distinct_lines
from tidewatch.streaming import jobs as J


def _deliver(spark, rows, folder, name):
    spark.createDataFrame([(r["file_path"], r["line_no"], r["value"], r["file_mtime"]) for r in rows],
                          LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_web_running_stream_equals_batch_across_restart(spark, scratch):
    rows = made_up_web_rows(120)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append(r)
    files = sorted(by_file, key=lambda p: by_file[p][0]["file_mtime"])
    inbox = f"{scratch}/inbox"
    # first delivery: one file split in two parts plus a copy of a line; second delivery after a restart
    first = by_file[files[0]]
    _deliver(spark, first[:50], inbox, "d1")
    _deliver(spark, first[50:] + first[:3], inbox, "d2")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    stream = J.web_running_stream(J.line_stream(spark, inbox, max_files_per_trigger=1))
    J.drain(stream, sink, ckpt)
    for i, f in enumerate(files[1:]):
        _deliver(spark, by_file[f], inbox, f"d{3 + i}")
    stream = J.web_running_stream(J.line_stream(spark, inbox, max_files_per_trigger=1))
    J.drain(stream, sink, ckpt)
    got = {(r.file_path, r.line_no): r for r in spark.read.parquet(sink).collect()}

    batch_lines = spark.createDataFrame([(r["file_path"], r["line_no"], r["value"], r["file_mtime"])
                                         for r in rows], LINE_SCHEMA)
    ev = P.web_events(distinct_lines(batch_lines), ("file_mtime",))
    want = {(r.file_path, r.line_no): r for r in FE.web_running_features(ev).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ["window_events", "unique_urls", "total_bytes", "error_rate", "max_bytes", "error_to_ok_ratio"]:
            assert abs(getattr(got[k], c) - getattr(w, c)) < 1e-9, (k, c)


def test_log_lines_from_a_start_time(spark, scratch):
    rows = made_up_web_rows(10)
    inbox = f"{scratch}/inbox"
    _deliver(spark, rows, inbox, "d1")
    start = dt.datetime(2026, 4, 11, tzinfo=dt.timezone.utc)
    out = J.log_lines(J.line_stream(spark, inbox), from_start=False, start_time=start)
    J.drain(out, f"{scratch}/sink", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/sink")
    assert got.count() == 20 and got.filter(F.col("file_mtime") < F.lit(start)).count() == 0


def test_ssh_running_stream_equals_batch(spark, scratch):
    from test_features import made_up_auth_rows
    rows = made_up_auth_rows(240)
    inbox = f"{scratch}/inbox"
    _deliver(spark, rows[:100], inbox, "d1")
    _deliver(spark, rows[100:160] + rows[:4], inbox, "d2")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    J.drain(J.ssh_running_stream(J.line_stream(spark, inbox, max_files_per_trigger=1)), sink, ckpt)
    _deliver(spark, rows[160:], inbox, "d3")
    J.drain(J.ssh_running_stream(J.line_stream(spark, inbox, max_files_per_trigger=1)), sink, ckpt)
    got = {(r.file_path, r.line_no): r for r in spark.read.parquet(sink).collect()}
    batch = spark.createDataFrame([(r["file_path"], r["line_no"], r["value"], r["file_mtime"]) for r in rows],
                                  LINE_SCHEMA)
    ev = P.ssh_auth_events(distinct_lines(batch), 2026, ("file_mtime",)) \
          .selectExpr("*", "CAST(NULL AS STRING) AS password", "0 AS is_suspicious_command")
    want = {(r.file_path, r.line_no): r for r in FE.ssh_running_features(ev).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ["window_events", "failed_login_count", "unique_users", "source_port_count", "burst_score",
                  "invalid_user_rate", "success_after_fail"]:
            assert abs(getattr(got[k], c) - getattr(w, c)) < 1e-9, (k, c)


def test_watermark_bounds_state_and_drops_late_requests(spark, scratch):
    def line(i, t, host):
        # made-up access-log line
        return dict(file_path="web/s/www0/access.log", line_no=i, file_mtime=dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc),
                    value=f'{host} - - [{t.strftime("%d/%b/%Y:%H:%M:%S +0000")}] "GET /x{i} HTTP/1.1" 200 10')
    base = dt.datetime(2026, 4, 9, 10, tzinfo=dt.timezone.utc)
    inbox, sink, ckpt = f"{scratch}/inbox", f"{scratch}/sink", f"{scratch}/ckpt"
    _deliver(spark, [line(1, base, "a"), line(2, base + dt.timedelta(minutes=5), "a")], inbox, "d1")
    _deliver(spark, [line(3, base + dt.timedelta(hours=5), "b")], inbox, "d2")
    _deliver(spark, [line(4, base + dt.timedelta(minutes=10), "a"), line(5, base + dt.timedelta(hours=5, minutes=1), "b")],
             inbox, "d3")
    stream = J.web_running_stream(J.line_stream(spark, inbox, max_files_per_trigger=1), watermark="1 hour")
    J.drain(stream, sink, ckpt)
    got = {r.line_no: r.window_events for r in spark.read.parquet(sink).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 5: 2}  # line 4 arrived after its hour fell behind the watermark


def test_each_attack_behaviour_alerts_once_at_the_event_that_shows_it(spark, scratch):
    from test_features import made_up_auth_rows
    rows = made_up_auth_rows(900)
    cuts = [0, 7, 300, 301, 640, 900]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        _deliver(spark, rows[a:b] + rows[:2], f"{scratch}/inbox", f"d{i}")
        if i in (1, 4):    # two runs from one checkpoint
            J.drain(J.attack_alerts(J.line_stream(spark, f"{scratch}/inbox", max_files_per_trigger=1)), f"{scratch}/sink", f"{scratch}/ckpt")
    batch = spark.createDataFrame([(r["file_path"], r["line_no"], r["value"], r["file_mtime"]) for r in rows], LINE_SCHEMA)
    J.drain(J.attack_alerts(J.line_stream(spark, f"{scratch}/inbox")), f"{scratch}/one_batch", f"{scratch}/ckpt2")
    events = FE.with_ssh_window(P.ssh_events(distinct_lines(batch), None)).orderBy("line_no").collect()
    want, windows = {}, {}
    for e in events:
        own = windows.setdefault((e.source_ip, e.window_start), [])
        own.append(e)
        kinds = [x.event_type for x in own]
        holds = {
            "brute_force": sum(k in ("failed_login", "failed_login_invalid") for k in kinds) >= 8,
            "user_enumeration": sum(k in ("invalid_user", "failed_login_invalid") for k in kinds) >= 4
            or len({x.username for x in own} - {None}) >= 6,
            "connection_burst": sum(k.startswith("connection") for k in kinds) >= 12}
        for name in [n for n, held in holds.items() if held]:
            want.setdefault((e.source_ip, e.window_start, name), (e.line_no, e.timestamp, len(own)))
    for sink in ("sink", "one_batch"):
        got = spark.read.parquet(f"{scratch}/{sink}").collect()
        assert len(got) == len(want)
        assert {(r.source_ip, r.window_start, r.behaviour): (r.line_no, r.alert_time, r.window_events) for r in got} == want
    assert {name for _, _, name in want} == {"brute_force", "user_enumeration", "connection_burst"}


def test_remembered_lines_are_kept_on_disk(spark, scratch):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    _deliver(spark, made_up_web_rows(10), f"{scratch}/inbox", "d1")
    query = J.drain(J.log_lines(J.line_stream(spark, f"{scratch}/inbox")), f"{scratch}/sink", f"{scratch}/ckpt")
    states = [s for p in query.recentProgress for s in p.stateOperators]
    assert states and all(any(name.startswith("rocksdb") for name in s.customMetrics) for s in states)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
