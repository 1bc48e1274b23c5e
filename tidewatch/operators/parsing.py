"""Log lines to typed event tables.

Every parser is a projection plus a filter over a line table (``file_path``,
``line_no``, ``value``, ``file_mtime``), written in native expressions so the
same code runs on batch tables and on streams. Each regular expression is a
literal, so Spark compiles it once per task. Callers pass distinct lines
(see :func:`tidewatch.sources.tables.distinct_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import labels as L
from tidewatch.functions.text import IPV4, epoch_floor, extract, parent_folder, strip, utc_day, wall_clock_utc


def computed_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns; what is filtered or selected later reads these and never computes them again.

    Spark moves a filter on a plain projection below it, and then runs the
    projection's regular expressions once for each use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


# ---------------------------------------------------------------- web access log
# host, time, method, url, status, bytes; trailing referrer/agent allowed.
WEB_LINE = r'^(\S+) - - \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\S+)'
WEB_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"


def web_events(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Access-log lines to requests; lines that do not fit the shape are dropped.

    Bytes '-' is 0; a non-integer bytes token or an impossible date drops the
    line. ``hour`` is the request time floored to the UTC hour.
    """
    line = computed_once(lines, ["file_path", "line_no", *carry], text=strip(F.col("value"))).filter(F.col("text").rlike(WEB_LINE))
    # In a line of this shape with a possible time, single spaces part the fields.
    words = computed_once(line, ["file_path", "line_no", *carry], words=F.split("text", " ", 11))
    word = lambda i: F.get("words", F.lit(i))
    size = F.regexp_extract(word(9), r"^\S+", 0)
    parsed = computed_once(
        words, ["file_path", "line_no", *carry],
        host=word(0),
        time=F.when(word(4).endswith("]") & word(5).startswith('"'), F.try_to_timestamp(
            F.concat_ws(" ", F.substr(word(3), F.lit(2)), F.rtrim(word(4), F.lit("]"))), F.lit(WEB_TIME_FORMAT))),
        method=F.substr(word(5), F.lit(2)), url=word(6), status=word(8).try_cast("int"),
        bytes=F.when(size == "-", F.lit(0).cast("bigint")).when(size.rlike(r"^\d+$"), size.try_cast("bigint")))
    return parsed.filter(F.col("time").isNotNull() & F.col("bytes").isNotNull()).select(
        "file_path", "line_no", "host", "time", "method", "url", "status", "bytes",
        epoch_floor(F.col("time"), 3600).alias("hour"), *carry,
    )


# ----------------------------------------------------------------- SSH auth log
AUTH_HEADER = (r"^([A-Z][a-z]{2})\s+(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) "
               r"([\w./-]+)(?:\[(\d+)\])?: (.*)$")
# What stands before the process; found much faster than by the whole header.
AUTH_START = r"^([A-Z][a-z]{2})\s+(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) "
AUTH_FAILED = rf"Failed password for (?:(invalid user) )?(\S+) from ({IPV4}) port (\d+)"
AUTH_INVALID = rf"Invalid user (\S+) from ({IPV4})"
AUTH_ACCEPTED = rf"Accepted \S+ for (\S+) from ({IPV4}) port (\d+)"
AUTH_FAILURE = rf"authentication failure; .*rhost=({IPV4})"
AUTH_FAILURE_USER = r"\buser=(\S+)"
AUTH_SCAN = rf"Did not receive identification string from ({IPV4})"
AUTH_CLOSED = rf"Connection closed by ({IPV4})"

AUTH_EVENT_COLUMNS = ["file_path", "line_no", "timestamp", "source_ip", "source_port", "sensor_ip",
                      "event_type", "username", "raw_line", "log_type"]


def ssh_auth_events(lines: DataFrame, year: int = 2026, carry: tuple[str, ...] = ()) -> DataFrame:
    """Syslog auth lines to seven authentication event types; other lines drop.

    The first message test that matches wins. Times are wall clock read as UTC
    in the given year; an impossible date drops the line.
    """
    keep = ["file_path", "line_no", *carry, "raw_line"]
    text = F.col("text")
    line = computed_once(lines.withColumn("raw_line", F.col("value")), keep, text=strip(F.col("value"))).filter(text.rlike(AUTH_HEADER))
    head = computed_once(
        line, keep,
        timestamp=wall_clock_utc(F.concat_ws(" ", F.lit(str(year)), *[F.regexp_extract(text, AUTH_START, i) for i in (1, 2, 3)]),
                                 "yyyy MMM d HH:mm:ss"),
        sensor_ip=F.regexp_extract(text, AUTH_START, 4), msg=F.regexp_extract(text, AUTH_HEADER, 7),
    ).filter(F.col("timestamp").isNotNull())

    m, kind = F.col("msg"), F.col("kind")
    tests = {"failed": AUTH_FAILED, "invalid": AUTH_INVALID, "accepted": AUTH_ACCEPTED, "failure": AUTH_FAILURE,
             "scan": AUTH_SCAN, "closed": AUTH_CLOSED}
    first = F.coalesce(*[F.when(m.rlike(test), name) for name, test in tests.items()])
    told = computed_once(head, [*keep, "timestamp", "sensor_ip", "msg"], kind=first).filter(kind.isNotNull())

    def field(**groups: int) -> Column:
        """The group of the message's own test that holds a field; null for kinds without it."""
        return F.coalesce(*[F.when(kind == name, F.regexp_extract(m, tests[name], group)) for name, group in groups.items()])

    event_type = (
        F.when(kind == "failed", F.when(field(failed=1) != "", "failed_login_invalid").otherwise("failed_login"))
        .when(kind == "invalid", "invalid_user")
        .when(kind == "accepted", "accepted_login")
        .when(kind == "failure", "auth_failure")
        .when(kind == "scan", "connection_scan")
        .when(kind == "closed", "connection_closed")
    )
    fields = computed_once(
        told, [*keep, "timestamp", "sensor_ip"],
        source_ip=field(failed=3, invalid=2, accepted=2, failure=1, scan=1, closed=1),
        source_port=field(failed=4, accepted=3).try_cast("int"), event_type=event_type,
        username=F.when(kind == "failure", extract(m, AUTH_FAILURE_USER, 1)).otherwise(field(failed=2, invalid=1, accepted=1)))
    return fields.select("file_path", "line_no", "timestamp", "source_ip", "source_port", "sensor_ip", "event_type", "username",
                         "raw_line", F.lit("auth").alias("log_type"), *carry)


# --------------------------------------------------------------- honeypot log
HONEYPOT_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})([+-]\d{4}) \[([^\]]*)\] (.*)$"
HONEYPOT_SESSION = r"HoneyPotTransport,(\d+)"
HONEYPOT_SESSION_STRICT = r"HoneyPotTransport,(\d+),"
HONEYPOT_CONNECTION = rf"New connection: ({IPV4}):(\d+) .*\[session: (\d+)\]"
HONEYPOT_LOGIN = r"login attempt \[(.*)\] (succeeded|failed)"
HONEYPOT_COMMAND = r"CMD: (.*)$"
CONTEXT_IPV4 = rf"\b{IPV4}\b"


def honeypot_lines(lines: DataFrame) -> DataFrame:
    """Split honeypot lines into stamp, context and message; classify the message.

    Lines that do not fit the line shape or carry an impossible date are
    dropped here. ``kind`` is connection, login, command or null.
    """
    text = strip(F.col("value"))
    base = lines.select(
        "file_path", "line_no",
        text.rlike(HONEYPOT_LINE).alias("_ok"),
        wall_clock_utc(F.regexp_extract(text, HONEYPOT_LINE, 1), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.regexp_extract(text, HONEYPOT_LINE, 3).alias("context"),
        F.regexp_extract(text, HONEYPOT_LINE, 4).alias("msg"),
    ).filter(F.col("_ok") & F.col("timestamp").isNotNull()).drop("_ok")
    m = F.col("msg")
    is_conn = m.rlike(HONEYPOT_CONNECTION)
    is_login = m.rlike(HONEYPOT_LOGIN)
    is_cmd = m.rlike(HONEYPOT_COMMAND)
    ips = F.regexp_extract_all(F.col("context"), F.lit(CONTEXT_IPV4), 0)
    return base.select(
        "file_path", "line_no", "timestamp", "context", "msg",
        F.when(is_conn, "connection").when(is_login, "login").when(is_cmd, "command").alias("kind"),
        F.when(is_conn, F.regexp_extract(m, HONEYPOT_CONNECTION, 3))
        .otherwise(extract(F.col("context"), HONEYPOT_SESSION, 1)).cast("bigint").alias("session_id"),
        extract(F.col("context"), HONEYPOT_SESSION_STRICT, 1).cast("bigint").alias("strict_session_id"),
        F.when(is_conn, F.regexp_extract(m, HONEYPOT_CONNECTION, 1)).alias("conn_ip"),
        F.when(is_conn, F.regexp_extract(m, HONEYPOT_CONNECTION, 2).try_cast("int")).alias("conn_port"),
        F.try_element_at(ips, F.lit(-1)).alias("context_ip"),
    )


def bind_sessions(classified: DataFrame, session_col: str = "session_id",
                  chunk_lines: int = 4096) -> DataFrame:
    """Left backward as-of join of each line to the latest earlier connection of its session.

    A connection line of session N in a file binds N to its address and port
    for every later line of that file, until the next connection line of N.
    The lookup is a running maximum of (line_no, ip, port) over connection
    lines, ordered by line_no within (file_path, session); see
    :func:`tidewatch.operators.running.running_last_struct` for how a session
    holding a large share of all lines is split across tasks.
    """
    from tidewatch.operators.running import running_last_struct

    conn = F.when(F.col("kind") == "connection",
                  F.struct(F.col("line_no").alias("bound_line"), F.col("conn_ip").alias("bound_ip"),
                           F.col("conn_port").alias("bound_port")))
    keyed = classified.filter(F.col(session_col).isNotNull()).withColumn("_bind", conn)
    bound = running_last_struct(
        keyed, keys=["file_path", session_col], order="line_no", value="_bind", out="_binding",
        chunk=F.floor(F.col("line_no") / chunk_lines),
    )
    return bound.select(
        "*", F.col("_binding.bound_line").alias("bound_line"),
        F.col("_binding.bound_ip").alias("bound_ip"), F.col("_binding.bound_port").alias("bound_port"),
    ).drop("_bind", "_binding")


def session_attribution(lines: DataFrame) -> DataFrame:
    """Per session line (context 'HoneyPotTransport,N,'), its bound source and context address."""
    classified = honeypot_lines(lines)
    keyed = classified.withColumn(
        "_sid", F.when(F.col("kind") == "connection", F.col("session_id"))
        .otherwise(F.col("strict_session_id")))
    bound = bind_sessions(keyed, session_col="_sid")
    return bound.filter((F.col("kind").isNull() | (F.col("kind") != "connection"))
                        & F.col("strict_session_id").isNotNull()).select(
        "file_path", "line_no", F.col("_sid").alias("session_id"), "bound_ip", "bound_port", "context_ip",
    )


HONEYPOT_EVENT_COLUMNS = ["file_path", "line_no", "timestamp", "source_ip", "source_port", "sensor_ip",
                          "event_type", "username", "password", "command", "is_suspicious_command",
                          "log_type"]


def honeypot_events_with_binding(lines: DataFrame) -> DataFrame:
    """Honeypot events plus the connection line each one is bound to (``bound_line``)."""
    classified = honeypot_lines(lines).filter(F.col("kind").isNotNull())
    with_session = bind_sessions(classified.filter(F.col("session_id").isNotNull()))
    without_session = (classified.filter(F.col("session_id").isNull())
                       .select("*", F.lit(None).cast("bigint").alias("bound_line"),
                               F.lit(None).cast("string").alias("bound_ip"),
                               F.lit(None).cast("int").alias("bound_port")))
    ev = with_session.unionByName(without_session)
    is_conn = F.col("kind") == "connection"
    ev = ev.withColumn("_creds", F.regexp_extract(F.col("msg"), HONEYPOT_LOGIN, 1))
    creds = F.col("_creds")
    has_slash = creds.contains("/")
    ev = ev.select(
        "file_path", "line_no", "timestamp",
        F.when(is_conn, F.col("conn_ip")).otherwise(F.coalesce("bound_ip", "context_ip")).alias("source_ip"),
        F.when(is_conn, F.col("conn_port")).otherwise(F.col("bound_port")).alias("source_port"),
        parent_folder(F.col("file_path")).alias("sensor_ip"),
        F.when(is_conn, "connection")
        .when(F.col("kind") == "login",
              F.when(F.regexp_extract(F.col("msg"), HONEYPOT_LOGIN, 2) == "succeeded", "accepted_login")
              .otherwise("failed_login"))
        .otherwise("command").alias("event_type"),
        F.when(F.col("kind") == "login",
               F.when(has_slash, F.substring_index(creds, "/", 1)).otherwise(creds)).alias("username"),
        F.when((F.col("kind") == "login") & has_slash,
               F.expr("substr(_creds, instr(_creds, '/') + 1)")).alias("password"),
        F.when(F.col("kind") == "command", F.regexp_extract(F.col("msg"), HONEYPOT_COMMAND, 1)).alias("command"),
        F.when(is_conn, F.col("line_no")).otherwise(F.col("bound_line")).alias("bound_line"),
        "session_id",
    )
    ev = ev.filter(F.col("source_ip").isNotNull())
    return ev.withColumn("is_suspicious_command", L.suspicious_command(F.col("command"))) \
             .withColumn("log_type", F.lit("kippo"))


def honeypot_events(lines: DataFrame) -> DataFrame:
    """Honeypot lines to connection, login and command events with their source."""
    return honeypot_events_with_binding(lines).select(HONEYPOT_EVENT_COLUMNS)


SSH_EVENT_COLUMNS = HONEYPOT_EVENT_COLUMNS


def ssh_events(auth_lines: DataFrame, honeypot: DataFrame | None, year: int = 2026) -> DataFrame:
    """Auth and honeypot events in one table, told apart by ``log_type``."""
    auth = ssh_auth_events(auth_lines, year).select(
        "file_path", "line_no", "timestamp", "source_ip", "source_port", "sensor_ip", "event_type",
        "username", F.lit(None).cast("string").alias("password"), F.lit(None).cast("string").alias("command"),
        F.lit(0).alias("is_suspicious_command"), "log_type",
    )
    if honeypot is None:
        return auth
    return auth.unionByName(honeypot_events(honeypot).select(SSH_EVENT_COLUMNS))


# ------------------------------------------------------------- firewall export
FIREWALL_HEADER_PREFIX = "Source Port,"
FIREWALL_FIELDS = [
    ("source_port", "int"), ("destination_port", "int"), ("nat_source_port", "int"),
    ("nat_destination_port", "int"), ("action", "string"), ("bytes", "bigint"),
    ("bytes_sent", "bigint"), ("bytes_received", "bigint"), ("packets", "bigint"),
    ("elapsed_time_sec", "double"), ("pkts_sent", "bigint"), ("pkts_received", "bigint"),
]
FIREWALL_FLOW_COLUMNS = ["file_path", "line_no"] + [n for n, _ in FIREWALL_FIELDS]
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _number(field: Column, kind: str) -> Column:
    value = F.when(field.rlike(NUMBER), field.try_cast("double"))
    if kind == "double":
        return value
    whole = value.isNotNull() & (value == F.floor(value))
    return F.when(whole, value.try_cast(kind))


def firewall_flows_with_text(lines: DataFrame) -> DataFrame:
    """Firewall CSV lines to typed flows, keeping the stripped line as ``message``.

    Blank lines and headers (anywhere in a file) are skipped; a row needs
    exactly 12 comma-separated fields with numbers where numbers belong. Integer
    fields accept a whole number written as a float ('443.0').
    """
    text = strip(F.col("value"))
    kept = lines.select("file_path", "line_no", "file_mtime", text.alias("message")).filter(
        (F.col("message") != "") & ~F.col("message").startswith(FIREWALL_HEADER_PREFIX))
    # One array of trimmed fields, computed once; later projections index into it.
    split = kept.select("*", F.transform(F.split(F.col("message"), ","),
                                         lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")).alias("_f"))
    texts = split.select("file_path", "line_no", "file_mtime", "message", F.size("_f").alias("_n"),
                         *[F.get(F.col("_f"), i).alias(f"_s{i}") for i in range(len(FIREWALL_FIELDS))])
    cols = []
    for i, (name, kind) in enumerate(FIREWALL_FIELDS):
        f = F.col(f"_s{i}")
        cols.append((f if kind == "string" else _number(f, kind)).alias(name))
    typed = texts.select("file_path", "line_no", "file_mtime", "message", "_n", *cols)
    ok = F.col("_n") == 12
    for name, kind in FIREWALL_FIELDS:
        if kind != "string":
            ok = ok & F.col(name).isNotNull()
    return typed.filter(ok).drop("_n")


def firewall_flows(lines: DataFrame) -> DataFrame:
    return firewall_flows_with_text(lines).select(FIREWALL_FLOW_COLUMNS)


# ------------------------------------------------------- raw record normalisers
_HOSTNAME = r"[0-9A-Za-z][0-9A-Za-z-]{0,62}(?:\.[0-9A-Za-z][0-9A-Za-z-]{0,62})*\.?"
_IPV6 = r"[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?:%\S+)?"
_IP_ANY = rf"(?:{IPV4}|{_IPV6})"
RAW_WEB = (rf"\b((?:{_IP_ANY})|{_HOSTNAME}) - - \[(.*?)\] \"(\w+) (.*?) HTTP/([+-]?(?:\d+(?:\.\d+)?|\.\d+))\" "
           r"([+-]?\d+) (?:([+-]?\d+)|-)")
RAW_WEB_COLUMNS = ["file_path", "line_no", "ts", "client_ip", "http_method", "url_path", "http_version",
                   "http_status", "response_bytes", "status_label", "message", "event_category", "model_type"]


def normalize_raw_web(lines: DataFrame) -> DataFrame:
    """Every web line as a raw record; request fields are set only where the line parses.

    Unlike :func:`web_events` nothing is dropped: an unparsed line keeps its
    message and the label ``other``; '-' bytes stay null.
    """
    text = strip(F.col("value"))
    base = lines.select("file_path", "line_no", text.alias("message"))
    m = F.col("message")
    ok = m.rlike(RAW_WEB)

    def g(i: int) -> Column:
        return F.when(ok, F.regexp_extract(m, RAW_WEB, i))

    status = g(6).try_cast("int")
    out = base.select(
        "file_path", "line_no",
        F.try_to_timestamp(g(2), F.lit(WEB_TIME_FORMAT)).alias("ts"),
        g(1).alias("client_ip"), g(3).alias("http_method"), g(4).alias("url_path"), g(5).alias("http_version"),
        status.alias("http_status"),
        F.when(ok, F.nullif(F.regexp_extract(m, RAW_WEB, 7), F.lit(""))).try_cast("bigint").alias("response_bytes"),
        L.web_status_label(status).alias("status_label"),
        "message", F.lit("raw_log").alias("event_category"), F.lit("web").alias("model_type"),
    )
    return out.select(RAW_WEB_COLUMNS)


RAW_SSH_HEADER = r"^([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) sshd\[([+-]?\d+)\]: (.*)$"
RAW_SSH_FAILED = rf"Failed password for (?:invalid user )?(\S+) from ({_IP_ANY}) port ([+-]?\d+) ssh2"
RAW_SSH_INVALID = rf"Invalid user (\S+) from ({_IP_ANY})"
RAW_SSH_ACCEPTED = rf"Accepted \S+ for (\S+) from ({_IP_ANY}) port ([+-]?\d+) ssh2"
RAW_SSH_FAILURE = rf"authentication failure; .*rhost=({_IP_ANY})"
RAW_SSH_FAILURE_USER = r"^.*user=(\S+)"
RAW_SSH_SCAN = rf"Did not receive identification string from ({_IP_ANY})"
RAW_SSH_CLOSED = rf"Connection closed by ({_IP_ANY})"
RAW_SSH_COLUMNS = ["file_path", "line_no", "ts", "ssh_sensor", "ssh_pid", "event_type", "status_label",
                   "source_ip", "source_port", "username", "message", "event_category", "model_type"]


def raw_ssh_event_type(rest: Column) -> Column:
    """Event type of an sshd message; anything else, also a line without the sshd header, is ``other_ssh_event``."""
    return (
        F.when(rest.startswith("Failed password"),
               F.when(rest.contains("invalid user"), "failed_login_invalid").otherwise("failed_login"))
        .when(rest.startswith("Invalid user "), "invalid_user")
        .when(rest.startswith("Accepted "), "accepted_login")
        .when(rest.contains("authentication failure;"), "auth_failure")
        .when(rest.startswith("Did not receive identification string from "), "connection_scan")
        .when(rest.startswith("Connection closed by "), "connection_closed")
        .otherwise("other_ssh_event")
    )


def normalize_raw_ssh(lines: DataFrame, year: int = 2026) -> DataFrame:
    """Every auth line as a raw record; sshd fields are set only where the header parses."""
    text = strip(F.col("value"))
    base = lines.select("file_path", "line_no", text.alias("message"))
    m = F.col("message")
    ok = m.rlike(RAW_SSH_HEADER)

    def h(i: int) -> Column:
        return F.when(ok, F.regexp_extract(m, RAW_SSH_HEADER, i))

    staged = base.select(
        "file_path", "line_no", "message",
        wall_clock_utc(F.concat_ws(" ", F.lit(str(year)), h(1), h(2), h(3)), "yyyy MMM d HH:mm:ss").alias("ts"),
        h(4).alias("ssh_sensor"), h(5).try_cast("int").alias("ssh_pid"), h(6).alias("rest"),
    )
    rest = F.col("rest")
    et = raw_ssh_event_type(rest)
    staged = staged.withColumn("event_type", et)
    e = F.col("event_type")

    def pick(pattern: str, group: int) -> Column:
        return F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, group))

    source_ip = (
        F.when(e.isin("failed_login", "failed_login_invalid"), pick(RAW_SSH_FAILED, 2))
        .when(e == "invalid_user", pick(RAW_SSH_INVALID, 2))
        .when(e == "accepted_login", pick(RAW_SSH_ACCEPTED, 2))
        .when(e == "auth_failure", pick(RAW_SSH_FAILURE, 1))
        .when(e == "connection_scan", pick(RAW_SSH_SCAN, 1))
        .when(e == "connection_closed", pick(RAW_SSH_CLOSED, 1))
    )
    source_port = (
        F.when(e.isin("failed_login", "failed_login_invalid"), pick(RAW_SSH_FAILED, 3))
        .when(e == "accepted_login", pick(RAW_SSH_ACCEPTED, 3))
    ).try_cast("int")
    username = (
        F.when(e.isin("failed_login", "failed_login_invalid"), pick(RAW_SSH_FAILED, 1))
        .when(e == "invalid_user", pick(RAW_SSH_INVALID, 1))
        .when(e == "accepted_login", pick(RAW_SSH_ACCEPTED, 1))
        .when(e == "auth_failure", pick(RAW_SSH_FAILURE_USER, 1))
    )
    raw_label = (
        F.when(e == "failed_login_invalid", "invalid_user").when(e == "failed_login", "failed")
        .when(e == "invalid_user", "invalid_user").when(e == "accepted_login", "accepted")
        .when(e == "auth_failure", "auth_failure")
        .when(e.isin("connection_scan", "connection_closed"), "connection")
        .otherwise("other")
    )
    return staged.select(
        "file_path", "line_no", "ts", "ssh_sensor", "ssh_pid", "event_type",
        raw_label.alias("status_label"), source_ip.alias("source_ip"), source_port.alias("source_port"),
        username.alias("username"), "message",
        F.lit("raw_log").alias("event_category"), F.lit("ssh").alias("model_type"),
    ).select(RAW_SSH_COLUMNS)


# ---------------------------------------------------------------- parse audit
def parse_audit(source: str, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: distinct lines, lines a parser kept, and lines it skipped.

    Counts are of distinct line numbers, so re-delivered copies count once
    without a separate de-duplication. Both inputs are reduced per file
    before the join, so the join moves one row per file, never per line.
    """
    totals = lines.select("file_path", "line_no").groupBy("file_path") \
                  .agg(F.count_distinct("line_no").alias("lines"))
    kept = parsed.select("file_path", "line_no").groupBy("file_path") \
                 .agg(F.count_distinct("line_no").alias("parsed"))
    return totals.join(kept, "file_path", "left").select(
        F.lit(source).alias("source"), "file_path", "lines",
        F.coalesce("parsed", F.lit(0).cast("bigint")).alias("parsed"),
        (F.col("lines") - F.coalesce("parsed", F.lit(0).cast("bigint"))).alias("skipped"),
    )


def parse_audit_by_day(source: str, lines: DataFrame, parsed: DataFrame, chunk_lines: int = 65536) -> DataFrame:
    """Lines, parsed lines and skipped lines per UTC day.

    ``parsed`` holds the ``day`` of each line that the parser kept. A skipped
    line takes the day of the nearest parsed line before it in its file, else
    of the first one after it, else of the file's modification time. A file
    is worked on in chunks of ``chunk_lines`` lines, so its size is no limit.
    """
    from tidewatch.operators.running import running_last_struct

    nothing = F.lit(None).cast("date")
    marked = lines.select("file_path", "line_no", utc_day(F.col("file_mtime")).alias("_delivered"), nothing.alias("_day"),
                          F.lit(0).alias("_parsed")) \
        .unionByName(parsed.select("file_path", "line_no", nothing.alias("_delivered"), F.col("day").alias("_day"),
                                   F.lit(1).alias("_parsed"))) \
        .groupBy("file_path", "line_no").agg(F.max("_delivered").alias("_delivered"), F.max("_day").alias("_day"),
                                             F.max("_parsed").alias("_parsed"))
    dated = F.when(F.col("_day").isNotNull(), F.struct("line_no", "_day"))
    before = running_last_struct(marked.withColumn("_dated", dated), ["file_path"], "line_no", "_dated", "_before",
                                 F.floor(F.col("line_no") / chunk_lines))
    firsts = parsed.groupBy("file_path").agg(F.min_by("day", "line_no").alias("_first"))
    day = F.coalesce(F.col("_before._day"), F.col("_first"), F.col("_delivered"))
    return before.join(firsts, "file_path", "left").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_parsed").alias("parsed")) \
        .select(F.lit(source).alias("source"), "day", "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("skipped"))
