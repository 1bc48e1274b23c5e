"""DuckDB SQL that states the result of several jobs directly from the line tables.

Each constant is a complete query over views named after the tables
(``auth_log_lines``, ``firewall_lines``, ``score_lines``, ...). The tests run
them with DuckDB and compare with the Spark jobs; they share no code or
patterns with the Spark implementation beyond the documented line shapes.
"""

from tidewatch.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")
_IP = r"(?:\d{1,3}\.){3}\d{1,3}"

# Auth-log source windows whose pseudo-label is 1 (auth lines only).
SSH_ATTACK_WINDOWS_SQL = rf"""
WITH lines AS (SELECT DISTINCT file_path, line_no, trim(value, '{_WS}') AS t FROM auth_log_lines),
head AS (
  SELECT file_path, line_no,
         try_strptime('2026 ' || regexp_extract(t, '^([A-Z][a-z]{{2}})\s+(\d{{1,2}}) (\d{{2}}:\d{{2}}:\d{{2}}) ', 1)
                      || ' ' || lpad(regexp_extract(t, '^([A-Z][a-z]{{2}})\s+(\d{{1,2}}) ', 2), 2, '0')
                      || ' ' || regexp_extract(t, '^([A-Z][a-z]{{2}})\s+(\d{{1,2}}) (\d{{2}}:\d{{2}}:\d{{2}}) ', 3),
                      '%Y %b %d %H:%M:%S') AS ts,
         regexp_extract(t, '^[A-Z][a-z]{{2}}\s+\d{{1,2}} \d{{2}}:\d{{2}}:\d{{2}} \S+ [\w./-]+(?:\[\d+\])?: (.*)$', 1) AS msg
  FROM lines
  WHERE regexp_matches(t, '^[A-Z][a-z]{{2}}\s+\d{{1,2}} \d{{2}}:\d{{2}}:\d{{2}} \S+ [\w./-]+(?:\[\d+\])?: .*$')
),
ev AS (
  SELECT ts,
    CASE WHEN regexp_matches(msg, 'Failed password for (?:invalid user )?\S+ from {_IP} port \d+')
           THEN CASE WHEN regexp_extract(msg, 'Failed password for (?:(invalid user) )?\S+ from {_IP} port \d+', 1) <> ''
                     THEN 'failed_login_invalid' ELSE 'failed_login' END
         WHEN regexp_matches(msg, 'Invalid user \S+ from {_IP}') THEN 'invalid_user'
         WHEN regexp_matches(msg, 'Accepted \S+ for \S+ from {_IP} port \d+') THEN 'accepted_login'
         WHEN regexp_matches(msg, 'authentication failure; .*rhost={_IP}') THEN 'auth_failure'
         WHEN regexp_matches(msg, 'Did not receive identification string from {_IP}') THEN 'connection_scan'
         WHEN regexp_matches(msg, 'Connection closed by {_IP}') THEN 'connection_closed' END AS event_type,
    CASE WHEN regexp_matches(msg, 'Failed password for (?:invalid user )?\S+ from {_IP} port \d+')
           THEN regexp_extract(msg, 'Failed password for (?:invalid user )?\S+ from ({_IP}) port \d+', 1)
         WHEN regexp_matches(msg, 'Invalid user \S+ from {_IP}') THEN regexp_extract(msg, 'Invalid user \S+ from ({_IP})', 1)
         WHEN regexp_matches(msg, 'Accepted \S+ for \S+ from {_IP} port \d+')
           THEN regexp_extract(msg, 'Accepted \S+ for \S+ from ({_IP}) port \d+', 1)
         WHEN regexp_matches(msg, 'authentication failure; .*rhost={_IP}')
           THEN regexp_extract(msg, 'authentication failure; .*rhost=({_IP})', 1)
         WHEN regexp_matches(msg, 'Did not receive identification string from {_IP}')
           THEN regexp_extract(msg, 'Did not receive identification string from ({_IP})', 1)
         WHEN regexp_matches(msg, 'Connection closed by {_IP}') THEN regexp_extract(msg, 'Connection closed by ({_IP})', 1)
    END AS source_ip,
    CASE WHEN regexp_matches(msg, 'Failed password for (?:invalid user )?\S+ from {_IP} port \d+')
           THEN regexp_extract(msg, 'Failed password for (?:invalid user )?(\S+) from {_IP} port \d+', 1)
         WHEN regexp_matches(msg, 'Invalid user \S+ from {_IP}') THEN regexp_extract(msg, 'Invalid user (\S+) from {_IP}', 1)
         WHEN regexp_matches(msg, 'Accepted \S+ for \S+ from {_IP} port \d+')
           THEN regexp_extract(msg, 'Accepted \S+ for (\S+) from {_IP} port \d+', 1)
         WHEN regexp_matches(msg, 'authentication failure; .*rhost={_IP}')
           THEN nullif(regexp_extract(msg, '\buser=(\S+)', 1), '')
    END AS username
  FROM head WHERE ts IS NOT NULL
),
win AS (
  SELECT source_ip, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
         count(*) FILTER (WHERE event_type IN ('failed_login', 'failed_login_invalid')) AS failed_login_count,
         count(*) FILTER (WHERE event_type IN ('invalid_user', 'failed_login_invalid')) AS invalid_user_count,
         count(DISTINCT username) AS unique_users,
         count(*) FILTER (WHERE event_type IN ('connection', 'connection_scan', 'connection_closed')) AS connection_count
  FROM ev WHERE event_type IS NOT NULL GROUP BY ALL
)
SELECT source_ip, window_start, failed_login_count, invalid_user_count, unique_users, connection_count,
       concat_ws('+', CASE WHEN failed_login_count >= 8 THEN 'brute_force' END,
                      CASE WHEN invalid_user_count >= 4 OR unique_users >= 6 THEN 'user_enumeration' END,
                      CASE WHEN connection_count >= 12 THEN 'connection_burst' END) AS pseudo_reason
FROM win
WHERE failed_login_count >= 8 OR invalid_user_count >= 4 OR unique_users >= 6 OR connection_count >= 12
"""

_FIREWALL_FLOWS = rf"""
WITH lines AS (SELECT DISTINCT file_path, line_no, trim(value, '{_WS}') AS t FROM firewall_lines),
f AS (
  SELECT file_path, line_no, list_transform(string_split(t, ','), lambda x: trim(x, ' {chr(9)}')) AS v
  FROM lines WHERE t <> '' AND NOT starts_with(t, 'Source Port,')
),
flows AS (
  SELECT file_path, line_no, v[5] AS action, TRY_CAST(v[6] AS DOUBLE) AS bytes,
         TRY_CAST(v[2] AS DOUBLE) AS destination_port
  FROM f
  WHERE len(v) = 12
    AND list_bool_and(list_transform(list_concat(v[1:4], v[6:12]),
          lambda x: regexp_full_match(x, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')))
    AND list_bool_and(list_transform(list_concat(v[1:4], v[6:9], v[11:12]),
          lambda x: TRY_CAST(x AS DOUBLE) = floor(TRY_CAST(x AS DOUBLE))))
)
"""

# Top ten firewall actions (as written after trimming) by flow count.
FIREWALL_ACTIONS_SQL = _FIREWALL_FLOWS + """
SELECT action, count(*) AS events, CAST(row_number() OVER (ORDER BY count(*) DESC, action) AS INTEGER) AS rank
FROM flows GROUP BY action ORDER BY events DESC, action LIMIT 10
"""

# Flows of more than 100,000 bytes.
LARGE_TRANSFER_SQL = _FIREWALL_FLOWS + """
SELECT file_path, line_no, CAST(bytes AS BIGINT) AS bytes, 'sigma-firewall-large-transfer' AS rule_id,
       'low' AS rule_level, 'attack.exfiltration' AS tag
FROM flows WHERE bytes > 100000
"""

_SCORES = r"""
WITH lines AS (SELECT DISTINCT file_path, line_no, value FROM score_lines),
rec AS (
  SELECT file_path, line_no,
         json_extract_string(value, '$.model') AS model,
         CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.anomaly_score')),
                                     '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(json_extract_string(value, '$.anomaly_score')) AS DOUBLE) END AS anomaly_score,
         CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.risk_score')),
                                     '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(trim(json_extract_string(value, '$.risk_score')) AS DOUBLE) END AS risk_score,
         TRY_CAST(json_extract_string(value, '$.is_anomaly') AS BOOLEAN) AS is_anomaly,
         TRY_CAST(json_extract_string(value, '$.sigma_match') AS BOOLEAN) AS sigma_match,
         TRY_CAST(json_extract(value, '$.sigma_rule_level') AS VARCHAR[]) AS levels,
         TRY_CAST(json_extract(value, '$.sigma_rule_id') AS VARCHAR[]) AS ids,
         json_extract_string(value, '$.source_ip') AS source_ip,
         json_extract_string(value, '$.action') AS action,
         TRY_CAST(trim(json_extract_string(value, '$.scored_at')) AS TIMESTAMPTZ) AS ts
  FROM lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
"""

# Per detector: records, flagged count and rate, and score spread.
SCORE_SUMMARY_SQL = _SCORES + """
SELECT model, count(*) AS total, count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS flagged_rate,
       min(anomaly_score) AS min_score, max(anomaly_score) AS max_score, avg(anomaly_score) AS mean_score,
       stddev_samp(anomaly_score) AS std_score
FROM rec WHERE model IS NOT NULL AND anomaly_score IS NOT NULL GROUP BY model
"""

# Alert-rate judgement per detector.
ALERT_RATE_HEALTH_SQL = _SCORES + """
SELECT model, flagged_rate,
       CASE WHEN flagged_rate < 0.01 THEN 'too_strict' WHEN flagged_rate > 0.15 THEN 'too_loose' ELSE 'healthy' END
       AS health
FROM (SELECT model, count(*) FILTER (WHERE is_anomaly) / count(*) AS flagged_rate
      FROM rec WHERE model IS NOT NULL AND anomaly_score IS NOT NULL GROUP BY model)
"""

# Prediction counts per model in four risk bands, ten busiest models per band.
RISK_BANDS_SQL = _SCORES + """
SELECT band, model, events FROM (
  SELECT band, model, count(*) AS events,
         row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, model) AS r
  FROM (SELECT coalesce(model, 'unknown') AS model,
               CASE WHEN risk_score < 0.40 THEN '0.00-0.40' WHEN risk_score < 0.55 THEN '0.40-0.55'
                    WHEN risk_score < 0.70 THEN '0.55-0.70' WHEN risk_score < 1.00 THEN '0.70-1.00' END AS band
        FROM rec) WHERE band IS NOT NULL GROUP BY band, model)
WHERE r <= 10
"""

# Top eight rule levels among matched records, each record counted by its smallest level.
RULE_HITS_BY_SEVERITY_SQL = _SCORES + """
SELECT level, count(*) AS hits, CAST(row_number() OVER (ORDER BY count(*) DESC, level) AS INTEGER) AS rank
FROM (SELECT coalesce(list_min(levels), 'unknown') AS level FROM rec WHERE sigma_match)
GROUP BY level ORDER BY hits DESC, level LIMIT 8
"""

# Top ten destination ports (as text) and the top eight actions within each.
PORTS_BY_ACTION_SQL = _FIREWALL_FLOWS + """,
pairs AS (SELECT CAST(CAST(destination_port AS BIGINT) AS VARCHAR) AS destination_port, action, count(*) AS events
          FROM flows GROUP BY ALL),
parents AS (SELECT destination_port, row_number() OVER (ORDER BY sum(events) DESC, destination_port) AS port_rank
            FROM pairs GROUP BY destination_port ORDER BY sum(events) DESC, destination_port LIMIT 10)
SELECT destination_port, action, events, CAST(port_rank AS INTEGER) AS port_rank,
       CAST(action_rank AS INTEGER) AS action_rank
FROM (SELECT p.destination_port, p.action, p.events, t.port_rank,
             row_number() OVER (PARTITION BY p.destination_port ORDER BY p.events DESC, p.action) AS action_rank
      FROM pairs p JOIN parents t USING (destination_port))
WHERE action_rank <= 8
"""

# Normal and Anomaly counts for the ten busiest models.
PREDICTION_MIX_SQL = _SCORES + """,
top AS (SELECT coalesce(model, 'unknown') AS model, count(*) AS n,
               count(*) FILTER (WHERE is_anomaly = false) AS normal, count(*) FILTER (WHERE is_anomaly) AS anomaly
        FROM rec GROUP BY 1 ORDER BY n DESC, model LIMIT 10)
SELECT model, 'Normal' AS outcome, normal AS predictions FROM top
UNION ALL SELECT model, 'Anomaly', anomaly FROM top
"""

# Mean risk of the ten busiest models.
AVERAGE_RISK_SQL = _SCORES + """
SELECT coalesce(model, 'unknown') AS model, count(*) AS records, avg(risk_score) AS avg_risk
FROM rec GROUP BY 1 ORDER BY records DESC, model LIMIT 10
"""

# Mean risk of the ten busiest SSH sources, ranked by that risk.
TOP_SSH_SOURCE_RISK_SQL = _SCORES + """,
busiest AS (SELECT coalesce(source_ip, 'unknown') AS source_ip, count(*) AS events, avg(risk_score) AS avg_risk
            FROM rec WHERE model = 'ssh' GROUP BY 1 ORDER BY events DESC, source_ip LIMIT 10)
SELECT source_ip, events, avg_risk,
       CAST(row_number() OVER (ORDER BY avg_risk DESC NULLS LAST, source_ip) AS INTEGER) AS rank
FROM busiest
"""

# Top twelve rule ids among matched records, each record counted by its smallest id.
RULE_HITS_BY_RULE_SQL = _SCORES + """
SELECT rule_id, count(*) AS hits, CAST(row_number() OVER (ORDER BY count(*) DESC, rule_id) AS INTEGER) AS rank
FROM (SELECT coalesce(list_min(ids), 'unknown') AS rule_id FROM rec WHERE sigma_match)
GROUP BY rule_id ORDER BY hits DESC, rule_id LIMIT 12
"""

# Preset searches over the fourteen days before 2026-04-20 00:00 UTC.
HUNT_EVENTS_SQL = _SCORES + """,
rng AS (SELECT * FROM rec
        WHERE ts BETWEEN TIMESTAMPTZ '2026-04-06 00:00:00+00' AND TIMESTAMPTZ '2026-04-20 00:00:00+00')
SELECT 'anomalies' AS preset, file_path, line_no, ts, model FROM rng WHERE is_anomaly
UNION ALL SELECT 'high_risk', file_path, line_no, ts, model FROM rng WHERE risk_score >= 0.55
UNION ALL SELECT 'rule_hit', file_path, line_no, ts, model FROM rng WHERE sigma_match
UNION ALL SELECT 'high_severity', file_path, line_no, ts, model FROM rng WHERE list_contains(levels, 'high')
UNION ALL SELECT 'rule', file_path, line_no, ts, model FROM rng WHERE list_contains(ids, 'det-web-traversal')
UNION ALL SELECT 'ssh_rule_hits', file_path, line_no, ts, model FROM rng WHERE model = 'ssh' AND sigma_match
"""

_FIREWALL_EVALUATED = _SCORES + """,
ev AS (SELECT anomaly_score, action IS DISTINCT FROM 'allow' AS pos, coalesce(is_anomaly, false) AS pred
       FROM rec WHERE model = 'firewall' AND anomaly_score IS NOT NULL)
"""

# Actual against predicted class for the firewall scorer, all four cells.
CONFUSION_MATRIX_SQL = _FIREWALL_EVALUATED + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM ev WHERE pos = (a.actual = 'anomalous') AND pred = (p.predicted = 'anomalous')) AS records
FROM (VALUES ('normal'), ('anomalous')) a(actual), (VALUES ('normal'), ('anomalous')) p(predicted)
"""

# Area under the firewall ROC curve: P(score of an anomaly > score of a normal record), ties one half.
ROC_AUC_SQL = _FIREWALL_EVALUATED + """,
c AS (SELECT anomaly_score AS s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q
      FROM ev GROUP BY 1),
cum AS (SELECT q, p, coalesce(sum(p) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS above FROM c)
SELECT CASE WHEN (SELECT sum(p) FROM c) > 0 AND (SELECT sum(q) FROM c) > 0
            THEN sum(q * (above + p / 2.0)) / ((SELECT sum(p) FROM c) * (SELECT sum(q) FROM c)) END AS roc_auc
FROM cum
"""

# Trapezoid area under the firewall precision-recall curve from (0, 1) down to full recall.
PR_AUC_SQL = _FIREWALL_EVALUATED + """,
c AS (SELECT anomaly_score AS s, count(*) FILTER (WHERE pos) AS p, count(*) AS a FROM ev GROUP BY 1),
cum AS (SELECT s, p, a, sum(p) OVER (ORDER BY s DESC) AS cp, sum(a) OVER (ORDER BY s DESC) AS ca FROM c),
tot AS (SELECT sum(p) AS P FROM c)
SELECT CASE WHEN tot.P > 0 THEN sum((cum.p / tot.P) * (cum.cp / cum.ca +
            CASE WHEN cum.ca - cum.a > 0 THEN (cum.cp - cum.p) / (cum.ca - cum.a) ELSE 1.0 END) / 2) END AS pr_auc
FROM cum, tot
WHERE cum.s >= (SELECT max(s) FROM cum, tot WHERE cum.cp >= tot.P)
GROUP BY tot.P
"""

# Per detector: the interpolated (1 - contamination) quantile of its scores and how many lie above it.
CONTAMINATION_THRESHOLD_SQL = _SCORES + """,
t AS (
  SELECT 'firewall' AS model, 0.35 AS contamination, count(*) AS records, quantile_cont(anomaly_score, 0.65) AS threshold
  FROM rec WHERE model = 'firewall' AND anomaly_score IS NOT NULL
  UNION ALL
  SELECT 'web', 0.05, count(*), quantile_cont(anomaly_score, 0.95)
  FROM rec WHERE model = 'web' AND anomaly_score IS NOT NULL
  UNION ALL
  SELECT 'ssh', 0.12, count(*), quantile_cont(anomaly_score, 0.88)
  FROM rec WHERE model = 'ssh' AND anomaly_score IS NOT NULL
)
SELECT t.model, CAST(t.contamination AS DOUBLE) AS contamination, t.records, t.threshold,
       (SELECT count(*) FROM rec WHERE rec.model = t.model AND rec.anomaly_score > t.threshold) AS flagged
FROM t WHERE t.records > 0
"""

# 45 equal bins of firewall anomaly scores per actual class, each over its own range.
SCORE_HISTOGRAM_SQL = _FIREWALL_EVALUATED + """,
k AS (SELECT CASE WHEN pos THEN 'anomalous' ELSE 'normal' END AS class, anomaly_score AS v FROM ev),
r AS (SELECT class, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS b FROM k GROUP BY class),
b AS (SELECT class, a, (b - a) / 45 AS w, CAST(i AS INTEGER) AS bin FROM r, range(1, 46) t(i)),
h AS (SELECT k.class, CAST(least(greatest(floor((k.v - r.a) / ((r.b - r.a) / 45)) + 1, 1), 45) AS INTEGER) AS bin,
             count(*) AS records
      FROM k JOIN r USING (class) GROUP BY ALL)
SELECT b.class, b.bin, b.a + (b.bin - 1) * b.w AS bin_start, b.a + b.bin * b.w AS bin_end,
       coalesce(h.records, 0) AS records
FROM b LEFT JOIN h USING (class, bin)
"""

_WEB_EVENTS = rf"""
WITH lines AS (SELECT DISTINCT file_path, line_no, trim(value, '{_WS}') AS t FROM web_access_lines),
m AS (
  SELECT file_path, line_no,
         regexp_extract(t, '^(\S+) - - \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{{3}}) (\S+)',
                        ['host', 'time', 'method', 'url', 'status', 'bytes']) AS g
  FROM lines WHERE regexp_matches(t, '^\S+ - - \[[^\]]+\] "\S+ \S+ \S+" \d{{3}} \S+')
),
ev AS (
  SELECT file_path, line_no, g.host AS host, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AS time, g.method AS method,
         g.url AS url, CAST(g.status AS INTEGER) AS status,
         CASE WHEN g.bytes = '-' THEN 0 WHEN regexp_full_match(g.bytes, '\d+') THEN TRY_CAST(g.bytes AS BIGINT) END
           AS bytes
  FROM m
),
req AS (SELECT *, time_bucket(INTERVAL 1 HOUR, time) AS hour FROM ev WHERE time IS NOT NULL AND bytes IS NOT NULL)
"""

# Per host and UTC hour: the thirteen web model inputs plus status_200 and get_rate.
WEB_WINDOW_FEATURES_SQL = _WEB_EVENTS + """
SELECT host, hour, count(*) AS request_count, count(DISTINCT url) AS unique_urls, avg(bytes) AS avg_bytes,
       sum(bytes) AS total_bytes, count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate,
       count(*) FILTER (WHERE status = 404) AS status_404, count(*) FILTER (WHERE status = 500) AS status_500,
       count(*) FILTER (WHERE method = 'POST') / count(*) AS post_rate,
       count(DISTINCT url) / greatest(count(*), 1) AS url_diversity, sum(bytes) / greatest(count(*), 1) AS bytes_per_req,
       count(*) FILTER (WHERE status = 404) / greatest(count(*) FILTER (WHERE status = 200), 1) AS error_to_ok_ratio,
       max(bytes) AS max_bytes, count(*) FILTER (WHERE bytes > 50000) AS large_req_count,
       count(*) FILTER (WHERE status = 200) AS status_200, count(*) FILTER (WHERE method = 'GET') / count(*) AS get_rate
FROM req GROUP BY host, hour
"""
