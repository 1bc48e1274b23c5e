"""Rule-pack semantics on hand-built score records."""

import json

from tidewatch.operators import rules as R
from tidewatch.sources import scores as S
from tidewatch.sources.tables import LINE_SCHEMA

# Made-up rule files and scorer records for the tests.
RULES = {
    "a_num.yml": "id: num\nlevel: low\ndetection:\n  s:\n    bytes|gt: 100\n    port: 22\n  condition: s\n",
    "b_not.yml": "id: notrule\nlogsource:\n  product: firewall\ndetection:\n  s:\n    action|not:\n      - allow\n"
                 "      - ALLOW2\n  condition: s\ntags: one.tag\n",
    "c_contains.yml": "title: C\ndetection:\n  s:\n    url_path|contains:\n      - ADMIN\n  condition: s\nlevel: high\n"
                      "tags:\n  - b.tag\n  - a.tag\n",
    "d_empty.yml": "id: empty\nlogsource:\n  service: sshd\ndetection:\n  s: {}\n  condition: s\n",
    "e_compound.yml": "id: comp\ndetection:\n  x:\n    model: web\n  y:\n    model: web\n  condition: x and y\n",
    "f_unknown.yml": "id: unk\ndetection:\n  s:\n    url_path|startswith: /api\n  condition: s\n",
    "g_bool.yml": "id: boolrule\ndetection:\n  s:\n    is_anomaly: true\n    risk_score|lte: '0.6'\n  condition: s\n",
    "notes.txt": "not a rule",
}

RECORDS = [
    {"model": "firewall", "bytes": "150", "port": 22.0, "action": "deny"},
    {"model": "firewall", "bytes": 50, "port": "22", "action": "Allow"},
    {"model": "firewall", "bytes": 150, "port": 22, "action": None},
    {"model": "web", "url_path": "/Admin/x", "is_anomaly": True, "risk_score": 0.6},
    {"model": "web", "url_path": "/api/v1", "is_anomaly": "false", "risk_score": "0.1"},
    {"model": "ssh"},
    {"model": None, "bytes": 1000, "port": 22},
]


def _records(spark):
    import datetime as dt
    rows = [("scores/x.jsonl", i + 1, json.dumps(r), dt.datetime(2026, 4, 20)) for i, r in enumerate(RECORDS)]
    rows.append(("scores/x.jsonl", 99, '{"model": "web", "trunc', dt.datetime(2026, 4, 20)))
    return S.score_records_with_fields(spark.createDataFrame(rows, LINE_SCHEMA))


def test_rule_pack_hits(spark):
    from tidewatch.plans.rules import record_fields
    rules = R.parse_rule_files(RULES.items())
    assert [r.rule_id for r in rules] == ["num", "notrule", "c_contains", "empty", "comp", "unk", "boolrule"]
    assert rules[1].tags == ["one.tag"] and rules[2].level == "high" and rules[0].title == "num"
    recs = _records(spark)
    hits = sorted((r.line_no, r.rule_id) for r in
                  R.rule_hits(recs, rules, record_fields, recs["model"], ["file_path", "line_no"]).collect())
    assert hits == [(1, "notrule"), (1, "num"), (3, "num"), (4, "boolrule"), (4, "c_contains"),
                    (6, "empty"), (7, "num")]


def test_enrichment_lists(spark):
    from tidewatch.plans.rules import record_fields
    rules = R.parse_rule_files(RULES.items())
    recs = _records(spark)
    rows = {r.line_no: r for r in recs.select(
        "line_no", *R.enrichment_columns(R.hits_array(rules, record_fields, recs["model"]))).collect()}
    assert rows[4].sigma_rule_id == ["c_contains", "boolrule"] and rows[4].sigma_rule_tags == ["a.tag", "b.tag"]
    assert rows[5].sigma_match is False and rows[5].sigma_rule_id is None and rows[5].sigma_rule_count == 0
    assert rows[1].sigma_rule_level == ["low", "informational"]


def test_selection_filter_ignores_routing_and_condition(spark):
    from tidewatch.plans.rules import record_fields
    rules = R.parse_rule_files(RULES.items())
    recs = _records(spark)
    got = {(r.file_name, r.selection, r.line_no) for r in
           R.selection_hits(recs, rules, record_fields, ["line_no"]).collect()}
    assert ("e_compound.yml", "x", 4) in got and ("e_compound.yml", "y", 5) in got
    assert ("d_empty.yml", "s", 1) in got and ("b_not.yml", "s", 6) not in got
    assert ("f_unknown.yml", "s", 5) not in got
