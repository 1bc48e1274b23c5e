"""Detection rule packs applied to tables and streams.

A rule pack is a folder of YAML rules: ``id``, ``title``, ``level``, ``tags``,
an optional ``logsource`` (product firewall / webserver or service sshd), and
a ``detection`` map of named selections plus a ``condition`` naming one of
them. The pack is small configuration, so it is parsed once on the driver;
each selection becomes one boolean ``Column`` and a whole pack is applied in
a single projection (no join, no shuffle), the same way on batch and stream.

Matching semantics of a selection: entries (``field`` or ``field|modifier``)
are ANDed; a list of values is ORed, except under ``not`` where it means "none
of". A null or absent field fails every entry. Equality is numeric when both
sides read as finite numbers (booleans as 1 and 0), otherwise
case-insensitive text; ``contains`` is a case-insensitive substring test;
``gt``/``gte``/``lt``/``lte`` are numeric only. An unknown modifier acts as
equality, and an empty selection holds for every row.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field as dc_field
from typing import Any

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.scores import FINITE_NUMBER

log = logging.getLogger(__name__)

KNOWN_MODIFIERS = {"equals", "contains", "not", "gt", "gte", "lt", "lte"}
SOURCE_BY_PRODUCT = {"firewall": "firewall", "webserver": "web"}
SOURCE_BY_SERVICE = {"sshd": "ssh"}

FieldAccessor = Callable[[str], "Column | None"]


@dataclass
class FieldRef:
    """A field's text, lower-cased text and numeric reading."""
    text: Column
    lower: Column
    number: Column

    @staticmethod
    def of(text: Column) -> "FieldRef":
        return FieldRef(text, F.lower(text), actual_number(text))


RefAccessor = Callable[[str], "FieldRef | None"]


@dataclass
class Rule:
    file_name: str
    order: int
    rule_id: str
    title: str
    level: str
    tags: list[str]
    source_model: str | None
    selections: dict[str, Any]
    condition: str
    problems: list[str] = dc_field(default_factory=list)

    @property
    def active_selection(self) -> dict | None:
        sel = self.selections.get(self.condition)
        return sel if isinstance(sel, dict) else None


def _source_model(logsource: Any) -> str | None:
    if not isinstance(logsource, dict):
        return None
    product = str(logsource.get("product", "")).lower()
    service = str(logsource.get("service", "")).lower()
    return SOURCE_BY_PRODUCT.get(product) or SOURCE_BY_SERVICE.get(service)


def parse_rule_files(files: Iterable[tuple[str, str]]) -> list[Rule]:
    """Parse (file name, YAML text) pairs; only ``*.yml`` files count, in file-name order."""
    rules = []
    chosen = sorted((n, b) for n, b in files if n.endswith(".yml"))
    for order, (name, body) in enumerate(chosen, start=1):
        raw = yaml.safe_load(body) or {}
        if not isinstance(raw, dict):
            raw = {}
        stem = name[: -len(".yml")]
        rule_id = str(raw.get("id", stem))
        tags = raw.get("tags") or []
        if isinstance(tags, str):
            tags = [tags]
        detection = raw.get("detection") or {}
        if not isinstance(detection, dict):
            detection = {}
        condition = str(detection.get("condition", "")).strip()
        selections = {k: v for k, v in detection.items() if k != "condition"}
        rule = Rule(name, order, rule_id, str(raw.get("title", rule_id)), str(raw.get("level", "informational")),
                    [str(t) for t in tags], _source_model(raw.get("logsource")), selections, condition)
        if condition not in selections:
            rule.problems.append(f"condition '{condition}' names no selection; the rule never matches")
        for sel_name, sel in selections.items():
            if isinstance(sel, dict) and not sel:
                rule.problems.append(f"selection '{sel_name}' is empty and matches every row")
            if isinstance(sel, dict):
                for key in sel:
                    mod = str(key).split("|", 1)[1] if "|" in str(key) else "equals"
                    if mod not in KNOWN_MODIFIERS:
                        rule.problems.append(f"modifier '{mod}' is unsupported and acts as equality")
        for problem in rule.problems:
            log.warning("rule %s (%s): %s", rule.rule_id, name, problem)
        rules.append(rule)
    return rules


def load_rule_table(rule_files: DataFrame) -> list[Rule]:
    """Parse a rule folder stored as a (file_name, body) table. The table is configuration-sized."""
    return parse_rule_files((r["file_name"], r["body"]) for r in rule_files.collect())


def load_shipped_rules() -> list[Rule]:
    from tidewatch.rulepacks import shipped_rule_files
    return parse_rule_files(shipped_rule_files())


# ------------------------------------------------------------ value semantics
def _expected_number(value: Any) -> float | None:
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return number if math.isfinite(number) else None


def _text(value: Any) -> str:
    return str(value).lower()


def actual_number(text: Column) -> Column:
    """A field's text as a finite number: 'true'/'false' as 1/0, numerals parsed, else null."""
    t = F.trim(text)
    low = F.lower(t)
    return (F.when(low == "true", F.lit(1.0)).when(low == "false", F.lit(0.0))
            .when(t.rlike(FINITE_NUMBER), t.try_cast("double")))


def _equals(actual: FieldRef, expected: Any) -> Column:
    num = _expected_number(expected)
    text_eq = actual.lower == F.lit(_text(expected))
    if num is None:
        return text_eq
    a = actual.number
    return F.when(a.isNotNull(), a == F.lit(num)).otherwise(text_eq)


def _compare(actual: FieldRef, expected: Any, op: str) -> Column:
    num = _expected_number(expected)
    if num is None:
        return F.lit(False)
    a = actual.number
    e = F.lit(num)
    result = {"gt": a > e, "gte": a >= e, "lt": a < e, "lte": a <= e}[op]
    return F.coalesce(result, F.lit(False))


def _entry(actual: FieldRef | None, modifier: str, expected: Any) -> Column:
    if actual is None:
        return F.lit(False)
    values = expected if isinstance(expected, list) else [expected]
    if modifier == "not":
        cond = F.lit(True)
        for v in values:
            cond = cond & ~_equals(actual, v)
    else:
        cond = F.lit(False)
        for v in values:
            if modifier == "contains":
                one = actual.lower.contains(F.lit(_text(v)))
            elif modifier in {"gt", "gte", "lt", "lte"}:
                one = _compare(actual, v, modifier)
            else:
                one = _equals(actual, v)
            cond = cond | one
    return actual.text.isNotNull() & F.coalesce(cond, F.lit(False))


def _split_key(key: Any) -> tuple[str, str]:
    key = str(key)
    return tuple(key.split("|", 1)) if "|" in key else (key, "equals")


def selection_predicate(selection: dict, field_of: "FieldAccessor | RefAccessor") -> Column:
    """One boolean Column: does a row satisfy every entry of the selection?"""
    cond = F.lit(True)
    for key, expected in selection.items():
        name, modifier = _split_key(key)
        ref = field_of(name)
        if isinstance(ref, Column):
            ref = FieldRef.of(ref)
        cond = cond & _entry(ref, modifier, expected)
    return cond


def referenced_fields(rules: list[Rule]) -> list[str]:
    """Every field name any selection of the rules tests, in first-seen order."""
    names: list[str] = []
    for rule in rules:
        for sel in rule.selections.values():
            if isinstance(sel, dict):
                for key in sel:
                    name = _split_key(key)[0]
                    if name not in names:
                        names.append(name)
    return names


def with_rule_fields(df: DataFrame, rules: list[Rule], field_of: FieldAccessor) -> tuple[DataFrame, RefAccessor]:
    """Read each field the rules test once, into staged columns, and return an accessor for them.

    Every rule then compares against these columns instead of re-reading and
    re-parsing the field per entry, which keeps a large pack one compact,
    code-generated projection.
    """
    names = [n for n in referenced_fields(rules) if field_of(n) is not None]
    staged = df.select("*", *[field_of(n).alias(f"_rf{i}") for i, n in enumerate(names)])
    staged = staged.select("*", *[c for i in range(len(names)) for c in (
        F.lower(F.col(f"_rf{i}")).alias(f"_rl{i}"), actual_number(F.col(f"_rf{i}")).alias(f"_rn{i}"))])
    index = {n: i for i, n in enumerate(names)}

    def ref(name: str) -> FieldRef | None:
        i = index.get(name)
        if i is None:
            return None
        return FieldRef(F.col(f"_rf{i}"), F.col(f"_rl{i}"), F.col(f"_rn{i}"))
    return staged, ref


def rule_predicate(rule: Rule, field_of: "FieldAccessor | RefAccessor", model: Column | None) -> Column:
    """Does the rule fire: routed to the row's model and its condition's selection holds."""
    sel = rule.active_selection
    if sel is None:
        return F.lit(False)
    cond = selection_predicate(sel, field_of)
    if rule.source_model is not None:
        routed = F.lit(False) if model is None else F.coalesce(model == F.lit(rule.source_model), F.lit(False))
        cond = routed & cond
    return cond


# ------------------------------------------------------------- field accessors
def map_fields(map_col: str = "fields") -> FieldAccessor:
    """Fields looked up by key in a map of JSON texts (score records)."""
    return lambda name: F.col(map_col).getItem(name)


def column_fields(df: DataFrame, aliases: dict[str, str] | None = None) -> FieldAccessor:
    """Fields taken from a typed table's columns, as text; absent columns are absent fields."""
    cols = set(df.columns)
    aliases = aliases or {}

    def get(name: str) -> Column | None:
        name = aliases.get(name, name)
        return F.col(name).cast("string") if name in cols else None
    return get


# --------------------------------------------------------------- pack outputs
def _hit_struct(rule: Rule) -> Column:
    return F.struct(F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.title).alias("rule_title"),
                    F.lit(rule.level).alias("rule_level"), F.lit(rule.order).alias("rule_order"),
                    F.array(*[F.lit(t) for t in rule.tags]).cast("array<string>").alias("tags"))


def hits_array(rules: list[Rule], field_of: "FieldAccessor | RefAccessor", model: Column | None) -> Column:
    """Array of hit structs in rule order (empty when nothing fires)."""
    if not rules:
        return F.array().cast("array<struct<rule_id:string,rule_title:string,rule_level:string,"
                              "rule_order:int,tags:array<string>>>")
    return F.array_compact(F.array(*[F.when(rule_predicate(r, field_of, model), _hit_struct(r))
                                     for r in rules]))


def rule_hits(df: DataFrame, rules: list[Rule], field_of: FieldAccessor, model: Column | None,
              keys: list[str]) -> DataFrame:
    """One row per (row, firing rule): keys plus rule id, title, level and order."""
    staged, refs = with_rule_fields(df, rules, field_of)
    exploded = staged.select(*keys, F.explode(hits_array(rules, refs, model)).alias("h"))
    return exploded.select(*keys, "h.rule_id", "h.rule_title", "h.rule_level", "h.rule_order")


def enrich_with_rules(df: DataFrame, rules: list[Rule], field_of: FieldAccessor, model: Column | None,
                      keep: list[str]) -> DataFrame:
    """``keep`` columns plus the seven sigma columns from the rule pack."""
    staged, refs = with_rule_fields(df, rules, field_of)
    hits = staged.select(*keep, hits_array(rules, refs, model).alias("_hits"))
    return hits.select(*keep, *enrichment_columns(F.col("_hits")))


def enrichment_columns(hits: Column) -> list[Column]:
    """The seven sigma columns from an array of hit structs."""
    has = F.size(hits) > 0

    def listed(c: Column) -> Column:
        return F.when(has, c)
    return [
        has.alias("sigma_match"),
        F.size(hits).cast("int").alias("sigma_rule_count"),
        F.lit("spark").alias("sigma_engine"),
        listed(F.transform(hits, lambda h: h["rule_id"])).alias("sigma_rule_id"),
        listed(F.transform(hits, lambda h: h["rule_title"])).alias("sigma_rule_title"),
        listed(F.transform(hits, lambda h: h["rule_level"])).alias("sigma_rule_level"),
        listed(F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda h: h["tags"])))))
        .alias("sigma_rule_tags"),
    ]


def selection_hits(df: DataFrame, rules: list[Rule], field_of: FieldAccessor, keys: list[str]) -> DataFrame:
    """One row per (rule file, selection, row) that holds; routing and condition are ignored."""
    df, field_of = with_rule_fields(df, rules, field_of)
    entries = []
    for rule in rules:
        for sel_name, sel in rule.selections.items():
            if isinstance(sel, dict):
                entries.append(F.when(selection_predicate(sel, field_of),
                                      F.struct(F.lit(rule.file_name).alias("file_name"),
                                               F.lit(str(sel_name)).alias("selection"))))
    if not entries:
        return df.select(F.lit(None).cast("string").alias("file_name"),
                         F.lit(None).cast("string").alias("selection"), *keys).limit(0)
    exploded = df.select(*keys, F.explode(F.array_compact(F.array(*entries))).alias("s"))
    return exploded.select("s.file_name", "s.selection", *keys)


def single_rule_matches(df: DataFrame, rule: Rule, field_of: FieldAccessor) -> DataFrame:
    """Rows of a typed table that one rule's condition selection matches (routing not applied)."""
    sel = rule.active_selection
    if sel is None:
        return df.limit(0)
    return df.filter(selection_predicate(sel, field_of))
