"""The fourteen monitoring panels for every quarter hour of the logs.

Each record says in which panels it counts and under which terms, so one
aggregation counts all panels of all slots, and the top terms are chosen per
slot from these counts. No panel reads the logs by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidewatch.functions.text import epoch_floor, utc_day
from tidewatch.operators.reports import term_of
from tidewatch.plans.catalog import LogTables
from tidewatch.plans.reports import raw_records, risk_band
from tidewatch.session import reuse, run_folder
from tidewatch.sources import sinks

SLOT_SECONDS = 900
# Terms kept per slot, and splits kept per term; panels that are not named keep all.
MOST_TERMS = {"prediction_mix": 10, "average_risk": 10, "firewall_actions": 10, "web_status_outcomes": 10, "ssh_login_status": 10,
              "top_ssh_source_risk": 10, "ports_by_action": 10, "error_urls_by_status": 10, "usernames_by_status": 12,
              "rule_hits_by_rule": 12, "rule_hits_by_severity": 8}
MOST_SPLITS = {"ports_by_action": 8, "error_urls_by_status": 5, "usernames_by_status": 8, "risk_bands": 10}
ENTRY = "struct<panel:string,term:string,split:string,events:int,weight:int,risk:double>"


def entry(panel: str, term: Column, split: Column | None = None, counted: Column | None = None, weight: int = 1,
          risk: Column | None = None) -> Column:
    """What one record adds to a panel: ``counted`` events, and ``weight`` when terms are ranked."""
    return F.struct(F.lit(panel), term, F.lit("") if split is None else split, F.lit(1) if counted is None else counted.cast("int"),
                    F.lit(weight), F.lit(None).cast("double") if risk is None else risk).cast(ENTRY)


def entries(*groups: tuple[Column | None, list[Column]]) -> Column:
    """The entries of all groups whose condition holds (None: always), as one array."""
    nothing = F.array().cast(f"array<{ENTRY}>")
    return F.concat(*[F.array(*own) if condition is None else F.when(condition, F.array(*own)).otherwise(nothing)
                      for condition, own in groups])


def raw_entries() -> Column:
    """Panel entries of a raw record."""
    c, kind = F.col, F.col("model_type")
    label = term_of(c("status_label"))
    return entries(
        (None, [entry("raw_volume", kind)]),
        (kind == "firewall", [entry("firewall_actions", term_of(c("action"))),
                              entry("ports_by_action", term_of(c("destination_port")), term_of(c("action")))]),
        (kind == "web", [entry("web_status_outcomes", label)]),
        ((kind == "web") & (c("http_status") >= 400), [entry("error_urls_by_status", term_of(c("url_path")), label)]),
        (kind == "ssh", [entry("ssh_login_status", label), entry("usernames_by_status", term_of(c("username")), label)]))


def prediction_entries() -> Column:
    """Panel entries of a scored record."""
    c, model = F.col, term_of(F.col("model"))
    flagged = c("is_anomaly")
    minute = F.floor(F.unix_seconds("ts") / 60)
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in (F.floor(minute / 60) % 24, minute % 60)])
    smallest = lambda name: F.coalesce(F.array_min(name), F.lit("unknown"))
    band = risk_band(c("risk_score"))
    return entries(
        (None, [entry("prediction_trend", F.concat_ws(" ", utc_day(c("ts")).cast("string"), clock), model),
                entry("prediction_mix", model, F.lit("Normal"), F.coalesce(~flagged, F.lit(False))),
                # Both outcomes are kept at 0, but a record ranks its model once.
                entry("prediction_mix", model, F.lit("Anomaly"), F.coalesce(flagged, F.lit(False)), weight=0),
                entry("average_risk", model, risk=c("risk_score"))]),
        (c("model") == "ssh", [entry("top_ssh_source_risk", term_of(c("source_ip")), risk=c("risk_score"))]),
        (band.isNotNull(), [entry("risk_bands", band, model)]),
        (c("sigma_match"), [entry("rule_hits_by_rule", smallest("sigma_rule_id")),
                            entry("rule_hits_by_severity", smallest("sigma_rule_level"))]))


def within(limits: dict[str, int], rank: str) -> Column:
    """Whether a rank is within its panel's limit; panels without one keep everything."""
    return F.col(rank) <= F.coalesce(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("panel")], F.col(rank))


def panel_history(raw: DataFrame, predictions: DataFrame) -> DataFrame:
    """(slot, panel, term, split, events, avg_risk) of every quarter hour with records; records without a time are left out.

    ``split`` is empty in a panel with one key. Ties go to the smaller text.
    """
    places = [df.where("ts is not null").select(epoch_floor(F.col("ts"), SLOT_SECONDS).alias("slot"), F.inline(own))
              for df, own in ((raw, raw_entries()), (predictions, prediction_entries()))]
    keys = ["slot", "panel", "term"]
    counts = reuse(places[0].unionByName(places[1]).groupBy(*keys, "split").agg(
        F.sum("events").alias("events"), F.sum("weight").alias("weight"), F.avg("risk").alias("avg_risk")))
    limited = F.col("panel").isin(*MOST_TERMS)
    # A constant limit lets Spark drop low ranks before the shuffle; the panel's own limit follows.
    top = counts.where(limited).groupBy(*keys).agg(F.sum("weight").alias("total")) \
        .withColumn("place", F.row_number().over(Window.partitionBy("slot", "panel").orderBy(F.desc("total"), "term"))) \
        .where(F.col("place") <= max(MOST_TERMS.values())).where(within(MOST_TERMS, "place"))
    kept = counts.where(limited).join(top, keys, "left_semi").unionByName(counts.where(~limited))
    return kept.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("events"), "split"))) \
        .where(within(MOST_SPLITS, "place")).select(*keys, "split", "events", "avg_risk")


def matching(records: DataFrame, filters: dict[str, object]) -> DataFrame:
    """Records whose fields have the given values; a record without such a field matches nothing."""
    for name, value in filters.items():
        records = records.where(F.col(name) == F.lit(value)) if name in records.columns else records.where(F.lit(False))
    return records


def dashboard_history(spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
                      filters: dict[str, object] | None = None, out: str | None = None) -> DataFrame:
    """All panels for every quarter hour from ``start`` up to ``end`` (all logs by default).

    Only records with the values in ``filters`` count, such as ``{"source_ip": "10.0.0.1"}``. The history is stored by
    UTC day in ``out`` (a new folder by default). Whole days are computed and take the place of stored ones, so a rerun
    counts nothing twice; histories with different filters need folders of their own.
    """
    tables = LogTables(spark, root)
    day = dt.timedelta(days=1)
    floor = lambda t: dt.datetime(t.year, t.month, t.day, tzinfo=dt.timezone.utc)
    first = start and floor(start.astimezone(dt.timezone.utc))
    last = end and floor(end.astimezone(dt.timezone.utc) + day - dt.timedelta(microseconds=1))

    def chosen(records: DataFrame, since: dt.datetime | None, until: dt.datetime | None, time: str) -> DataFrame:
        records = records.where(F.col(time) >= F.lit(since)) if since else records
        return records.where(F.col(time) < F.lit(until)) if until else records

    raw, predictions = (chosen(matching(df, filters or {}), first, last, "ts") for df in (raw_records(tables), tables.score_records()))
    folder = out or run_folder(spark, "panel_history")
    history = panel_history(raw, predictions)
    sinks.write_partitioned(history.withColumn("day", utc_day(F.col("slot"))).repartition("day"), folder, ["day"])
    stored = spark.read.schema(StructType([*history.schema, StructField("day", DateType())])).parquet(folder)
    return chosen(stored, start, end, "slot").drop("day")
