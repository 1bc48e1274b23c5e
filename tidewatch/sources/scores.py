"""Scorer JSON lines to typed prediction records.

Each line is parsed once into a map of its top-level keys (values as JSON
text); typed columns and rule-field lookups both read from that map, so a
number written as a JSON string converts the same way as a bare number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.text import strip

FIELDS_MAP = T.MapType(T.StringType(), T.StringType())
FINITE_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

SCORE_RECORD_COLUMNS = [
    "file_path", "line_no", "ts", "model", "prediction", "is_anomaly", "anomaly_score", "risk_score",
    "sigma_match", "sigma_rule_count", "sigma_rule_id", "sigma_rule_level", "sigma_rule_tags",
    "action", "source_port", "destination_port", "bytes", "packets", "elapsed_time_sec", "host",
    "url", "status", "http_method", "status_label", "response_bytes", "window_events",
    "ssh_sensor", "source_ip", "username", "event_type", "event_category",
]


def as_double(text: Column) -> Column:
    """A JSON scalar's text as a finite double, else null ('1d', 'NaN' and '12k' are not numbers)."""
    t = strip(text)
    return F.when(t.rlike(FINITE_NUMBER), t.try_cast("double"))


def as_integral(text: Column, kind: str) -> Column:
    """A whole number (written as 7, '7' or 7.0) as an integer type, else null."""
    d = as_double(text)
    return F.when(d == F.floor(d), d.try_cast(kind))


def as_boolean(text: Column) -> Column:
    return strip(text).try_cast("boolean")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (key -> JSON text) for lines that are JSON objects; drop the rest."""
    return lines.select(
        "file_path", "line_no", "file_mtime", "value",
        F.when(F.json_object_keys("value").isNotNull(), F.from_json("value", FIELDS_MAP)).alias("fields"),
    ).filter(F.col("fields").isNotNull())


def field(name: str) -> Column:
    return F.col("fields").getItem(name)


def _list(name: str) -> Column:
    return F.from_json(field(name), T.ArrayType(T.StringType()))


def score_records_with_fields(lines: DataFrame) -> DataFrame:
    """Typed prediction records, keeping the raw ``fields`` map for rule matching."""
    parsed = with_fields(lines)
    return parsed.select(
        "file_path", "line_no", "file_mtime", "fields",
        F.try_to_timestamp(strip(field("scored_at"))).alias("ts"),
        field("model").alias("model"),
        as_integral(field("prediction"), "int").alias("prediction"),
        as_boolean(field("is_anomaly")).alias("is_anomaly"),
        as_double(field("anomaly_score")).alias("anomaly_score"),
        as_double(field("risk_score")).alias("risk_score"),
        as_boolean(field("sigma_match")).alias("sigma_match"),
        as_integral(field("sigma_rule_count"), "int").alias("sigma_rule_count"),
        _list("sigma_rule_id").alias("sigma_rule_id"),
        _list("sigma_rule_level").alias("sigma_rule_level"),
        _list("sigma_rule_tags").alias("sigma_rule_tags"),
        field("action").alias("action"),
        as_integral(field("source_port"), "int").alias("source_port"),
        as_integral(field("destination_port"), "int").alias("destination_port"),
        as_integral(field("bytes"), "bigint").alias("bytes"),
        as_integral(field("packets"), "bigint").alias("packets"),
        as_double(field("elapsed_time_sec")).alias("elapsed_time_sec"),
        F.coalesce(field("host"), field("client_ip")).alias("host"),
        F.coalesce(field("url"), field("url_path")).alias("url"),
        F.coalesce(as_integral(field("status"), "int"), as_integral(field("http_status"), "int")).alias("status"),
        field("http_method").alias("http_method"),
        field("status_label").alias("status_label"),
        as_integral(field("response_bytes"), "bigint").alias("response_bytes"),
        as_integral(field("window_events"), "int").alias("window_events"),
        field("ssh_sensor").alias("ssh_sensor"),
        field("source_ip").alias("source_ip"),
        field("username").alias("username"),
        field("event_type").alias("event_type"),
        F.lit("prediction").alias("event_category"),
    )


def score_records(lines: DataFrame) -> DataFrame:
    """Prediction records with the declared columns (``fields`` dropped)."""
    return score_records_with_fields(lines).select(SCORE_RECORD_COLUMNS)
