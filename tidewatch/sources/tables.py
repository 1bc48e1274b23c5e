"""Access to the raw line tables and the small side tables.

A line table holds one row per delivered log line: ``file_path``,
``line_no`` (1-based position in its file), ``value`` (the text) and
``file_mtime``. Log shippers re-deliver lines, so the same
``(file_path, line_no)`` can occur more than once; every job works on
distinct lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
    T.StructField("file_mtime", T.TimestampType(), False),
])

RULE_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("body", T.StringType(), False),
])

WEB_INPUTS = [
    "request_count", "unique_urls", "avg_bytes", "total_bytes", "error_rate",
    "status_404", "status_500", "post_rate", "url_diversity", "bytes_per_req",
    "error_to_ok_ratio", "max_bytes", "large_req_count",
]

SCENARIO_SCHEMA = T.StructType(
    [T.StructField("scenario", T.StringType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in WEB_INPUTS]
    + [T.StructField("expected", T.IntegerType(), True),
       T.StructField("eligible", T.BooleanType(), False)]
)

WEB_LINES = "web_access_lines"
AUTH_LINES = "auth_log_lines"
HONEYPOT_LINES = "honeypot_lines"
FIREWALL_LINES = "firewall_lines"
SCORE_LINES = "score_lines"
DETECTION_RULES = "detection_rules"
WEB_SCENARIOS = "web_scenarios"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A line table with its declared schema (never inferred)."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, name))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): re-delivered copies count once.

    A re-delivered copy repeats the whole row (same file, line number, text
    and modification time), so a plain ``distinct`` removes exactly the
    copies. It plans as a hash aggregation with a map-side pass, and the key
    is unique per line, so the shuffle has no hot key.
    """
    return lines.distinct()


def even_lines(lines: DataFrame, most: int = 300_000, least: int = 50_000) -> DataFrame:
    """Lines, or records of them, dealt evenly to tasks that get at most about ``most`` of them each, copies of a line to the same task.

    For jobs that sort whole records: left to itself, Spark sizes tasks by the
    compressed text, which is a small part of what the records take in memory.
    """
    n = lines.count()
    tasks = max(min(lines.sparkSession.sparkContext.defaultParallelism, -(-n // least)), -(-n // most), 1)
    return lines.repartition(tasks, "file_path", "line_no")


def read_distinct_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return distinct_lines(read_lines(spark, root, name))


def read_rule_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RULE_FILE_SCHEMA).parquet(table_path(root, DETECTION_RULES))


def read_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, WEB_SCENARIOS)).select(
        [f.name for f in SCENARIO_SCHEMA.fields]
    ).selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                   for f in SCENARIO_SCHEMA.fields])
