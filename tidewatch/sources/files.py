"""Readers for logs as delivered on disk: text log files and firewall CSV exports.

``read_log_files`` turns a folder tree of plain or gzip log files into a line
table (``file_path`` relative to the root, 1-based ``line_no``, ``value``,
``file_mtime``). The text source gives no line numbers, so each line is
numbered within its file block (a split read by one task, in file order) and
offset by the line counts of the earlier blocks of the same file: no task
ever holds a whole file, however large. A gzip file cannot be split and is
one block.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.parsing import FIREWALL_FIELDS


def uri_to_path(uri: F.Column) -> F.Column:
    """A file URI's path text with percent-escapes undone (a literal '+' stays '+')."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def read_log_files(spark: SparkSession, root: str, file_glob: str | None = None,
                   line_sep: str = "\n") -> DataFrame:
    """All lines of the files under ``root`` (recursively), with file order restored.

    ``file_glob`` keeps only matching file names (e.g. 'auth.log*');
    ``line_sep`` is the line separator (with the default a CRLF line keeps
    its trailing '\\r').
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", line_sep)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    prefix = r"^.*?" + re.escape(root.rstrip("/")) + "/"
    raw = reader.text(root).select(
        "value",
        F.regexp_replace(uri_to_path(F.col("_metadata.file_path")), prefix, "").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    local = raw.withColumn("_local", F.row_number().over(
        Window.partitionBy("file_path", "_block").orderBy("_pos")))
    sizes = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, ["file_path", "_block"])
    return numbered.select("file_path", (F.col("_off") + F.col("_local")).cast("bigint").alias("line_no"),
                           "value", "file_mtime")


FIREWALL_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType() if kind == "string" else T.DoubleType()) for name, kind in FIREWALL_FIELDS]
)


def read_firewall_csv(spark: SparkSession, path: str) -> DataFrame:
    """Firewall session CSV exports with a declared schema and snake_case names.

    Header lines (first or repeated mid-file) and rows with a non-number where
    a number belongs are dropped; integer fields accept whole numbers written
    as floats ('443.0'). The action is trimmed, case kept.
    """
    csv = (spark.read.schema(FIREWALL_CSV_SCHEMA).option("header", "true").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true").csv(path))
    cols, ok = [], F.lit(True)
    for name, kind in FIREWALL_FIELDS:
        c = F.col(name)
        if kind == "string":
            cols.append(F.trim(c).alias(name))
            continue
        ok = ok & c.isNotNull() & ~F.isnan(c)
        if kind != "double":
            ok = ok & (c == F.floor(c))
            c = c.try_cast(kind)
        cols.append(c.alias(name))
    return csv.filter(ok).select(uri_to_path(F.col("_metadata.file_path")).alias("file_path"), *cols)
