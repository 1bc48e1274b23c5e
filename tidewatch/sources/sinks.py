"""Writers: daily partitioned tables and job artefacts.

Partitioned writes use dynamic partition overwrite, so rerunning a job on
the same input replaces the partitions it touches and leaves the rest alone.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write with the given partition columns, overwriting only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).format(fmt).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_json_document(spark: SparkSession, doc: dict, path: str) -> None:
    """A small metrics document as one JSON text file."""
    spark.createDataFrame([(json.dumps(doc, default=str),)], "value string").coalesce(1) \
         .write.mode("overwrite").text(path)


def export_results(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result table for other tools: CSV with a header, or JSON lines."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
