"""Idempotent per-micro-batch writes.

Every table written from ``foreachBatch`` carries an ``epoch`` partition (the
micro-batch id) under its other partition columns, and is written with
dynamic partition overwrite: a batch that runs again replaces exactly its own
files, so at-least-once execution of the callback yields exactly-once tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = (),
                cluster_by: str | None = None) -> None:
    """Write a micro-batch's rows.  With ``cluster_by``, each file holds a range of that column, in order."""
    df = df.withColumn("epoch", F.lit(int(epoch)).cast("long"))
    if cluster_by:
        df = df.repartitionByRange(cluster_by).sortWithinPartitions(*partition_by, "epoch", cluster_by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "epoch")
     .parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def column_names(schema: str) -> list[str]:
    """Top-level column names of a DDL schema string."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(schema + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(schema[start:i].strip().split()[0])
            start = i + 1
    return names


def read_table(spark, path: str, schema: str) -> DataFrame:
    """Read a landed table back with its declared schema and column order;
    empty if it was never written (a stream that saw no rows)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*column_names(schema))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
