"""Streaming sources for raw mail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.sources.tables import MAIL_LINES_SCHEMA


def line_files(spark: SparkSession, path: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines landing as Parquet files in ``path`` (schema declared, never inferred).

    Files are taken in modification-time order; ``glob`` restricts which
    file names count, ``max_files_per_trigger`` caps a micro-batch.
    """
    reader = spark.readStream.schema(MAIL_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their arrival time.

    A socket cannot replay, so a job on it can restart but not recover the
    lines in flight; use a file source where recovery matters.  A socket
    producer sends no line ids, so every line gets a random one and equal
    lines stay apart.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(F.xxhash64(F.uuid()).alias("line_id"), F.lit("socket").alias("feed"),
                      F.lit(None).cast("timestamp").alias("sent_at"),
                      F.current_timestamp().alias("arrived_at"), "value")
