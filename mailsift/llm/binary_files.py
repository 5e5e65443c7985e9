"""Binary files on any storage that Spark reaches, written and read by Spark.

The text writer puts a string column's bytes out unchanged, followed by the
separator, so a binary column makes files of exactly those bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, column: str, path: str, separator: str, rows_per_file: int,
                 compression: str = "none") -> None:
    """Write ``column`` of every row, each followed by ``separator``, in the order of ``rows``."""
    (rows.select(F.col(column).cast("string").alias("value")).write
     .option("lineSep", separator).option("compression", compression)
     .option("maxRecordsPerFile", rows_per_file).text(path))


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of every file under ``path``."""
    return spark.read.format("binaryFile").load(path).select("content")
