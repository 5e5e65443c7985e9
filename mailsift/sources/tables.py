"""Declared schemas and readers for the mail tables.

Every table is read with its schema declared, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIL_LINES_SCHEMA = ("line_id bigint, feed string, sent_at timestamp, "
                     "arrived_at timestamp, value string")
MAIL_ARCHIVE_SCHEMA = ("msg_id bigint, feed string, received_at timestamp, "
                       "subject string, message string, class string")
STOP_WORDS_SCHEMA = "list_name string, word string"
FOREST_GRID_SCHEMA = ("setting_id bigint, num_trees int, feature_subset string, "
                      "max_depth int, min_split int, min_leaf int, bootstrap boolean")

SCHEMAS = {
    "mail_lines": MAIL_LINES_SCHEMA,
    "mail_archive": MAIL_ARCHIVE_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "forest_grid": FOREST_GRID_SCHEMA,
}

# Lists longer than this are joined as tables rather than shipped to every task.
MAX_STOP_WORDS = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the mail tables from ``folder`` with its declared schema.

    A table stored as a few large row groups scans as a few partitions, and
    every narrow step after the scan (decoding, tokenizing, map-side
    aggregation) would run in that many tasks.  Such a scan is spread
    round-robin over the session's default parallelism; a large table
    already scans as many partitions and is left as it is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return balanced(df)


def balanced(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it has fewer partitions."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def mail_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_lines")


def mail_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mail_archive")


def forest_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forest_grid")


def stop_word_table(spark: SparkSession, folder: str, list_name: str = "english") -> DataFrame:
    """The distinct words of one stop list, as typed."""
    return (read_table(spark, folder, "stop_words")
            .where((F.col("list_name") == list_name) & F.col("word").isNotNull())
            .select("word").distinct())


def short_list(words: DataFrame, limit: int = MAX_STOP_WORDS) -> list[str] | None:
    """The words in a stable order, or nothing if there are more than ``limit``."""
    rows = words.limit(limit + 1).collect()
    return sorted(r.word for r in rows) if len(rows) <= limit else None


def stop_word_list(spark: SparkSession, folder: str, list_name: str = "english") -> list[str]:
    """The words of one stop list, as typed, in a stable order.

    Most jobs embed the list in their plans, so its size is checked first.
    """
    words = short_list(stop_word_table(spark, folder, list_name))
    if words is None:
        raise ValueError(f"stop list {list_name!r} has more than {MAX_STOP_WORDS} words")
    return words
