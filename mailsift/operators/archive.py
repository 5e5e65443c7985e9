"""Operators on labelled messages at rest: labels, filters, split, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.hashing import train_or_test
from mailsift.functions.text import clean_label


def clean_labels(messages: DataFrame, key: str = "msg_id") -> DataFrame:
    """``string_label``: the class with every non-word character removed."""
    return messages.select(key, clean_label(F.col("class")).alias("string_label"))


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Drop rows whose message is null or empty; blank messages stay."""
    return messages.where(F.col("message").isNotNull() & (F.col("message") != ""))


def preview_rows(messages: DataFrame, n: int = 20, key: str = "msg_id") -> DataFrame:
    """The ``n`` rows with the smallest key, untruncated (a top-k report)."""
    return messages.orderBy(key).limit(n)


def with_split(messages: DataFrame, key: str = "msg_id", seed: int = 100,
               train_percent: int = 70) -> DataFrame:
    """Add ``split``: 'train' or 'test' by a seeded MD5 hash of the key."""
    return messages.withColumn("split", train_or_test(F.col(key), seed, train_percent))


def split_train_test(messages: DataFrame, key: str = "msg_id") -> DataFrame:
    return with_split(messages.select(key), key)


def labelled_messages(messages: DataFrame) -> DataFrame:
    """Rows a classifier can learn from or be scored against.

    Non-null, non-empty message and non-null cleaned label (the empty label
    is a class of its own).  Adds ``string_label``.
    """
    return (drop_empty_messages(messages)
            .withColumn("string_label", clean_label(F.col("class")))
            .where(F.col("string_label").isNotNull()))
