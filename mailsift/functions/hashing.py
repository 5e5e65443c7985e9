"""Seeded hash buckets and arrival intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 100, buckets: int = 100) -> Column:
    """``int(first 8 hex digits of md5('<seed>:<key>')) mod buckets``.

    Depends on the key alone, never on partitioning or row order, so a split
    made with it is repeatable and the same in every engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def train_or_test(key: Column, seed: int = 100, train_percent: int = 70) -> Column:
    """'train' for about ``train_percent`` percent of keys, else 'test'."""
    return F.when(md5_bucket(key, seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def interval_start(ts: Column, seconds: int = 2) -> Column:
    """``ts`` truncated to a multiple of ``seconds`` since 1970-01-01 UTC."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
