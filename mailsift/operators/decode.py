"""Operators on the raw line stream: decoding, binding, rejects and replays.

All of them are narrow (no shuffle) except those that collapse replayed
deliveries, which aggregate by ``line_id`` with partial aggregation so a line
delivered many times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import envelope as env
from mailsift.functions.hashing import interval_start

RECORD_COLUMNS = ["subject", "message", "class"]


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``entries``, for jobs that read them more than once; only bad lines keep their ``value``."""
    return (lines.withColumn("entries", env.envelope_entries(F.col("value")))
            .withColumn("value", F.when(F.col("entries").isNull(), F.col("value"))))


def _entries(lines: DataFrame) -> Column:
    return F.col("entries") if "entries" in lines.columns else env.envelope_entries(F.col("value"))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Flag every line as decoded or bad and count its distinct entries.

    One row per input row.  ``entries`` is null for a bad line, 0 for ``{}``.
    """
    return (lines.select("line_id", "arrived_at", F.size(env.envelope_entries(F.col("value"))).alias("size"))
            .select("line_id", "arrived_at", (F.coalesce("size", F.lit(-1)) >= 0).alias("parsed"),
                    F.when(F.col("size") >= 0, F.col("size")).cast("int").alias("entries")))


def explode_entries(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per envelope entry: ``pos``, ``entry_key`` and ``fields``.

    Bad lines and empty envelopes give no rows.  ``keep`` names input
    columns to carry along.
    """
    return (lines
            .select(*keep, F.posexplode(_entries(lines)).alias("pos", "entry"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    F.col("entry.key").alias("entry_key"),
                    F.col("entry.fields").alias("fields")))


def explode_records(lines: DataFrame) -> DataFrame:
    """Every entry of every decodable line, repeats of lines included."""
    return explode_entries(lines, "line_id")


def bind_fields(entries: DataFrame, *keep: str) -> DataFrame:
    """Name a record's three values subject, message and class by position.

    Takes the output of :func:`explode_entries`; records that are null or
    do not have exactly three fields give no row.
    """
    fields = F.col("fields")
    return (entries.where(env.is_bound_record(fields))
            .select(*keep,
                    env.bind_by_position(fields, 0).alias("subject"),
                    env.bind_by_position(fields, 1).alias("message"),
                    env.bind_by_position(fields, 2).alias("class")))


def read_json_records(entries: DataFrame, names=("feature0", "feature1", "feature2")) -> DataFrame:
    """Bind fields by name instead of position, for every non-null record.

    A missing field gives null; other fields are ignored.
    """
    fields = F.col("fields")
    return (entries.where(fields.isNotNull())
            .select("line_id", "pos",
                    *[env.field_by_name(fields, n).alias(c) for n, c in zip(names, RECORD_COLUMNS)]))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Collapse at-least-once deliveries to one row per ``line_id``.

    The kept row is the earliest arrival; rows that tie on it are identical
    copies.  Adds ``last_arrived_at`` and ``copies``.  ``min_by``, ``max``
    and ``count`` all combine map-side, so a line delivered very many times
    costs one row per partition in the shuffle.
    """
    first = F.min_by(F.struct("feed", "sent_at", "arrived_at", "value"), F.col("arrived_at"))
    return (lines.groupBy("line_id")
            .agg(first.alias("first"),
                 F.max("arrived_at").alias("last_arrived_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select("line_id", "first.feed", "first.sent_at", "first.arrived_at",
                    "last_arrived_at", "first.value", "copies"))


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Quarantine rows for lines that do not decode and records that cannot bind.

    ``lines``, as they came or from :func:`decode_lines`, should hold each line once.  Bad lines give reason
    ``bad_line`` with the raw value; null records ``null_record`` and records
    with another field count than three ``field_count``, with their position.
    """
    def reject(entry: Column, pos: Column) -> Column:
        reason = (F.when(entry["fields"].isNull(), "null_record")
                  .when(~env.is_bound_record(entry["fields"]), "field_count"))
        return F.struct(pos.cast("int").alias("pos"), reason.alias("reason"))

    bad_line = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit("bad_line").alias("reason")))
    rejects = F.filter(F.transform(_entries(lines), reject), lambda r: r["reason"].isNotNull())
    return (lines.select("line_id", "feed", "arrived_at", "value", F.explode(F.coalesce(rejects, bad_line)).alias("r"))
            .select("line_id", "r.pos", "r.reason", "feed", "arrived_at",
                    F.when(F.col("r.reason") == "bad_line", F.col("value")).alias("value")))


def decode_messages(lines: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Accepted records of lines that are each present once, with arrival interval."""
    recs = explode_entries(lines, "line_id", "feed", "arrived_at")
    return (bind_fields(recs, "line_id", "pos", "feed", "arrived_at")
            .withColumn("batch_start", interval_start(F.col("arrived_at"), batch_seconds))
            .select("line_id", "pos", "feed", "arrived_at", "batch_start", *RECORD_COLUMNS))


def batch_counts(lines: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Lines, bad lines, accepted and rejected records per arrival interval.

    Every row counts, replays included; intervals without lines give no row.
    Counting happens per line first (no explode), then one aggregation by
    interval with map-side combining.
    """
    entries = F.col("entries")
    per_line = lines.select("arrived_at", env.envelope_entries(F.col("value")).alias("entries")).select(
        interval_start(F.col("arrived_at"), batch_seconds).alias("batch_start"),
        entries.isNull().cast("long").alias("bad"),
        F.coalesce(F.size(F.filter(entries, lambda e: env.is_bound_record(e["fields"]))), F.lit(0)).alias("ok"),
        F.coalesce(F.size(F.filter(entries, lambda e: ~env.is_bound_record(e["fields"]))), F.lit(0)).alias("rej"),
    )
    return (per_line.groupBy("batch_start")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("bad").cast("long").alias("bad_lines"),
                 F.sum("ok").cast("long").alias("records"),
                 F.sum("rej").cast("long").alias("rejected_records")))
