"""The stream decoding job: collapse replays, decode, land and quarantine.

Per micro-batch the callback decodes the first deliveries of new lines,
lands accepted records partitioned by their 2-second arrival interval
(``batch_start``) and sends bad lines and unbindable records to a quarantine
table with a reason.  A folder holds an hour of intervals and a file a range
of them in order: a folder for each interval would make hundreds of thousands
of tiny files out of a few days of mail.  Follow-up steps (per-interval reports, model updates)
run after the landing, in the same callback, and are written idempotently
as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.operators.decode import decode_lines, decode_messages, reject_reasons
from mailsift.streaming.dedupe import SeenLines
from mailsift.streaming.sinks import read_table, write_epoch

RECORDS_SCHEMA = ("line_id bigint, pos int, feed string, arrived_at timestamp, subject string, "
                  "message string, class string, batch_start timestamp, hour bigint, epoch bigint")
REJECTS_SCHEMA = ("line_id bigint, pos int, reason string, feed string, arrived_at timestamp, "
                  "value string, epoch bigint")
RECORD_COLUMNS = ["line_id", "pos", "feed", "arrived_at", "batch_start", "subject", "message", "class"]


@dataclass(frozen=True)
class LandingTables:
    """Where one decoding job lands its tables."""

    root: str

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def rejects(self) -> str:
        return f"{self.root}/quarantine"

    def read_records(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.records, RECORDS_SCHEMA)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.rejects, REJECTS_SCHEMA)


# A follow-up step gets the session, the landing tables, the micro-batch id
# and the records this micro-batch landed.
FollowUp = Callable[[SparkSession, LandingTables, int, DataFrame], None]


class DecodeBatch:
    """``foreachBatch`` callback of the decoding job."""

    def __init__(self, tables: LandingTables, batch_seconds: int = 2, after: Sequence[FollowUp] = ()):
        self.tables = tables
        self.batch_seconds = batch_seconds
        self.after = list(after)
        self.seen = SeenLines(f"{tables.root}/seen")

    def __call__(self, deliveries: DataFrame, epoch: int) -> None:
        spark = deliveries.sparkSession
        # Settings of the stream's own session.  Adaptive execution fits the number of tasks to the micro-batch.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        # Written once, so that no later step reads the index or decodes a line again.
        lines = decode_lines(self.seen.first_deliveries(deliveries, epoch)).checkpoint(eager=True).persist()
        try:
            if lines.isEmpty():
                return
            self.seen.remember(lines, epoch)
            records = decode_messages(lines, self.batch_seconds).persist()
            write_epoch(records.withColumn("hour", hour_of(F.col("batch_start"))), self.tables.records, epoch,
                        ("hour",), cluster_by="batch_start")
            write_epoch(reject_reasons(lines), self.tables.rejects, epoch)
            # It would run the many joins of a small batch's report side by side in one task.
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            for step in self.after:
                step(spark, self.tables, epoch, records)
            records.unpersist()
        finally:
            lines.unpersist()


def start_decode_stream(lines: DataFrame, tables: LandingTables, checkpoint: str,
                        trigger: dict | None = None, after: Sequence[FollowUp] = (),
                        batch_seconds: int = 2) -> StreamingQuery:
    """Start the decoding job on a streaming DataFrame of raw lines.

    ``trigger`` defaults to a 2-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain the input and stop.
    """
    writer = (lines.writeStream
              .foreachBatch(DecodeBatch(tables, batch_seconds, after))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": f"{batch_seconds} seconds"})))
    return writer.start()


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def hour_of(batch_start: Column) -> Column:
    """The folder of an interval's records: its hour since 1970, whatever the session's time zone."""
    return F.floor(F.unix_seconds(batch_start) / 3600)


def landed_records(spark: SparkSession, tables: LandingTables, since: Column | None = None) -> DataFrame:
    """All landed records, or those of the intervals from ``since`` on."""
    records = tables.read_records(spark)
    if since is not None:
        records = records.where((F.col("hour") >= hour_of(since)) & (F.col("batch_start") >= since))
    return records.select(*RECORD_COLUMNS)


def touched_intervals(spark: SparkSession, tables: LandingTables, epoch: int) -> DataFrame:
    """The arrival intervals a micro-batch added rows to, with their hours, read from what it landed."""
    return tables.read_records(spark).where(F.col("epoch") == epoch).select("hour", "batch_start").distinct()


def records_of(spark: SparkSession, tables: LandingTables, intervals: DataFrame) -> DataFrame:
    """Every landed record of the given intervals, whichever micro-batch landed it.

    The semi-join on the hour as well lets Spark prune the scan to those
    intervals' folders.  The broadcast list holds one timestamp per
    2-second interval the micro-batch spans, so its size is bounded by the
    micro-batch's time span, not by its rows.
    """
    return (tables.read_records(spark).join(F.broadcast(intervals), ["hour", "batch_start"], "left_semi")
            .select(*RECORD_COLUMNS))
