"""Jobs over the raw line table: decoding, binding, rejects and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators import decode as D
from mailsift.sources.tables import mail_lines


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every line flagged as decoded or bad, with its number of distinct entries."""
    return D.parse_envelopes(mail_lines(spark, folder))


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per envelope entry of every decodable line."""
    return D.explode_records(mail_lines(spark, folder))


def bind_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Subject, message and class of every three-field record, by position."""
    return D.bind_fields(D.explode_records(mail_lines(spark, folder)), "line_id", "pos")


def read_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Subject, message and class of every record, by field name."""
    return D.read_json_records(D.explode_records(mail_lines(spark, folder)))


def dedupe_replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line once, from its first arrival, with its last arrival and copy count."""
    return D.first_arrivals(mail_lines(spark, folder))


def reject_bad_input(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines and unbindable records of each distinct line, with a reason."""
    return D.reject_reasons(D.first_arrivals(mail_lines(spark, folder)))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of each distinct line, with their arrival interval."""
    return D.decode_messages(D.first_arrivals(mail_lines(spark, folder)))


# Reference SQL (DuckDB) for collapsing replayed deliveries, used by the tests.
DEDUPE_REPLAYED_LINES_SQL = """
SELECT line_id, first.feed AS feed, first.sent_at AS sent_at, first.arrived_at AS arrived_at,
       last_arrived_at, first.value AS value, copies
FROM (SELECT line_id,
             arg_min({'feed': feed, 'sent_at': sent_at, 'arrived_at': arrived_at, 'value': value},
                     arrived_at) AS first,
             max(arrived_at) AS last_arrived_at, count(*)::BIGINT AS copies
      FROM mail_lines GROUP BY line_id)"""
