"""Watch each feed of the stream for sudden spam.

Every micro-batch adds its scored records to a table of counts per feed and
hour, under its own number, so a batch that runs again replaces them and a
restart finds all earlier hours.  The report compares each hour with the day before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.streaming.decode import LandingTables
from mailsift.streaming.sinks import read_table, write_epoch

HOURS_SCHEMA = "feed string, hour timestamp, messages bigint, flagged bigint, epoch bigint"
SCORES_SCHEMA = "line_id bigint, pos int, prediction string, epoch bigint"
HOURS_BEFORE = 24


def count_flagged(spark: SparkSession, tables: LandingTables, epoch: int, records: DataFrame) -> None:
    """A decoding-job step that follows the scoring one: count this micro-batch's records and flagged ones."""
    scores = read_table(spark, f"{tables.root}/bayes_scores", SCORES_SCHEMA).where(F.col("epoch") == epoch)
    hours = (records.select("line_id", "pos", "feed", "arrived_at").join(scores, ["line_id", "pos"])
             .groupBy("feed", F.date_trunc("hour", "arrived_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == "spam").alias("flagged")))
    write_epoch(hours, f"{tables.root}/flagged_hours", epoch)


def spam_surges(hours: DataFrame, hours_before: int = HOURS_BEFORE) -> DataFrame:
    """Each feed's hours with the counts of the ``hours_before`` before, and by how many standard errors spam rose.

    ``surge`` is null without earlier messages, or where all or none of both periods is flagged.
    """
    merged = (hours.groupBy("feed", "hour").agg(F.sum("messages").alias("messages"), F.sum("flagged").alias("flagged"))
              .withColumn("at", F.expr("unix_seconds(hour) div 3600")))
    before = Window.partitionBy("feed").orderBy("at").rangeBetween(-hours_before, -1)
    counted = merged.select("feed", "hour", "messages", "flagged",
                            *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in ("messages", "flagged")])
    share = (F.col("flagged") + F.col("earlier_flagged")) / (F.col("messages") + F.col("earlier_messages"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("messages") + 1 / F.col("earlier_messages")))
    rise = F.col("flagged") / F.col("messages") - F.col("earlier_flagged") / F.col("earlier_messages")
    return counted.withColumn("surge", F.when((F.col("earlier_messages") > 0) & (share > 0) & (share < 1),
                                              F.round(rise / error, 6)))


def read_surges(spark: SparkSession, tables: LandingTables) -> DataFrame:
    return spam_surges(read_table(spark, f"{tables.root}/flagged_hours", HOURS_SCHEMA))
