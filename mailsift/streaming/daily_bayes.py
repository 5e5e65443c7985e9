"""A naive Bayes spam model that learns from the stream day by day.

A day's records are scored by the model as it stood before that day, and only
then learned, so the report shows how the model would have done in use.

The model is a table of counts per day and term.  Each micro-batch adds its
own records' counts under its number: a batch that runs again replaces them,
and a restart finds all that was learned before.  The model before a day is
the running total of the earlier days, so the days that a micro-batch touched,
and all later ones, are scored together in one plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.streaming.decode import LandingTables, landed_records
from mailsift.streaming.sinks import overwrite_partitions, read_table, write_epoch

# A null term counts messages; a null day holds what was learned before the stream.
COUNTS_SCHEMA = "day int, term string, spam bigint, ham bigint, epoch bigint"
REPORT_SCHEMA = "day date, terms bigint, spam_caught bigint, spam_missed bigint, ham_flagged bigint, ham_passed bigint"
BEFORE_STREAM = -1


def usable_messages(messages: DataFrame, stop_words: Iterable[str], *keep) -> DataFrame:
    """Tokens of the messages labelled exactly 'spam' or 'ham', with ``keep``."""
    label = T.clean_label(F.col("class"))
    return (messages.where(F.col("message").isNotNull() & (F.col("message") != "") & label.isin("spam", "ham"))
            .select(*keep, (label == "spam").alias("is_spam"),
                    T.remove_words(T.tokenize_regex(F.col("message")), stop_words).alias("filtered")))


def learned_counts(rows: DataFrame) -> DataFrame:
    """Occurrences of each term in spam and ham per day, and messages under a null term."""
    message = F.array(F.lit(None).cast("string"))
    return (rows.select("day", "is_spam", F.explode(F.concat(message, "filtered")).alias("term"))
            .groupBy("day", "term")
            .agg(F.count_if("is_spam").alias("spam"), F.count_if(~F.col("is_spam")).alias("ham")))


def daily_report(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Hits and misses of each day in ``rows``, scored by what ``counts`` holds of earlier days.

    ``counts`` includes the days in ``rows`` themselves, so each of their
    terms has an entry for its day, which gets the totals before it.
    """
    earlier = Window.partitionBy("term").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (counts.groupBy("day", "term").agg(F.sum("spam").alias("spam"), F.sum("ham").alias("ham"))
              .select("*", F.sum("spam").over(earlier).alias("spam_before"), F.sum("ham").over(earlier).alias("ham_before")))

    is_term = F.col("term").isNotNull()
    per_day = before.groupBy("day").agg(
        F.sum(F.when(is_term, F.col("spam"))).alias("spam_tokens"), F.sum(F.when(is_term, F.col("ham"))).alias("ham_tokens"),
        F.sum(F.when(~is_term, F.col("spam"))).alias("spam_rows"), F.sum(F.when(~is_term, F.col("ham"))).alias("ham_rows"),
        F.count_if(is_term & F.col("spam_before").isNull()).alias("terms"))
    # One row per day.
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    model = per_day.select("day", *[F.coalesce(F.sum(c).over(days), F.lit(0)).alias(c) for c in per_day.columns[1:]])

    ratios = (before.where(is_term & F.col("spam_before").isNotNull())
              .select("day", "term", F.log((F.col("spam_before") + 1) / (F.col("ham_before") + 1)).alias("ratio")))
    sums = (rows.select("day", "rid", "is_spam", F.explode_outer("filtered").alias("term"))
            .join(ratios, ["day", "term"], "left")
            .groupBy("day", "rid", "is_spam").agg(F.sum("ratio").alias("ratios"), F.count("ratio").alias("known")))
    lengths = F.when(F.col("known") > 0, F.col("ratios") - F.col("known") * F.log(
        (F.col("spam_tokens") + F.col("terms")) / (F.col("ham_tokens") + F.col("terms")))).otherwise(0.0)
    lead = F.log((F.col("spam_rows") + 1) / (F.col("ham_rows") + 1)) + lengths
    flagged, spam = F.round(lead, 9) > 0, F.col("is_spam")
    return (sums.join(F.broadcast(model), "day")
            .groupBy(F.date_from_unix_date("day").alias("day"), "terms")
            .agg(F.count_if(spam & flagged).alias("spam_caught"), F.count_if(spam & ~flagged).alias("spam_missed"),
                 F.count_if(~spam & flagged).alias("ham_flagged"), F.count_if(~spam & ~flagged).alias("ham_passed")))


class DailyBayes:
    """State folders of one model: what it learned, and its report per day."""

    def __init__(self, root: str, stop_words: Iterable[str]):
        self.counts_path = f"{root}/counts"
        self.report_path = f"{root}/report"
        self.stop_words = list(stop_words)

    def learn_archive(self, messages: DataFrame) -> None:
        """Learn labelled messages at rest, before the stream starts."""
        rows = usable_messages(messages, self.stop_words, F.lit(None).cast("int").alias("day"))
        write_epoch(learned_counts(rows), self.counts_path, BEFORE_STREAM)

    def _usable(self, records: DataFrame) -> DataFrame:
        return usable_messages(records, self.stop_words, F.concat_ws(":", "line_id", "pos").alias("rid"),
                               F.expr("cast(unix_seconds(arrived_at) div 86400 as int)").alias("day"))

    def follow_up(self):
        """A decoding-job step: learn a micro-batch, then report the days from its oldest on."""

        def run(spark: SparkSession, tables: LandingTables, epoch: int, records: DataFrame) -> None:
            new = self._usable(records)
            write_epoch(learned_counts(new), self.counts_path, epoch)
            oldest = new.agg(F.min("day")).first()[0]
            if oldest is None:
                return
            since = F.timestamp_seconds(F.lit(oldest * 86400))
            rows = self._usable(landed_records(spark, tables, since))
            counts = read_table(spark, self.counts_path, COUNTS_SCHEMA)
            overwrite_partitions(daily_report(rows, counts), self.report_path, ("day",))

        return run

    def report(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.report_path, REPORT_SCHEMA)
