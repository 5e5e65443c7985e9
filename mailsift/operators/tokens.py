"""Token operators: the two text paths of the pipeline.

The model path lower-cases, cuts the text into ASCII word tokens and removes
stop words.  The normalization path splits on white space, keeps purely
alphabetic words, Porter-stems them and rejoins them.  Both are narrow
transformations, so they run in the same stage as the scan and work
unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.functions.stemming import stem_and_join, stem_word


def tokenize_regex(messages: DataFrame, key: str = "msg_id") -> DataFrame:
    return (messages.where(F.col("message").isNotNull())
            .select(key, T.tokenize_regex(F.col("message")).alias("tokens")))


def remove_stop_words(messages: DataFrame, stop_words: Iterable[str], key: str = "msg_id",
                      ignore_case: bool = True) -> DataFrame:
    """Regex tokens without stop words, order and repeats kept."""
    return (messages.where(F.col("message").isNotNull())
            .select(key, T.remove_words(T.tokenize_regex(F.col("message")), stop_words,
                                        ignore_case).alias("filtered")))


def tokenize_whitespace(messages: DataFrame, key: str = "msg_id") -> DataFrame:
    return (messages.where(F.col("message").isNotNull())
            .select(key, T.tokenize_whitespace(F.col("message")).alias("tokens")))


def filter_tokens(messages: DataFrame, stop_words: Iterable[str], key: str = "msg_id") -> DataFrame:
    """White-space tokens that are letters only, 3+ long and not stop words."""
    return (messages.where(F.col("message").isNotNull())
            .select(key, T.keep_words(T.tokenize_whitespace(F.col("message")), stop_words).alias("kept")))


def normalized_text(message, stop_words: Iterable[str]):
    """Column: kept white-space words, stemmed, joined by one space."""
    return stem_and_join(T.keep_words(T.tokenize_whitespace(message), stop_words))


def normalize_text(messages: DataFrame, stop_words: Iterable[str],
                   keep=("msg_id", "subject", "message", "class")) -> DataFrame:
    return (messages.where(F.col("message").isNotNull())
            .select(*keep, normalized_text(F.col("message"), stop_words).alias("normalized")))


def stem_corpus(messages: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Distinct kept words with their Porter stem and number of occurrences.

    Words are counted first (map-side combined), so the stemmer runs once
    per distinct word rather than once per occurrence.
    """
    words = (filter_tokens(messages, stop_words)
             .transform(lambda df: T.explode_terms(df, [], F.col("kept")))
             .groupBy("term").agg(F.count(F.lit(1)).alias("count")))
    return words.select("term", stem_word(F.col("term")).alias("stem"), "count")


def word_counts(messages: DataFrame, stop_words: Iterable[str], key: str = "msg_id") -> DataFrame:
    """Occurrences of each normalized word per message.

    Words are counted as they are written first; all words of a message sit
    in the same partition, so this combines map-side.  Each distinct word is
    then stemmed once, and its stem joined to the counts.
    """
    written = (filter_tokens(messages, stop_words, key)
               .transform(lambda df: T.explode_terms(df, [key], F.col("kept"), "written"))
               .groupBy(key, "written").agg(F.count(F.lit(1)).alias("times")).checkpoint(eager=True))
    stems = written.select("written").distinct().select("written", stem_word(F.col("written")).alias("word"))
    return (written.join(stems, "written").where(F.col("word") != "")
            .groupBy(key, "word").agg(F.sum("times").alias("count")))


def remove_listed_words(messages: DataFrame, words: DataFrame, key: str = "msg_id") -> DataFrame:
    """What :func:`remove_stop_words` gives, for a list of any length: a table with a column ``word``.

    ``key`` must be unique.  Tokens keep their positions through the
    anti-join, so order and repeats stay.
    """
    tokens = tokenize_regex(messages, key)
    listed = words.select(F.lower("word").alias("token")).distinct()
    left = (tokens.select(key, F.posexplode("tokens").alias("pos", "token")).join(listed, "token", "left_anti")
            .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("kept")))
    return (tokens.select(key).join(left, key, "left")
            .select(key, F.coalesce(F.col("kept.token"), F.array().cast("array<string>")).alias("filtered")))
