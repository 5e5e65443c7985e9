"""Jobs over the labelled mail archive: cleaning, tokens and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators import archive as A
from mailsift.operators import tokens as TK
from mailsift.operators import vocab as V
from mailsift.operators.clusters import cluster_tokens
from mailsift.sources.tables import MAX_STOP_WORDS, mail_archive, short_list, stop_word_list, stop_word_table


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's class with non-word characters stripped, case kept."""
    return A.clean_labels(mail_archive(spark, folder))


def drop_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows whose message is neither null nor empty."""
    return A.drop_empty_messages(mail_archive(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 archive messages in id order."""
    return A.preview_rows(mail_archive(spark, folder))


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """'train' or 'test' per message by a seeded hash of its id (about 70/30)."""
    return A.split_train_test(mail_archive(spark, folder))


def tokenize_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased ASCII word tokens of each message."""
    return TK.tokenize_regex(mail_archive(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Regex tokens without the English stop words."""
    return remove_custom_stop_words(spark, folder, "english")


def remove_custom_stop_words(spark: SparkSession, folder: str, list_name: str = "short",
                             limit: int = MAX_STOP_WORDS) -> DataFrame:
    """Regex tokens without the words of a caller's stop list, matched ignoring case.

    A list of more than ``limit`` words is joined as a table.
    """
    table = stop_word_table(spark, folder, list_name)
    words = short_list(table, limit)
    if words is None:
        return TK.remove_listed_words(mail_archive(spark, folder), table)
    return TK.remove_stop_words(mail_archive(spark, folder), words)


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased white-space tokens of each message."""
    return TK.tokenize_whitespace(mail_archive(spark, folder))


def filter_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetic white-space tokens of 3+ letters that are not stop words."""
    return TK.filter_tokens(mail_archive(spark, folder), stop_word_list(spark, folder, "english"))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct kept word with its Porter stem and occurrence count."""
    return TK.stem_corpus(mail_archive(spark, folder), stop_word_list(spark, folder, "english"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's kept words, stemmed and rejoined by single spaces."""
    return TK.normalize_text(mail_archive(spark, folder), stop_word_list(spark, folder, "english"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each normalized word per message."""
    return TK.word_counts(mail_archive(spark, folder), stop_word_list(spark, folder, "english"))


def labelled_tokens(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Eligible archive rows with split, cleaned label and stop-word-free
    tokens, plus the archive columns named in ``extra``."""
    english = stop_word_list(spark, folder, "english")
    labelled = A.with_split(A.labelled_messages(mail_archive(spark, folder)))
    return labelled.select("msg_id", *extra, "string_label", "split",
                           T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))


def cluster_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Two clusters of messages by their words alone, next to the labels they were given."""
    english = stop_word_list(spark, folder, "english")
    tokens = mail_archive(spark, folder).where(F.col("message").isNotNull()).select(
        "msg_id", T.clean_label(F.col("class")).alias("string_label"),
        T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))
    return cluster_tokens(tokens, ["msg_id", "string_label"])


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned labels numbered by falling frequency over eligible rows."""
    return V.index_labels(A.labelled_messages(mail_archive(spark, folder)))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 262,144 most frequent stop-word-free terms of the training rows."""
    train = labelled_tokens(spark, folder).where(F.col("split") == "train")
    return V.fit_vocabulary(train)


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse term counts of every non-empty message over the fitted vocabulary."""
    english = stop_word_list(spark, folder, "english")
    rows = A.drop_empty_messages(mail_archive(spark, folder))
    tokens = rows.select("msg_id", T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))
    return V.count_vectors(tokens, fit_vocabulary(spark, folder))


def top_terms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent stop-word-free terms of each cleaned label."""
    return V.top_terms_by_class(labelled_tokens(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent stop-word-free terms of the whole archive."""
    english = stop_word_list(spark, folder, "english")
    rows = mail_archive(spark, folder).where(F.col("message").isNotNull())
    tokens = rows.select(T.remove_words(T.tokenize_regex(F.col("message")), english).alias("filtered"))
    return V.approx_top_terms(tokens)


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct stop-word-free terms per cleaned label."""
    return V.approx_distinct_terms(labelled_tokens(spark, folder))


# Reference SQL (DuckDB) over views named after the tables, used by the tests
# to check the jobs above.  Shared pieces first.

STOP_LIST_CTE = """
stop AS (SELECT coalesce(list(DISTINCT lower(word)), []) AS words FROM stop_words WHERE list_name = 'english')"""

LABELLED_TOKENS_CTE = STOP_LIST_CTE + """,
labelled AS (
  SELECT msg_id,
         regexp_replace(class, '[^A-Za-z0-9_]', '', 'g') AS string_label,
         CASE WHEN ('0x' || substr(md5('100:' || msg_id), 1, 8))::UBIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split,
         list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                     lambda t: NOT list_contains(stop.words, t)) AS filtered
  FROM mail_archive, stop
  WHERE message IS NOT NULL AND message <> '' AND class IS NOT NULL)"""

VOCABULARY_CTE = LABELLED_TOKENS_CTE + """,
train_pairs AS (
  SELECT msg_id, term, count(*) AS c
  FROM (SELECT msg_id, unnest(filtered) AS term FROM labelled WHERE split = 'train')
  GROUP BY msg_id, term),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY sum(c) DESC, term) - 1)::INTEGER AS idx,
         sum(c)::BIGINT AS tf, count(*)::BIGINT AS df
  FROM train_pairs GROUP BY term
  QUALIFY idx < 262144)"""

CLEAN_LABELS_SQL = """
SELECT msg_id, regexp_replace(class, '[^A-Za-z0-9_]', '', 'g') AS string_label FROM mail_archive"""

DROP_EMPTY_MESSAGES_SQL = """
SELECT * FROM mail_archive WHERE message IS NOT NULL AND message <> ''"""

PREVIEW_ROWS_SQL = """
SELECT * FROM mail_archive ORDER BY msg_id LIMIT 20"""

SPLIT_TRAIN_TEST_SQL = """
SELECT msg_id,
       CASE WHEN ('0x' || substr(md5('100:' || msg_id), 1, 8))::UBIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM mail_archive"""

TOKENIZE_REGEX_SQL = """
SELECT msg_id, regexp_extract_all(lower(message), '[A-Za-z0-9_]+') AS tokens
FROM mail_archive WHERE message IS NOT NULL"""

REMOVE_STOP_WORDS_SQL = "WITH" + STOP_LIST_CTE + """
SELECT msg_id, list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                           lambda t: NOT list_contains(stop.words, t)) AS filtered
FROM mail_archive, stop WHERE message IS NOT NULL"""

REMOVE_CUSTOM_STOP_WORDS_SQL = """
WITH stop AS (SELECT coalesce(list(DISTINCT lower(word)), []) AS words FROM stop_words WHERE list_name = 'short')
SELECT msg_id, list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                           lambda t: NOT list_contains(stop.words, t)) AS filtered
FROM mail_archive, stop WHERE message IS NOT NULL"""

INDEX_LABELS_SQL = """
SELECT string_label, (row_number() OVER (ORDER BY count(*) DESC, string_label) - 1)::DOUBLE AS label,
       count(*)::BIGINT AS rows
FROM (SELECT regexp_replace(class, '[^A-Za-z0-9_]', '', 'g') AS string_label FROM mail_archive
      WHERE message IS NOT NULL AND message <> '' AND class IS NOT NULL)
GROUP BY string_label"""

FIT_VOCABULARY_SQL = "WITH" + VOCABULARY_CTE + """
SELECT term, idx, tf, df FROM vocab"""

COUNT_VECTORS_SQL = "WITH" + VOCABULARY_CTE + """,
all_rows AS (
  SELECT msg_id, unnest(list_filter(regexp_extract_all(lower(message), '[A-Za-z0-9_]+'),
                                    lambda t: NOT list_contains(stop.words, t))) AS term
  FROM mail_archive, stop WHERE message IS NOT NULL AND message <> '')
SELECT msg_id, term, idx, count(*)::BIGINT AS count
FROM all_rows JOIN vocab USING (term) GROUP BY msg_id, term, idx"""

TOP_TERMS_BY_CLASS_SQL = "WITH" + LABELLED_TOKENS_CTE + """
SELECT string_label, rank::INTEGER AS rank, term, count FROM (
  SELECT string_label, term, count(*)::BIGINT AS count,
         row_number() OVER (PARTITION BY string_label ORDER BY count(*) DESC, term) AS rank
  FROM (SELECT string_label, unnest(filtered) AS term FROM labelled)
  GROUP BY string_label, term)
WHERE rank <= 20"""
