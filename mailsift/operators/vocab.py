"""Vocabulary, count features, label index and term statistics.

Features are kept in long form ``(row, term, count)`` so they stay sparse,
join by term and aggregate with Spark's own operators; the MLlib path turns
the same vocabulary into a ``CountVectorizerModel`` when a vector is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from mailsift.functions.text import explode_terms

# Largest vocabulary the pipeline keeps, as Spark's CountVectorizer does by
# default.  It also bounds what a vocabulary broadcast can hold.
VOCAB_SIZE = 1 << 18
# Leading characters that tell equally frequent terms apart at the vocabulary's edge.
EDGE_CHARACTERS = 4
# Terms that a sketch of frequent terms keeps track of.
TRACKED_TERMS = 1 << 16
# Tasks that merge the sketches of all partitions before one merges theirs.
SKETCH_MERGERS = 32


def term_counts(tokens: DataFrame, key: str, tokens_col: str = "filtered") -> DataFrame:
    """Occurrences of each term per row: ``(key, term, count)``.

    A row's tokens live in one partition, so the grouping combines map-side
    and only distinct (row, term) pairs reach the shuffle.
    """
    return (explode_terms(tokens, [key], F.col(tokens_col))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("count")))


def term_stats(tokens: DataFrame, tokens_col: str = "filtered") -> DataFrame:
    """Total occurrences ``tf`` and number of rows ``df`` of every term.

    Each row emits one entry per token (counting towards ``tf``) and one per
    distinct token (counting towards ``df``) from a single explode, so no
    per-(row, term) table is built or shuffled: the partial aggregation
    leaves one row per distinct term per partition.
    """
    tokens_of = F.col(tokens_col)
    entries = F.concat(
        F.transform(tokens_of, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
        F.transform(F.array_distinct(tokens_of),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    return (tokens.select(F.explode_outer(entries).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy(F.col("e.term").alias("term"))
            .agg(F.sum("e.tf").cast("long").alias("tf"), F.sum("e.df").cast("long").alias("df")))


def _cut_off(groups: DataFrame, order: Column, size: int) -> Row | None:
    """The group, in ``order``, with which ``groups`` reach ``size`` rows in all; ``before`` counts those ahead of it.

    ``groups`` is a histogram: its rows are few, however many rows it counts.
    """
    running = F.sum("count").over(Window.orderBy(order))
    return (groups.withColumn("before", running - F.col("count"))
            .where((F.col("before") < size) & (F.col("before") + F.col("count") >= size)).first())


def fit_vocabulary(tokens: DataFrame, key: str = "msg_id", tokens_col: str = "filtered",
                   size: int = VOCAB_SIZE, edge_characters: int = EDGE_CHARACTERS) -> DataFrame:
    """The ``size`` most frequent terms with index, total and document counts.

    Ranked by total count descending, then term (code point order); the
    index is the 0-based rank.  ``key`` names the row identifier of
    ``tokens``; each row counts once towards a term's document frequency.

    A histogram of total counts finds the count at which the vocabulary is
    full.  Of the many terms that may have just this count, a histogram of
    their first ``edge_characters`` characters finds where to stop.  So only
    the vocabulary and the rest of one such group are ever ranked.
    """
    stats = term_stats(tokens, tokens_col).checkpoint(eager=True)
    top = stats
    full = _cut_off(stats.groupBy("tf").count(), F.desc("tf"), size)
    if full:
        head = F.substring("term", 1, edge_characters)
        edge = _cut_off(stats.where(F.col("tf") == full.tf).groupBy(head.alias("head")).count(), F.asc("head"),
                        size - full.before)
        top = stats.where((F.col("tf") > full.tf) | ((F.col("tf") == full.tf) & (head <= F.lit(edge.head))))
    rank = Window.orderBy(F.desc("tf"), F.asc("term"))
    return (top.select("term", (F.row_number().over(rank) - 1).cast("int").alias("idx"), "tf", "df")
            .where(F.col("idx") < size))


def count_vectors(tokens: DataFrame, vocabulary: DataFrame, key: str = "msg_id",
                  tokens_col: str = "filtered") -> DataFrame:
    """Sparse term counts over the vocabulary, one row per (row, vocabulary term).

    The vocabulary holds at most ``VOCAB_SIZE`` rows, so it is broadcast:
    tokens outside it are dropped before the aggregation and the token side
    is never shuffled for the join.  A row's tokens sit in one partition, so
    only its distinct vocabulary terms reach the shuffle.
    """
    vocab = F.broadcast(vocabulary.select("term", "idx"))
    return (explode_terms(tokens, [key], F.col(tokens_col))
            .join(vocab, "term")
            .groupBy(key, "term", "idx").agg(F.count(F.lit(1)).alias("count"))
            .select(key, "term", "idx", "count"))


def index_labels(labelled: DataFrame) -> DataFrame:
    """Number labels by falling frequency: most frequent 0, ties by label text."""
    counts = labelled.groupBy("string_label").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc("string_label"))
    return counts.select("string_label", (F.row_number().over(order) - 1).cast("double").alias("label"),
                         "rows")


def top_terms_by_class(tokens: DataFrame, k: int = 20, tokens_col: str = "filtered",
                       buckets: int | None = None) -> DataFrame:
    """The ``k`` most frequent terms of each label, ranked 1..k, ties by term.

    Counts are reduced to distinct (label, term) pairs first.  Ranking is
    two-phase so a label holding most of the data is not sorted in one
    task: terms are spread over ``buckets`` by a hash, each (label, bucket)
    keeps its own top ``k``, and the final ranking per label sees at most
    ``buckets * k`` candidates.  Every term lives in one bucket, so the
    result is exact.
    """
    buckets = buckets or tokens.sparkSession.sparkContext.defaultParallelism
    counts = (explode_terms(tokens, ["string_label"], F.col(tokens_col))
              .groupBy("string_label", "term").agg(F.count(F.lit(1)).alias("count")))
    by_count = [F.desc("count"), F.asc("term")]
    local = (counts.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
             .withColumn("local_rank", F.row_number().over(Window.partitionBy("string_label", "bucket").orderBy(*by_count)))
             .where(F.col("local_rank") <= k))
    order = Window.partitionBy("string_label").orderBy(*by_count)
    return (local.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("string_label", "rank", "term", "count"))


def approx_top_terms(tokens: DataFrame, k: int = 100, tokens_col: str = "filtered") -> DataFrame:
    """About the ``k`` most frequent terms with their estimated counts.

    One scan: each partition ships a sketch of at most ``TRACKED_TERMS``
    terms.  ``SKETCH_MERGERS`` tasks merge these, and the last one only their
    results, however many partitions there are.  Counts are off by less
    than 5 in ``TRACKED_TERMS`` of all tokens, far below a thousandth.
    """
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGERS)).alias("part")
    return (explode_terms(tokens.select(part, F.col(tokens_col).alias("tokens")), ["part"], F.col("tokens"))
            .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS})").alias("sketch"))
            .groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_TERMS})").alias("sketch"))
            .select(F.expr(f"inline(approx_top_k_estimate(sketch, {int(k)}))").alias("term", "count")))


def approx_distinct_terms(tokens: DataFrame, relative_sd: float = 0.01,
                          tokens_col: str = "filtered") -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per label.

    A 1% relative standard deviation keeps the estimate within 5% of the
    exact count with overwhelming probability; each partition ships one
    fixed-size sketch per label instead of its terms.  Each row feeds only
    its distinct terms to the sketch, which does not change the count.
    """
    return (tokens.select("string_label", F.explode_outer(F.array_distinct(F.col(tokens_col))).alias("term"))
            .groupBy("string_label")
            .agg(F.approx_count_distinct("term", relative_sd).cast("long").alias("terms")))
