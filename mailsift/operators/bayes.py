"""Multinomial naive Bayes in closed form, as grouped aggregations.

With N training rows, N_c of class c, K classes, a vocabulary of V terms,
n_ct occurrences of term t in class c and n_c their sum over the vocabulary,
class c scores

    ln((N_c + a) / (N + K a)) + sum_t x_t ln((n_ct + a) / (n_c + V a))

for smoothing a.  Fitting is two aggregations (rows per class, counts per
class and term).  Scoring uses

    sum_t x_t ln((n_ct + a)/(n_c + V a)) = sum_{t: n_ct > 0} x_t ln((n_ct + a)/a)
                                           + L ln(a / (n_c + V a))

where L is the row's number of vocabulary tokens.  Scoring looks each token
up in a term-keyed table of these per-class weights and sums per row; the
dense K x V table of log likelihoods is produced only when asked for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.text import explode_terms

# Up to this many classes, scoring keeps one column of weights for each; with
# more, it keeps one row for each class that shares a term with a message.
WIDE_CLASSES = 200


@dataclass
class NaiveBayesModel:
    """A fitted model: per-class constants and sparse per-term weights."""

    classes: DataFrame        # string_label, docs, log_prior, log_norm, label
    term_weights: DataFrame   # string_label, term, count, log_ratio (only count > 0)
    vocabulary: DataFrame     # term, idx, ...
    vocab_size: int
    smoothing: float
    # [(string_label, log_prior, log_norm, label)] ordered by label; None above WIDE_CLASSES
    class_rows: list | None

    def log_probabilities(self) -> DataFrame:
        """One row per class (term null, the log prior) and per class and
        vocabulary term (log likelihood), zero counts included."""
        a = self.smoothing
        dense = (self.classes.select("string_label", "log_norm")
                 .crossJoin(F.broadcast(self.vocabulary.select("term")))
                 .join(self.term_weights.select("string_label", "term", "count"),
                       ["string_label", "term"], "left")
                 .select("string_label", "term",
                         (F.log(F.coalesce(F.col("count"), F.lit(0)) + a) - F.col("log_norm")).alias("log_prob")))
        priors = self.classes.select("string_label", F.lit(None).cast("string").alias("term"),
                                     F.col("log_prior").alias("log_prob"))
        return priors.unionByName(dense)


def short_class_list(classes: DataFrame) -> list | None:
    """The classes in label order, or nothing if there are more than ``WIDE_CLASSES``."""
    rows = classes.orderBy("label").limit(WIDE_CLASSES + 1).collect()
    return [(r.string_label, r.log_prior, r.log_norm, r.label) for r in rows] if len(rows) <= WIDE_CLASSES else None


def fit_naive_bayes(train_tokens: DataFrame, vocabulary: DataFrame, label_index: DataFrame,
                    tokens_col: str = "filtered", smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on training rows with ``string_label`` and token arrays.

    Class-term counts come from one explode of (label, token) restricted to
    the vocabulary (at most ``VOCAB_SIZE`` rows, broadcast), aggregated
    map-side; no per-row join is needed.  ``label_index`` (string_label,
    label) orders classes for tie-breaking.
    """
    a = smoothing
    vocab_size = vocabulary.count()
    docs = train_tokens.groupBy("string_label").agg(F.count(F.lit(1)).alias("docs"))
    term_class = (explode_terms(train_tokens, ["string_label"], F.col(tokens_col))
                  .join(F.broadcast(vocabulary.select("term")), "term", "left_semi")
                  .groupBy("string_label", "term").agg(F.count(F.lit(1)).alias("count")))
    token_totals = term_class.groupBy("string_label").agg(F.sum("count").alias("tokens"))
    everything = Window.partitionBy(F.lit(1))
    classes = (docs.join(token_totals, "string_label", "left")
               .join(label_index.select("string_label", "label"), "string_label")
               .withColumn("n", F.sum("docs").over(everything))
               .withColumn("k", F.count(F.lit(1)).over(everything))
               .select("string_label", "docs", "label",
                       F.log((F.col("docs") + a) / (F.col("n") + F.col("k") * a)).alias("log_prior"),
                       F.log(F.coalesce(F.col("tokens"), F.lit(0)) + vocab_size * a).alias("log_norm")))
    class_rows = short_class_list(classes)
    if class_rows is None:
        classes, term_class = classes.checkpoint(), term_class.checkpoint()
    term_weights = term_class.select("string_label", "term", "count",
                                     F.log((F.col("count") + a) / a).alias("log_ratio"))
    return NaiveBayesModel(classes, term_weights, vocabulary, vocab_size, a, class_rows)


# A weight table larger than this is joined by a shuffle instead of being
# broadcast to every task.
BROADCAST_BYTES = 256 << 20


def weight_table(model: NaiveBayesModel) -> DataFrame:
    """One row per vocabulary term with an array of per-class weights.

    Entry i is ``ln((n_ct + a) / a)`` for the i-th class of ``class_rows``
    (0 where the class never saw the term); the last entry is 1, so summing
    it counts the row's vocabulary tokens.
    """
    labels = [c[0] for c in model.class_rows]
    wide = (model.term_weights.groupBy("term")
            .agg(*[F.max(F.when(F.col("string_label") == c, F.col("log_ratio"))).alias(f"_w{i}")
                   for i, c in enumerate(labels)]))
    weights = [F.coalesce(F.col(f"_w{i}"), F.lit(0.0)) for i in range(len(labels))]
    return (model.vocabulary.select("term").join(wide, "term", "left")
            .select("term", F.array(*weights, F.lit(1.0)).alias("weights")))


def score(model: NaiveBayesModel, rows: DataFrame, key: str = "msg_id", tokens_col: str = "filtered",
          weights: DataFrame | None = None) -> DataFrame:
    """Predict the top class of each row of ``rows`` with its probability.

    Each token is looked up in the per-term weight table (broadcast when
    its size, terms times classes, allows) and the weights are summed per
    row in one aggregation.  A row's tokens sit in one partition, so the
    partial aggregation leaves one row per message and class sum to
    shuffle.  Rows without vocabulary terms score their priors.  Ties go
    to the class with the lower label index.  Returns the columns of
    ``rows`` other than ``tokens_col`` (``key`` must identify a row) plus
    ``prediction``, ``prediction_label`` and ``probability``.  ``weights`` is
    the model's :func:`weight_table` if it is stored already; models of many
    classes have none.
    """
    if model.class_rows is None:
        return score_many_classes(model, rows, tokens_col)
    a = model.smoothing
    k = len(model.class_rows)
    weights = weight_table(model) if weights is None else weights
    if model.vocab_size * (k + 1) * 8 + model.vocab_size * 64 <= BROADCAST_BYTES:
        weights = F.broadcast(weights)
    carry = [c for c in rows.columns if c != tokens_col]
    terms = rows.select(*carry, F.explode_outer(tokens_col).alias("term"))
    sums = (terms.join(weights, "term", "left")
            .groupBy(*carry)
            .agg(*[F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"_s{i}") for i in range(k + 1)]))
    length = F.col(f"_s{k}")
    scores = F.array(*[F.struct(
        (F.lit(prior) + length * F.lit(math.log(a) - norm) + F.col(f"_s{i}")).alias("score"),
        F.lit(-label).alias("neg_label"),
        F.lit(c).alias("c")) for i, (c, prior, norm, label) in enumerate(model.class_rows)])
    best = F.array_max(F.col("_scores"))
    return (sums.withColumn("_scores", scores)
            .select(*carry,
                    best["c"].alias("prediction"),
                    (-best["neg_label"]).alias("prediction_label"),
                    (1.0 / F.aggregate("_scores", F.lit(0.0),
                                       lambda acc, s: acc + F.exp(s["score"] - best["score"]))).alias("probability")))


def score_many_classes(model: NaiveBayesModel, rows: DataFrame, tokens_col: str = "filtered") -> DataFrame:
    """What :func:`score` returns, for any number of classes.

    A class that shares no term with a row scores by the row's length alone.
    So the best of all classes, and their sum, is worked out once for each length
    that occurs, over groups of classes with equal constants.  Only classes
    that share a term with a row get a score of their own for it, which is above
    what its length gives them.
    """
    log_a = F.lit(math.log(model.smoothing))
    carry = [c for c in rows.columns if c != tokens_col]
    known = F.broadcast(model.vocabulary.select("term", F.lit(1).alias("known")))
    counts = (rows.select(F.struct(*carry).alias("row"), F.explode_outer(tokens_col).alias("term"))
              .join(known, "term", "left")
              .groupBy("row", F.when(F.col("known") == 1, F.col("term")).alias("term"))
              .agg(F.count("known").alias("x")).checkpoint())
    lengths = counts.groupBy("row").agg(F.sum("x").alias("length"))

    by_length = F.col("log_prior") + F.col("length") * (log_a - F.col("log_norm"))
    alike = (model.classes.groupBy("log_prior", "log_norm")
             .agg(F.count(F.lit(1)).alias("classes"), F.max(F.struct((-F.col("label")).alias("neg_label"),
                                                                     F.col("string_label").alias("c"))).alias("first")))
    scored = (lengths.select("length").distinct().crossJoin(alike)
              .select("length", "classes", F.struct(by_length.alias("score"), "first.neg_label", "first.c").alias("s")))
    bases = (scored.withColumn("base", F.max("s").over(Window.partitionBy("length")))
             .groupBy("length", "base")
             .agg(F.sum(F.col("classes") * F.exp(F.col("s.score") - F.col("base.score"))).alias("base_sum")))

    gains = (counts.join(model.term_weights, "term").groupBy("row", "string_label")
             .agg(F.sum(F.col("x") * F.col("log_ratio")).alias("gain"))
             .join(model.classes.select("string_label", "log_prior", "log_norm", "label"), "string_label"))
    touched = (lengths.join(bases, "length").join(gains, "row", "left")
               .withColumn("plain", by_length)
               .withColumn("s", F.when(F.col("gain").isNotNull(), F.struct(
                   (F.col("plain") + F.col("gain")).alias("score"), (-F.col("label")).alias("neg_label"),
                   F.col("string_label").alias("c")))))
    best = F.array_max(F.array("base", F.max("s").over(Window.partitionBy("row"))))
    above = F.exp(F.col("s.score") - F.col("best.score")) - F.exp(F.col("plain") - F.col("best.score"))
    return (touched.withColumn("best", best).groupBy("row", "best")
            .agg((F.first("base_sum") * F.exp(F.first("base.score") - F.col("best.score"))
                  + F.coalesce(F.sum(above), F.lit(0.0))).alias("all"))
            .select("row.*", F.col("best.c").alias("prediction"), (-F.col("best.neg_label")).alias("prediction_label"),
                    (1.0 / F.col("all")).alias("probability")))


def save_model(model: NaiveBayesModel, path: str) -> None:
    """Write the model's tables (classes, term weights, vocabulary) under ``path``."""
    spark = model.classes.sparkSession
    model.classes.write.mode("overwrite").parquet(f"{path}/classes")
    model.term_weights.write.mode("overwrite").parquet(f"{path}/term_weights")
    model.vocabulary.select("term", "idx").write.mode("overwrite").parquet(f"{path}/vocabulary")
    spark.createDataFrame([(int(model.vocab_size), float(model.smoothing))],
                          "vocab_size bigint, smoothing double").write.mode("overwrite").parquet(f"{path}/meta")


def load_model(spark, path: str) -> NaiveBayesModel:
    """Read a model written by :func:`save_model`."""
    meta = spark.read.parquet(f"{path}/meta").first()
    classes = spark.read.parquet(f"{path}/classes")
    return NaiveBayesModel(classes, spark.read.parquet(f"{path}/term_weights"),
                           spark.read.parquet(f"{path}/vocabulary"), int(meta.vocab_size), float(meta.smoothing),
                           short_class_list(classes))
