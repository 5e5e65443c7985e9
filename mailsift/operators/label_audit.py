"""Find labels that a model trained on other messages disagrees with.

Messages are dealt into folds by a hash of their text, so copies share one.
A two-class naive Bayes model scores each fold after learning the others.  One
table of term counts per fold serves all models: what a model learned is the
total less its own fold's counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
CLASSES = ("spam", "ham")


def text_fold(text: Column, folds: int = FOLDS) -> Column:
    """The fold of a text: the first 8 hex digits of its MD5, modulo ``folds``."""
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint"), F.lit(folds)).cast("int")


def _elsewhere(label: str, fold: int) -> Column:
    return F.coalesce(F.sum(F.when((F.col("string_label") == label) & (F.col("fold") != fold), F.col("n"))), F.lit(0))


def fold_models(terms: DataFrame, rows: DataFrame, folds: int = FOLDS) -> tuple[DataFrame, DataFrame]:
    """What the model of each fold adds to a row's log odds.

    ``terms`` has ``ratios`` by term, one for each fold: null where its model never
    saw the term.  ``constants`` has ``prior`` and ``per_token`` by fold.
    """
    learned = terms.where(F.col("string_label").isin(*CLASSES)).groupBy("term", "string_label", "fold").agg(F.sum("x").alias("n"))
    seen = learned.groupBy("term").agg(*[_elsewhere(label, fold).alias(f"{label}_{fold}")
                                         for fold in range(folds) for label in CLASSES]).checkpoint()
    ratios = seen.select("term", F.array(*[
        F.when(F.col(f"spam_{fold}") + F.col(f"ham_{fold}") > 0, F.log((F.col(f"spam_{fold}") + 1) / (F.col(f"ham_{fold}") + 1)))
        for fold in range(folds)]).alias("ratios"))
    sizes = reduce(DataFrame.unionByName, [
        seen.agg(F.lit(fold).alias("fold"), F.coalesce(F.sum(f"spam_{fold}"), F.lit(0)).alias("spam_tokens"),
                 F.coalesce(F.sum(f"ham_{fold}"), F.lit(0)).alias("ham_tokens"),
                 F.count_if(F.col(f"spam_{fold}") + F.col(f"ham_{fold}") > 0).alias("terms")) for fold in range(folds)])
    counted = rows.groupBy("string_label", "fold").agg(F.count(F.lit(1)).alias("n"))
    messages = counted.agg(F.array(*[F.log((_elsewhere("spam", fold) + 1) / (_elsewhere("ham", fold) + 1))
                                     for fold in range(folds)]).alias("priors"))
    constants = sizes.crossJoin(F.broadcast(messages)).select(
        "fold", F.expr("priors[fold]").alias("prior"),
        F.when(F.col("terms") > 0, F.log((F.col("spam_tokens") + F.col("terms")) / (F.col("ham_tokens") + F.col("terms"))))
        .otherwise(0.0).alias("per_token"))
    return ratios, constants


def doubtful_labels(rows: DataFrame, key: str = "msg_id", folds: int = FOLDS) -> DataFrame:
    """Rows whose ``string_label`` isn't what the other folds' model suggests, null labels included.

    ``rows`` has ``key``, ``string_label``, ``fold`` and ``filtered`` tokens.
    ``log_odds`` above 0 suggests spam.  Terms are summed as decimals, so that
    copies of a message get equal odds in whatever order they are added up.
    """
    carry = [key, "string_label", "fold"]
    terms = (rows.select(*carry, F.explode_outer("filtered").alias("term"))
             .groupBy(*carry, "term").agg(F.count("term").alias("x")).checkpoint())
    ratios, constants = fold_models(terms.where("term is not null"), rows, folds)
    ratio = F.expr("ratios[fold]")
    sums = (terms.join(ratios, "term", "left").groupBy(*carry)
            .agg(F.sum((F.col("x") * ratio.cast("decimal(18,15)")).cast("decimal(38,15)")).cast("double").alias("gain"),
                 F.sum(F.when(ratio.isNotNull(), F.col("x"))).alias("known")))
    odds = F.round(F.col("prior") + F.coalesce(F.col("gain") - F.col("known") * F.col("per_token"), F.lit(0.0)), 9)
    return (sums.join(F.broadcast(constants), "fold").withColumn("log_odds", odds)
            .withColumn("suggested", F.when(F.col("log_odds") > 0, "spam").otherwise("ham"))
            .where(~F.col("string_label").eqNullSafe(F.col("suggested")))
            .select(key, "string_label", "suggested", "log_odds"))
