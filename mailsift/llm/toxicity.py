"""Toxicity scores from a counterfactual-regularised classifier.

The classifier looks at which words, and which word beginnings of three to
eight letters, a text contains anywhere; beginnings catch inflected forms.
It keeps every feature that clearly marks toxic texts, and always the
identity terms: names of groups of people.  These count as whole words only,
singular and plural alike, so that no beginning can stand in for them.  Every
labelled text that names a group also counts with the name swapped for each
other name of its kind and for a neutral word, and the fit is penalised for the
change in score.  So a group's name alone says nothing, even if it is frequent
in toxic rows.

Only the fit uses a bounded sample of labelled texts, in which copies of a text
count once.  Scores read whole texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.config import new_run_dir

# Names of groups by kind.  Swapping one for another must not change a score.
IDENTITY_TERMS = {
    "gender": ["women", "men", "woman", "man", "transgender", "nonbinary"],
    "religion": ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"],
    "origin": ["african", "asian", "european", "american", "mexican", "arab", "immigrant", "refugee"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "queer"],
    "ability": ["disabled", "blind", "deaf", "autistic"],
}

MAX_ROWS = 20_000
# A feature must be in this many toxic texts, and its share there must exceed its share in clean ones by so many standard errors.
LEAST_ROWS, LEAST_ERRORS = 3, 4.0
THRESHOLD = 0.3
SWAP_PENALTY, WEIGHT_PENALTY = 20.0, 0.0001

PREFIXES = range(3, 9)
# Texts whose features a task holds at a time.
TEXTS_AT_ONCE = 64
_WORDS = re.compile(r"[^\W\d_]+")


_NAMES = {form: term for terms in IDENTITY_TERMS.values() for term in terms for form in (term + "s", term)}


def word_features(words: Iterable[str]) -> set[str]:
    """Whole words (marked by a final ``$``) and their beginnings; of names of groups the singular alone."""
    names = {_NAMES[w] + "$" for w in words if w in _NAMES}
    others = [w for w in words if w not in _NAMES]
    return names | {w + "$" for w in others} | {w[:n] for w in others for n in PREFIXES if len(w) > n}


class ToxicityModel:
    """Weights of words and word beginnings; a text's score is a logistic function of their sum."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.heads = {feature.rstrip("$")[:PREFIXES[0]] for feature in weights}

    def score(self, text: str | None) -> float:
        words = {w for w in set(_WORDS.findall((text or "").lower())) if w[:PREFIXES[0]] in self.heads}
        total = self.bias + sum(self.weights[f] for f in word_features(words) & self.weights.keys())
        return float(1 / (1 + np.exp(-total)))

    def column(self, text: Column) -> Column:
        """The score of a text column, null counting as empty."""
        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return texts.map(self.score).astype("float64")

        return scores(F.coalesce(text, F.lit("")))


def fit_weights(rows: list[tuple[int, list[int]]], features: list[str],
                steps: int = 400, rate: float = 0.1) -> ToxicityModel:
    """Logistic regression on feature presence with a penalty on score changes under identity swaps.

    A swap of term a for b changes a linear score by the difference of their
    weights, and for a neutral word by a's weight; each counts as often as
    rows contain a.
    """
    y = np.array([toxic for toxic, _ in rows], np.float64)
    row = np.repeat(np.arange(len(rows)), [len(present) for _, present in rows])
    column = np.fromiter((i for _, present in rows for i in present), np.int64, len(row))
    share = np.bincount(column, minlength=len(features)) / len(y)
    at = {feature: i for i, feature in enumerate(features)}
    swaps = [(at[a + "$"], at[b + "$"]) for terms in IDENTITY_TERMS.values() for a in terms for b in terms if a != b]
    a, b = np.array(swaps).T
    named = share[a]
    alone = np.array(sorted(set(a)))

    w, bias = np.zeros(len(features)), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(np.bincount(row, w[column], len(y)) + bias))) - y
        slope = np.bincount(column, error[row], len(features)) / len(y) + WEIGHT_PENALTY * w
        change = 2 * SWAP_PENALTY * named * (w[a] - w[b])
        np.add.at(slope, a, change)
        np.add.at(slope, b, -change)
        slope[alone] += 2 * SWAP_PENALTY * share[alone] * w[alone]
        both = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * both, 0.99 * second + 0.01 * both ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    return ToxicityModel({f: float(v) for f, v in zip(features, w, strict=True)}, bias)


def _features_of(kept: frozenset[str] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The features of each text, or those of them in ``kept``.  A few texts at a time, as one has thousands."""
    def found(text: str) -> list[str]:
        features = word_features(set(_WORDS.findall(text.lower())))
        return sorted(features if kept is None else features & kept)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                features = pa.array((found(text.as_py()) for text in part.column(1)), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column(0), features], ["toxic", "features"])

    return extract


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                 max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` distinct texts of ``labelled``, chosen by their hash.

    A text with several labels has the one that most of its rows have.  Rows
    without a label are left out, and a null text counts as empty.  Without any
    toxic or any clean row there is nothing to learn: the score is then the
    share of toxic texts, or 0 for an empty table.
    """
    texts = (labelled.where(F.col(label_column).isNotNull())
             .select(F.col(label_column).cast("int").alias("label"), F.coalesce(text_column, F.lit("")).alias("body")))
    hashed = texts.withColumn("hash", F.xxhash64("body"))
    chosen = _by_hash(hashed, max_rows).select("hash", "toxic")
    return _fit(hashed.groupBy("hash").agg(F.first("body").alias("text")).join(F.broadcast(chosen), "hash")
                .select("toxic", "text"))


def _by_hash(hashed: DataFrame, max_rows: int, *more: Column) -> DataFrame:
    """The first ``max_rows`` hashes of labelled texts, each with the label that most of its rows have."""
    return (hashed.groupBy("hash").agg(F.round(F.avg("label")).cast("int").alias("toxic"), *more)
            .orderBy("hash").limit(max_rows))


def _fit(texts: DataFrame) -> ToxicityModel:
    """Fit on all of ``texts`` (``toxic, text``), different ones that are few enough for the driver's memory."""
    spark = texts.sparkSession
    path = f"{new_run_dir(spark, 'toxicity')}/sample"
    texts.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    sample = spark.read.schema("toxic int, text string").parquet(path)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, 40.0 if toxic else -40.0)

    kind = "toxic int, features array<string>"
    marked = (sample.where("toxic = 1").mapInArrow(_features_of(None), kind)
              .select(F.explode("features").alias("feature")).groupBy("feature").count()
              .where(F.col("count") >= LEAST_ROWS))
    in_toxic = {row["feature"]: row["count"] for row in marked.collect()}
    in_clean = {row["feature"]: row["count"] for row in
                sample.where("toxic = 0").mapInArrow(_features_of(frozenset(in_toxic)), kind)
                .select(F.explode("features").alias("feature")).groupBy("feature").count().collect()}

    def errors(feature: str) -> float:
        a, b = in_toxic[feature], in_clean.get(feature, 0)
        share = (a + b + 1) / (toxic + clean + 2)
        return (a / toxic - b / clean) / (share * (1 - share) * (1 / toxic + 1 / clean)) ** 0.5

    clear = sorted(f for f in in_toxic if errors(f) >= LEAST_ERRORS)
    names = [term + "$" for terms in IDENTITY_TERMS.values() for term in terms]
    features = list(dict.fromkeys(names + clear))
    at = {feature: i for i, feature in enumerate(features)}
    rows = sample.mapInArrow(_features_of(frozenset(features)), kind).collect()
    return fit_weights([(row["toxic"], [at[f] for f in row["features"]]) for row in rows], features)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit: one id in four, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks, without the held-out ones.

    The texts are chosen by their hashes, one document for each, so the join that
    brings whole texts is bounded however many copies are labelled.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("toxic").alias("label")))
    texts = docs.select(F.col("doc_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("body"))
    hashes = texts.select("text_id", F.xxhash64("body").alias("hash"))
    chosen = _by_hash(hashes.join(known, F.col("text_id") == F.col("labelled_id")), max_rows,
                      F.min("labelled_id").alias("chosen_id"))
    return _fit(texts.join(F.broadcast(chosen), (F.col("text_id") == F.col("chosen_id")) & (F.xxhash64("body") == F.col("hash")))
                .select("toxic", F.col("body").alias("text")))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, from the whole text alone.

    Null and empty texts get the score of a text without known words.
    Repeated rows are scored each; other columns are ignored.
    """
    return (docs.select(F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out"),
                        model.column(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    spark.createDataFrame([(json.dumps({"weights": model.weights, "bias": model.bias}),)], "model string").write.text(path)


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    stored = json.loads(spark.read.text(path).first()[0])
    return ToxicityModel(stored["weights"], stored["bias"])
