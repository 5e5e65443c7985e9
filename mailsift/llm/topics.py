"""Topics of texts: clusters of hashed word counts, fitted on every text.

Words that most texts share count little, and long texts no more than short
ones.  Everything runs in Spark's own operators and ML library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOPICS = 12
WORD_BUCKETS = 1 << 12
SEED = 7

# Characters of scripts that put no blanks between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def topic_words(text: Column) -> Column:
    """Lower-cased words between blanks, and each character of a script without blanks; null counts as empty."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for blank in "\n\t":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    apart = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, f"([{UNSPACED}])", " $1 ")).otherwise(text)
    return F.array_remove(F.split(apart, " "), "")


def _word_hashing() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS)


def with_word_counts(rows: DataFrame, text: Column) -> DataFrame:
    """``row``, a struct of all columns of ``rows``, and ``counts``, a vector of how often its hashed words occur."""
    words = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), topic_words(text).alias("words"))
    return _word_hashing().transform(words).drop("words")


def fit_topics(texts: DataFrame, topics: int = TOPICS) -> PipelineModel | None:
    """Find ``topics`` clusters among all ``texts`` (column ``text``); nothing if there are no rows."""
    return fit_counted_topics(with_word_counts(texts.select("text"), F.col("text")), topics)


def fit_counted_topics(counted: DataFrame, topics: int = TOPICS) -> PipelineModel | None:
    """What :func:`fit_topics` gives, from :func:`with_word_counts`; it reads them several times, so persist them."""
    if counted.isEmpty():
        return None
    stages = [IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="features"),
              KMeans(k=topics, seed=SEED, maxIter=10, featuresCol="features", predictionCol="topic")]
    return PipelineModel([_word_hashing(), *Pipeline(stages=stages).fit(counted.select("counts")).stages])


def with_topics(rows: DataFrame, text: Column, model: PipelineModel | None) -> DataFrame:
    """``row``, a struct of all columns of ``rows``, and its ``topic``: a number from 0."""
    return counted_topics(with_word_counts(rows, text), model)


def counted_topics(counted: DataFrame, model: PipelineModel | None) -> DataFrame:
    """What :func:`with_topics` gives, from :func:`with_word_counts`."""
    if model is None:
        return counted.select("row", F.lit(0).alias("topic"))
    return PipelineModel(model.stages[1:]).transform(counted).select("row", "topic")
