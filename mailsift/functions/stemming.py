"""Arrow-batched UDFs that apply the Porter stemmer to Spark columns.

Stemming is the one step Spark has no built-in for.  The UDFs work on whole
Arrow batches and memoize stems per Python worker, so a word repeated across
a batch is stemmed once.  They are created on first use, because a UDF can
only be defined once a Spark session exists.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.porter import stem


def _stem_series(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem(w))


def _stem_join_series(tokens: pd.Series) -> pd.Series:
    return tokens.map(lambda ts: None if ts is None else " ".join(stem(t) for t in ts))


@cache
def _udfs():
    return (F.pandas_udf(_stem_series, "string"), F.pandas_udf(_stem_join_series, "string"))


def stem_word(word: Column) -> Column:
    """Porter stem of each word."""
    return _udfs()[0](word)


def stem_and_join(tokens: Column) -> Column:
    """Stem every token of an ``array<string>`` and join them by one space.

    Order and repeats are kept; an empty array gives the empty string.
    """
    return _udfs()[1](tokens)



def register_sql_functions(spark) -> list[str]:
    """Register the stemming UDFs for SQL queries and return their names.

    ``porter_stem(word)`` stems one word; ``stem_join(tokens)`` stems every
    token of an array and joins them by one space.  Both are Arrow-batched
    and compose with Spark's own functions, for example
    ``stem_join(filter(split(lower(message), '\\s+'), t -> length(t) > 2))``.
    """
    stem_one, stem_all = _udfs()
    spark.udf.register("porter_stem", stem_one)
    spark.udf.register("stem_join", stem_all)
    return ["porter_stem", "stem_join"]
