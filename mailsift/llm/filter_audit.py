"""What each quality filter removes, for every order in which the filters could run.

Documents are counted by source and by which filters they fail.  The counts of
a source form a tensor with one axis of length 2 (pass, fail) for each filter.
Every figure of every step is a contraction of it: along each axis it takes
the passing documents, the failing ones or all, so no order of filters ever
reads the documents again.

The filters: A too few words, B few different words, C many capitals, D code
or markup characters, E a text that an earlier document already has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from mailsift.config import new_run_dir

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
MARKS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MEASURES = ["docs", "good", "toxic"]
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
RESULT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]


def failed_filters(text: bytes) -> int:
    """The filters A to D that UTF-8 ``text`` fails, as bits from 16 (A) down to 2 (D)."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    code_points = len(text.decode())
    return ((len(words) < LEAST_WORDS) << 4 | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 3
            | (100 * capitals > MOST_CAPITALS_PERCENT * code_points) << 2 | (len(text) != len(text.translate(None, MARKS))) << 1)


@F.arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    return pa.array(map(failed_filters, texts.cast(pa.binary()).to_pylist()), pa.int32())


def _selections(before: tuple, here: tuple, after: tuple) -> list[np.ndarray]:
    """For each filter's axis, what each step of each order takes of it, by where the filter stands."""
    return [np.array([before if order.index(name) < step else here if order.index(name) == step else after
                      for order, step in STEPS]) for name in FILTERS]


def _contract(counts: np.ndarray, selections: list[np.ndarray]) -> np.ndarray:
    """Measures by step from a tensor of measures by passed and failed filters."""
    return np.einsum("mabcde,ka,kb,kc,kd,ke->mk", counts, *selections, optimize=True)


def interactions(counts: np.ndarray) -> np.ndarray:
    """The figures, one row per order and step, of one part's counts (measures x 2 x 2 x 2 x 2 x 2)."""
    kept = _contract(counts, _selections(PASS, PASS, ALL))[0]
    removed, good_lost, toxic_lost = _contract(counts, _selections(PASS, FAIL, ALL))
    fails = _contract(counts, _selections(ALL, FAIL, ALL))[0]
    alone = _contract(counts, _selections(PASS, FAIL, PASS))[0]
    here = np.array([FILTERS.index(order[step]) for order, step in STEPS])
    over_orders = np.zeros(len(FILTERS), np.int64)
    np.add.at(over_orders, here, removed)
    return np.stack([kept, removed, fails - removed, alone, good_lost, toxic_lost, over_orders[here]], axis=1)


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders, steps = pa.array([order for order, _ in STEPS]), pa.array([step + 1 for _, step in STEPS], pa.int32())
    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = np.zeros((len(MEASURES), 2 ** len(FILTERS)), np.int64)
            for cell in cells:
                counts[:, cell["failed"]] = [cell[name] for name in MEASURES]
            figures = interactions(counts.reshape(len(MEASURES), *[2] * len(FILTERS)))
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(STEPS)), orders, steps, *map(pa.array, figures.T)],
                                             ["part", "filter_order", "step", *FIGURES])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley`` per source, order and step.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality,
    toxic``.  Null texts and sources count as empty.  A document fails E if a
    smaller id has the same text; rows without an id neither fail it nor make
    others fail, and rows that repeat an id and its text are decided alike.  A
    document with several labels counts as good, or toxic, if any label says so.
    An empty table gives no rows.

    Copies are told by the smallest id of each text, joined back on text and
    id, so that a text that fills a third of the corpus isn't a hot key.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'filter-audit')}/failed"
    text = F.coalesce(F.col("text"), F.lit(""))
    (docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                 F.unhex(F.sha2(text, 256)).alias("digest"), _failed(text).alias("failed"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
             .withColumn("is_first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    copied = (F.col("doc_id").isNotNull() & F.col("is_first").isNull()).cast("int")
    cells = (rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
             .groupBy("part", F.col("failed").bitwiseOR(copied).alias("failed"))
             .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return (cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
            .mapInArrow(_audit, RESULT_SCHEMA))
