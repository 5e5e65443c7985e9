"""Mix a corpus to target shares of tokens by source, language and topic.

Tokens are counted per cell, one cell for each source, language and topic
that occur together.  A stated share of all tokens is to stay.  Iterative
proportional fitting scales what each cell keeps to each list of target shares
in turn until all are met, and no cell keeps more than it has: a group too
small for its target stays whole, and the others make up for it.  So rare
groups don't change how much of the corpus stays.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.config import checkpoint_root, new_run_dir
from mailsift.llm.topics import UNSPACED, counted_topics, fit_counted_topics, with_word_counts

MARGINS = ("source", "lang", "topic")
# Targets are the corpus's own shares to this power: below 1, large groups shrink and small ones grow.
FLATTENING = 0.9
# The share of the corpus's tokens that stays in the flattened mix.
KEPT_SHARE = 0.6
MAX_ROUNDS = 50
TOLERANCE = 0.001

LONGEST_WORD = 16


def token_estimate(text: Column) -> Column:
    """Words of a text, at least 1; null counts as empty.

    Each character of a script without blanks is a word, and other text has
    at least one in ``LONGEST_WORD`` characters.
    """
    text = F.coalesce(text, F.lit(""))
    solid = text
    for blank in " \n\t":
        solid = F.replace(solid, F.lit(blank), F.lit(""))
    unspaced = F.when(F.octet_length(text) > F.length(text), F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", ""))).otherwise(0)
    spaced = F.greatest(F.length(text) - F.length(solid) + 1, F.ceil((F.length(text) - unspaced) / LONGEST_WORD))
    return (unspaced + spaced).cast("int")


def flattened_shares(cells: DataFrame, margin: str, power: float = FLATTENING) -> DataFrame:
    """Target shares for one margin: its token shares to ``power``, summing to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raw"))
    total = sums.agg(F.sum("raw").alias("all"))
    return sums.crossJoin(F.broadcast(total)).select(margin, (F.col("raw") / F.col("all")).alias("target"))


def nested_shares(cells: DataFrame, margin: str, outer: str, power: float = FLATTENING) -> DataFrame:
    """Target shares for a margin whose values each lie within one value of ``outer``.

    They are flattened within it, so that they add up to its own target.
    """
    inner = cells.groupBy(outer, margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raw"))
    part = F.col("raw") / F.sum("raw").over(Window.partitionBy(outer))
    outers = flattened_shares(cells, outer, power).select(F.col(outer).alias("value"), "target")
    inner = inner.withColumn("part", part)
    return (inner.join(outers, inner[outer].eqNullSafe(outers["value"]))
            .groupBy(margin).agg(F.sum(F.col("part") * F.col("target")).alias("target")))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def reachable_targets(cells: DataFrame, margins: list[str], share: float | None) -> tuple[DataFrame, float]:
    """Turn the target shares in ``cells`` into tokens to keep; also returns their total.

    The total is ``share`` of all tokens, or without it the most at which every target
    can be met.  A value with fewer tokens than its target keeps all, and
    the rest of its target goes to the others in proportion to theirs.
    """
    values = [cells.groupBy(margin).agg(F.sum("tokens").alias("size"), F.first(f"{margin}_target").alias("target"))
              .select(F.lit(margin).alias("margin"), "size", "target") for margin in margins]
    sizes = values[0]
    for more in values[1:]:
        sizes = sizes.unionByName(more)
    wanted = F.col("target") > 0
    sums = sizes.groupBy("margin").agg(
        F.sum("size").alias("all"), F.sum("target").alias("targets"), F.sum(F.when(wanted, F.col("size"))).alias("usable"),
        F.min(F.when(wanted, F.col("size") / F.col("target"))).alias("least")).collect()
    if not sums or any(row["usable"] is None for row in sums):
        scales, total = dict.fromkeys(margins, 0.0), 0.0
    else:
        total = float(min(min(row["usable"], row["least"] * row["targets"] if share is None else share * row["all"])
                          for row in sums))
        scales = {row["margin"]: total / row["targets"] for row in sums}
    growing = total > 0
    while growing:
        scale = F.create_map(*[F.lit(x) for pair in scales.items() for x in pair])[F.col("margin")]
        full = F.col("size") <= F.col("target") * scale
        left = sizes.groupBy("margin").agg(F.sum(F.when(full, F.col("size")).otherwise(0)).alias("full"),
                                           F.sum(F.when(full, 0.0).otherwise(F.col("target"))).alias("open")).collect()
        higher = {row["margin"]: (total - row["full"]) / row["open"] for row in left if row["open"] > 0}
        growing = any(value > scales[margin] * (1 + 1e-9) for margin, value in higher.items())
        scales |= {margin: max(value, scales[margin]) for margin, value in higher.items()}
    for margin in margins:
        size = F.sum("tokens").over(Window.partitionBy(margin))
        cells = cells.withColumn(f"{margin}_target", F.least(size, F.col(f"{margin}_target") * scales[margin]))
    return cells, total


def rake(cells: DataFrame, targets: dict[str, DataFrame], share: float | None = None, max_rounds: int = MAX_ROUNDS,
         tolerance: float = TOLERANCE) -> DataFrame:
    """How many ``tokens`` of each cell stay so that every margin has its target shares; adds ``kept``.

    ``targets`` has ``(margin, target)`` for each margin; a value without a
    target keeps nothing.  It stops when every margin is within ``tolerance`` of
    its targets, or after ``max_rounds`` where targets contradict each other.
    """
    run = new_run_dir(cells.sparkSession, "mixing")
    for margin, target in targets.items():
        wanted = target.select(F.col(margin).alias("value"), F.col("target").cast("double").alias(f"{margin}_target"))
        cells = (cells.join(wanted, cells[margin].eqNullSafe(wanted["value"]), "left").drop("value")
                 .fillna(0.0, [f"{margin}_target"]))
    cells, total = reachable_targets(_stored(cells, f"{run}/targets"), list(targets), share)
    cells = cells.withColumn("kept", F.col("tokens").cast("double"))
    for step in range(max_rounds):
        for margin in targets:
            held = F.sum("kept").over(Window.partitionBy(margin))
            cells = cells.withColumn("kept", F.when(held > 0, F.least("tokens", F.col("kept") * F.col(f"{margin}_target") / held))
                                     .otherwise(0.0))
        cells = _stored(cells, f"{run}/{step}")
        off = [cells.groupBy(margin).agg(F.abs(F.sum("kept") - F.first(f"{margin}_target")).alias("off"))
               .agg(F.max("off").alias("off")) for margin in targets]
        worst = off[0]
        for more in off[1:]:
            worst = worst.unionByName(more)
        if (worst.agg(F.max("off")).first()[0] or 0) <= tolerance * total:
            break
    return cells


def sampling_rates(cells: DataFrame, targets: dict[str, DataFrame] | None = None, share: float | None = None) -> DataFrame:
    """The chance of staying, ``probability``, for every cell: ``source, lang, topic`` and its ``tokens``."""
    cells = _stored(cells, f"{new_run_dir(cells.sparkSession, 'mixing')}/cells")
    if not targets:
        targets = {"source": flattened_shares(cells, "source"), "lang": flattened_shares(cells, "lang"),
                   "topic": nested_shares(cells, "topic", "lang")}
        share = KEPT_SHARE if share is None else share
    return rake(cells, targets, share).select(*MARGINS, (F.col("kept") / F.col("tokens")).alias("probability"))


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 11,
                  share: float | None = None, topic: Column | None = None) -> DataFrame:
    """Every row of ``docs`` with ``mix``: its ``topic``, ``tokens``, ``probability`` and whether it is ``sampled``.

    About ``share`` of all tokens are sampled.  Without ``targets`` the corpus's
    own shares are flattened, and ``share`` is ``KEPT_SHARE`` if not given; with
    them, it is then the most at which all targets can be met.  ``topic`` is a
    column of ``docs`` to use; without it, topics are clusters of words within
    each language, such as ``en-3``.  Null sources and languages are values of their
    own; a null text has one token.  The draw is a hash of ``doc_id``, so repeated
    rows get the same answer.  An empty table stays empty.  All columns of
    ``docs`` stay as they are, except one named ``mix``, which is replaced.

    Words are cut and counted once, into a checkpoint from which topics are found
    and given.  Rows are written with topic and length, and later steps read only
    these.
    """
    kept = [c for c in docs.columns if c != "mix"]
    if topic is None:
        checkpoint_root(docs.sparkSession)
        counted = with_word_counts(docs, F.col("text")).checkpoint(eager=True)
        found = counted_topics(counted, fit_counted_topics(counted))
        topic = F.concat_ws("-", F.col("row.lang"), F.col("topic"))
    else:
        found = docs.select(F.struct(*docs.columns).alias("row"), topic.alias("topic"))
        topic = F.col("topic")
    cell = F.struct(F.col("row.source").alias("source"), F.col("row.lang").alias("lang"), topic.alias("topic"))
    marked = _stored(found.select(*[F.col("row")[c].alias(c) for c in kept], F.struct(
        cell.alias("cell"), token_estimate(F.col("row.text")).alias("tokens")).alias("mix")),
        f"{new_run_dir(docs.sparkSession, 'mixing')}/rows")

    cells = marked.groupBy("mix.cell").agg(F.sum("mix.tokens").alias("tokens")).select("cell.*", "tokens")
    rates = sampling_rates(cells, targets, share).select(F.struct(*MARGINS).alias("cell"), F.col("probability").alias("chance"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    joined = marked.join(rates, marked["mix.cell"].eqNullSafe(rates["cell"]), "left")
    mix = F.struct(marked["mix.cell.topic"].alias("topic"), marked["mix.tokens"].alias("tokens"),
                   rates["chance"].alias("probability"), (draw < rates["chance"]).alias("sampled"))
    return joined.select(*[marked[c] for c in kept], mix.alias("mix"))
