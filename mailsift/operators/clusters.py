"""Groups of messages by their words alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms are hashed to this many features, which bounds a cluster's mean at 8 MB.
FEATURES = 1 << 20
# k-means can end in a poor optimum, so the best of several starts counts.
SEEDS = (1, 2, 3)


def cluster_tokens(tokens: DataFrame, keep: Sequence[str], k: int = 2, tokens_col: str = "filtered",
                   seeds: Sequence[int] = SEEDS) -> DataFrame:
    """``keep`` and the ``cluster`` (0 to k - 1) of every row that has tokens.

    Rows are compared by their term counts scaled to length 1, so rows with
    equal counts share a cluster.  No rows with tokens give an empty result.
    """
    counted = HashingTF(inputCol=tokens_col, outputCol="counts", numFeatures=FEATURES).transform(
        tokens.where(F.size(tokens_col) > 0))
    vectors = (Normalizer(inputCol="counts", outputCol="features").transform(counted)
               .select(*keep, "features").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if vectors.isEmpty():
            return vectors.select(*keep, F.lit(0).alias("cluster"))
        models = [KMeans(k=k, seed=seed, maxIter=40, predictionCol="cluster").fit(vectors) for seed in seeds]
        best = min(models, key=lambda model: model.summary.trainingCost)
        return best.transform(vectors).select(*keep, "cluster")
    finally:
        vectors.unpersist()
