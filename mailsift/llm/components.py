"""Connected components of a table of links, without gathering them anywhere.

Alternates two steps until the links stop changing.  Each replaces links by
links to the smallest neighbour: first for larger neighbours, then for
smaller ones.  What is left is one star per component around its smallest id.
The links of a busy id are spread by the join, never collected into a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.config import new_run_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id that has a link to another; the component is its smallest id.

    Links with a null end and links of an id to itself count for nothing.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    stars = _directed(links.select(F.col(a).alias("u"), F.col(b).alias("v")))
    before, step = None, 0
    while True:
        path = f"{run}/{step}"
        stars.write.parquet(path)
        stars = spark.read.schema("u long, v long").parquet(path)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before, step = now, step + 1
        stars = _to_smaller(_to_larger(stars))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where("u != v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _to_larger(stars: DataFrame) -> DataFrame:
    """Every larger neighbour of an id links to the id's smallest neighbour, or to the id if that is smaller."""
    smallest = stars.groupBy("u").agg(F.min("v").alias("low"))
    return _directed(stars.select(F.col("v").alias("mid"), F.col("u").alias("far"))
                     .join(smallest.withColumnRenamed("u", "mid"), "mid", "left")
                     .select(F.col("far").alias("u"), F.coalesce("low", "mid").alias("v")))


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Every smaller neighbour of an id, and the id itself, link to the smallest of them."""
    smallest = stars.groupBy("u").agg(F.min("v").alias("low"))
    return _directed(stars.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .unionByName(smallest.select("u", F.col("low").alias("v"))))
