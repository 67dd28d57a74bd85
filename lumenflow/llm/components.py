"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.operators.joins import look_up
from lumenflow.session import new_run_dir


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a`` and ``b``) can reach, as ``id`` and ``component``.

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star around its smallest
    node. That takes about as many rounds as the logarithm of the longest chain. Rounds are
    written to the shared folder, so a lost executor costs one round at most. Loops and
    repeated edges do no harm; nodes without an edge do not appear. A node with a large part of all
    edges is no hot key.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, name)
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs, before, turn = edges.where("a <> b").select(high, low).distinct(), None, 0
    while True:
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/{turn}")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before, turn = now, turn + 1
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n_rows"))
        pairs = look_up(both.where("b > a"), least, "a", 2 * now[0]).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        pairs.write.parquet(f"{folder}/{turn}-large")
        pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/{turn}-large")
        least = pairs.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n_rows"))
        pairs = (look_up(pairs, least, "a", now[0]).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).distinct())
    return pairs.toDF("id", "component").union(pairs.select("b", "b").distinct())
