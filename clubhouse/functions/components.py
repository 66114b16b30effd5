"""Connected components of an undirected graph held as a table of edges.

Every round hangs each node's larger neighbours, then its smaller ones, onto
the smallest node seen next to it (the large-star and small-star steps of
Kiveris et al., 2014). Components turn into stars after a number of rounds
that grows with the logarithm of their size, not with the longest chain, and
no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.session import fresh_dir


def _written(df: DataFrame) -> DataFrame:
    """Write and reread a table in the shared work folder, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another node;
    ``component`` is the smallest node reachable. Edges may repeat, run in
    either direction or join a node to itself; edges with a null end are
    ignored. Node values only need an order."""
    x, y = F.col(left), F.col(right)
    stars = _written(edges.filter(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        larger = stars.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = stars.unionByName(larger).groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _written(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = _written(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
