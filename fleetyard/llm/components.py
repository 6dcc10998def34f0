"""Connected components of a large graph by joins, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

ROWS_PER_TASK = 1_000_000


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the (a, b) links; the root is the smallest node reachable.

    Alternates two steps until nothing changes: hook every larger neighbour of a
    node to the smallest one around, then every smaller neighbour. Both keep the
    components and end in stars around the smallest nodes, after about log(n)
    rounds. A round uses as many tasks as its links need, since a few links spread
    over many shuffle partitions cost far more than they hold. Each round is written to ``folder`` (on shared storage), so a lost
    executor costs one round at most. Links of a node with itself count as a node
    without partners; NULL ends are left out.
    """
    spark = links.sparkSession
    start = links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    start.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().write.parquet(f"{folder}/round=0")
    edges, done = spark.read.parquet(f"{folder}/round=0"), 0
    before = _summary(edges)
    while True:
        done += 1
        tasks = before[0] // ROWS_PER_TASK + 1
        larger = _hook_larger(edges).coalesce(tasks)
        _hook_smaller(larger).distinct().coalesce(tasks).write.parquet(f"{folder}/round={done}")
        edges = spark.read.parquet(f"{folder}/round={done}")
        now = _summary(edges)
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    """Number and checksum of the links; equal ones mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v"), F.col("u")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where("v >= u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return larger.union(smallest.select("u", F.col("m").alias("v")))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    down = edges.where("v <= u")
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    return (down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", F.col("m").alias("v"))))
