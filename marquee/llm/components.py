"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import job_folder


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step that hangs each node's neighbours on its smallest neighbour.

    The large step moves the neighbours above a node, the small step those
    below it; together they keep components whole and shorten all paths.
    """
    if large:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:  # every link from its larger end
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = links.join(low, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    near = moved.select(F.inline(F.array(
        F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        F.struct(F.col("a"), F.col("low").alias("b")),
    )))
    return near.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, component).

    ``links`` has two columns of node numbers, ``a`` and ``b``. Alternating
    large and small star steps turn every component into one star around its
    smallest node in a number of rounds that grows with the logarithm of its
    diameter. Each round is written to the shared folder, so no lineage
    builds up and a lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "components")

    def written(step: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        step.write.parquet(f"{folder}/{name}")
        step = spark.read.parquet(f"{folder}/{name}")
        return step, tuple(step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, seen = written(links.select("a", "b").where("a != b"), "links")
    step = 0
    while True:
        links, now = written(_star(_star(links, large=True), large=False), f"step-{step}")
        if now == seen:
            break
        seen, step = now, step + 1
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
