"""Euclidean k-means on vector tables, and scoring against fixed centres.

Fitting uses ``pyspark.ml`` k-means. Only the centres (k vectors) come back
to the driver; scoring is a column expression over a literal array of
centres, so every row is assigned on the executors with no join. Clusters
are renumbered by their smallest member id, so labels do not depend on the
random start.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42
# The distance a fitted model reports as its measure.
MEASURE = "squaredEuclidean"


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """The centres as a literal ``array<array<double>>``."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def nearest(features: Column, centers: Column) -> Column:
    """A struct ``(distance, cluster_id)`` of the nearest centre.

    ``array_min`` over (distance, index) structs breaks ties to the lower
    index.
    """
    scored = F.transform(
        centers, lambda c, i: F.struct(squared_distance(features, c).alias("distance"), i.alias("cluster_id"))
    )
    return F.array_min(scored)


def assign(vectors: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (squared) to every vector."""
    best = nearest(F.col(features), centers_literal(centers))
    return vectors.withColumn("_best", best).withColumn(
        "cluster_id", F.col("_best.cluster_id").cast("int")
    ).withColumn("distance", F.col("_best.distance")).drop("_best")


def clustering_cost(vectors: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row: the sum of squared distances to the nearest centres and the
    number of vectors."""
    return assign(vectors, centers, features).agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"), F.count(F.lit(1)).alias("vectors")
    )


def first_distinct_vectors(vectors: DataFrame, n: int, id_col: str = "line_id", features: str = "features") -> list[list[float]]:
    """The first ``n`` distinct vectors in ``id_col`` order.

    Each distinct vector is represented by its smallest id (a grouped
    minimum); the ``n`` smallest of those are the vectors a walk in id order
    would take. Only ``n`` rows reach the driver.
    """
    firsts = vectors.groupBy(features).agg(F.min(id_col).alias("_first"))
    rows = firsts.orderBy("_first").limit(n).collect()
    return [list(r[features]) for r in rows]


@dataclass
class Clustering:
    """A fitted k-means model with centres renumbered by smallest member."""

    model: KMeansModel
    centers: list[list[float]]  # in cluster_id order
    order: list[int]  # order[cluster_id] = index of the centre in the model
    converged_iterations: int


def _pin(df: DataFrame, id_col: str, partitions: int) -> DataFrame:
    """Fix the partitioning and row order of a fit's input.

    k-means|| initialisation samples per partition, so the same seed only
    gives the same fit when the input is laid out the same way.
    """
    return df.repartition(partitions, id_col).sortWithinPartitions(id_col)


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    max_iter: int,
    id_col: str,
    features: str = "features",
    seed: int = SEED,
    partitions: int = 16,
) -> Clustering:
    """Fit Euclidean k-means and number clusters by smallest member id.

    ``partitions`` is part of the fit: raise it with the data, not with the cluster.

    Ties in assignment go to the lower number. Centres that end up with no
    member are numbered after the others, in model order.
    """
    data = _pin(vectors.select(id_col, array_to_vector(F.col(features)).alias("_vec")), id_col, partitions)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_vec", predictionCol="_pred").fit(data)
    model_centers = [[float(x) for x in c] for c in model.clusterCenters()]
    smallest = (
        assign(vectors.select(id_col, features), model_centers, features)
        .groupBy("cluster_id")
        .agg(F.min(id_col).alias("_first"))
        .collect()
    )
    first = {r["cluster_id"]: r["_first"] for r in smallest}
    order = sorted(range(len(model_centers)), key=lambda i: (i not in first, first.get(i, 0), i))
    iterations = model.summary.numIter if model.hasSummary else max_iter
    return Clustering(model, [model_centers[i] for i in order], order, iterations)


def cluster_members(vectors: DataFrame, clustering: Clustering, id_col: str, features: str = "features") -> DataFrame:
    """``id_col, cluster_id`` for every vector, with renumbered clusters."""
    return assign(vectors, clustering.centers, features).select(id_col, "cluster_id")


def centers_table(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """``cluster_id, center`` rows for k centres (k small by construction)."""
    return spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster_id int, center array<double>"
    )


def cluster_model_table(vectors: DataFrame, clustering: Clustering, id_col: str, features: str = "features") -> DataFrame:
    """The model as a table: ``cluster_id, center, size, measure``."""
    sizes = cluster_members(vectors, clustering, id_col, features).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size")
    )
    centers = centers_table(vectors.sparkSession, clustering.centers)
    return (
        centers.join(sizes, "cluster_id", "left")
        .select("cluster_id", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.lit(MEASURE).alias("measure"))
    )


def save_clustering(clustering: Clustering, path: str) -> None:
    """Save the model and its cluster numbering under ``path``."""
    clustering.model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame(
        [(cid, idx) for cid, idx in enumerate(clustering.order)], "cluster_id int, model_index int"
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/numbering")


def load_clustering(spark: SparkSession, path: str) -> Clustering:
    """Load a clustering saved by :func:`save_clustering`."""
    model = KMeansModel.load(f"{path}/model")
    model_centers = [[float(x) for x in c] for c in model.clusterCenters()]
    numbering = sorted((r["cluster_id"], r["model_index"]) for r in spark.read.parquet(f"{path}/numbering").collect())
    order = [idx for _, idx in numbering]
    return Clustering(model, [model_centers[i] for i in order], order, -1)


def train_test_split(vectors: DataFrame, seed: int = 123, train_percent: int = 60, id_col: str = "line_id") -> DataFrame:
    """Add ``split`` (``train`` or ``test``), decided by the id alone.

    The first eight hex digits of ``md5('<seed>:<id>')`` as an unsigned
    integer, modulo 100, below ``train_percent`` means train. Unlike
    ``randomSplit`` this does not change with the partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return vectors.withColumn("split", F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")))


def cost_by_k(
    split_vectors: DataFrame,
    ks: Sequence[int] = (2, 3, 4, 5, 6, 7, 8, 9, 10, 20),
    max_iter: int = 40,
    id_col: str = "line_id",
    features: str = "features",
    seed: int = SEED,
    parallelism: int = 4,
) -> DataFrame:
    """Held-out cost per k: fit on the train part, cost the test part.

    The train part is persisted once for all fits, and up to
    ``parallelism`` fits run at the same time (each is its own series of
    Spark jobs, as in ``pyspark.ml`` tuning); every fit is seeded, so the
    result does not depend on the order. All ks are costed in a single pass
    over the test part, one sum per k.
    """
    train = split_vectors.where(F.col("split") == "train").select(id_col, features).persist()
    test = split_vectors.where(F.col("split") == "test").select(features)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            centers = list(pool.map(lambda k: fit_kmeans(train, k, max_iter, id_col, features, seed).centers, ks))
        fits = list(zip(ks, centers))
    finally:
        train.unpersist()
    sums = [
        F.coalesce(F.sum(nearest(F.col(features), centers_literal(c))["distance"]), F.lit(0.0)).alias(f"c{k}")
        for k, c in fits
    ]
    costs = test.agg(*sums)
    spark = split_vectors.sparkSession
    meta = spark.createDataFrame(
        [(k, f"c{k}", [[float(x) for x in v] for v in c]) for k, c in fits],
        "k int, col string, centers array<array<double>>",
    )
    stacked = costs.select(
        F.explode(F.array(*[F.struct(F.lit(f"c{k}").alias("col"), F.col(f"c{k}").alias("cost")) for k, _ in fits])).alias("s")
    ).select("s.col", "s.cost")
    return meta.join(stacked, "col").select("k", "cost", "centers")


def best_k(costs: DataFrame) -> DataFrame:
    """The k with the lowest held-out cost, ties to the smaller k."""
    return costs.orderBy("cost", "k").limit(1).select("k", "cost")
