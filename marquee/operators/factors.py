"""Rating factorisation with alternating least squares (``pyspark.ml``).

Explicit feedback, rank 50, 10 iterations and regularisation 0.1 scaled by
each user's and item's number of ratings. Repeated ratings of a pair stay
separate observations. Always seeded, so reruns give the same factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from marquee.session import job_folder

# Settings of the taste model.
RANK = 50
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42


@dataclass
class FactorModel:
    """A fitted factorisation with its factor tables in the caller's ids."""

    model: ALSModel
    user_factors: DataFrame  # user_id bigint, features array<double>
    item_factors: DataFrame  # movie_id bigint, features array<double>


def _dense_ids(ids: DataFrame, col: str) -> DataFrame:
    """Number the distinct ids in their order, as 32-bit indexes (``col``, ``_idx``).

    The map is written once and read back, so all that uses it sees the same numbers.
    """
    spark, path = ids.sparkSession, job_folder(ids.sparkSession, "id_maps")
    indexed = ids.select(col).distinct().sort(col).rdd.map(lambda r: r[0]).zipWithIndex()
    spark.createDataFrame(indexed, f"{col} bigint, _idx bigint").withColumn("_idx", F.col("_idx").cast("int")).write.parquet(path)
    return spark.read.parquet(path)


def fit_factors(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    seed: int = SEED,
    blocks: int = 10,
) -> FactorModel:
    """Fit ALS on ``user_id, movie_id, rating`` and return both factor tables.

    ``pyspark.ml`` needs 32-bit ids, so ids are numbered in their order; the
    factor tables have the original ids. ``blocks`` is part of the fit: raise
    it with the data, not with the cluster.
    """
    # ALS reads its input more than once; keep the three columns it needs.
    base = ratings.select("user_id", "movie_id", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        user_map, item_map = _dense_ids(base, "user_id"), _dense_ids(base, "movie_id")
        data = (
            base.join(user_map, "user_id")
            .withColumnRenamed("_idx", "_u")
            .join(item_map, "movie_id")
            .withColumnRenamed("_idx", "_i")
            .select("_u", "_i", F.col("rating").cast("float").alias("_r"))
        )
        als = ALS(
            rank=rank,
            maxIter=max_iter,
            regParam=reg_param,
            seed=seed,
            implicitPrefs=False,
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            userCol="_u",
            itemCol="_i",
            ratingCol="_r",
        )
        model = als.fit(data)
    finally:
        base.unpersist()
    users = model.userFactors.select(
        F.col("id").alias("_idx"), F.col("features").cast("array<double>").alias("features")
    )
    items = model.itemFactors.select(
        F.col("id").alias("_idx"), F.col("features").cast("array<double>").alias("features")
    )
    users = users.join(user_map, "_idx").select("user_id", "features")
    items = items.join(item_map, "_idx").select("movie_id", "features")
    return FactorModel(model, users, items)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def fitted_values(ratings: DataFrame, fm: FactorModel) -> DataFrame:
    """The model's value for every distinct rated (user, movie) pair."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    u = fm.user_factors.withColumnRenamed("features", "_uf")
    i = fm.item_factors.withColumnRenamed("features", "_if")
    return (
        pairs.join(u, "user_id")
        .join(i, "movie_id")
        .select("user_id", "movie_id", dot(F.col("_uf"), F.col("_if")).alias("prediction"))
    )


def dimension_statistics(vectors: DataFrame, features: str = "features") -> DataFrame:
    """Mean and sample variance of each vector dimension (``dim`` from 0).

    Each vector is spread into (dim, value) rows and aggregated with partial
    aggregates; the variance is null when there is a single vector.
    """
    return (
        vectors.select(F.posexplode(features).alias("dim", "x"))
        .groupBy("dim")
        .agg(F.avg("x").alias("mean"), F.var_samp("x").alias("variance"))
        .select(F.col("dim").cast("int").alias("dim"), "mean", "variance")
    )


def factor_statistics(fm: FactorModel) -> DataFrame:
    """Per side (``user`` or ``item``) and dimension: mean and sample variance."""
    users = dimension_statistics(fm.user_factors).withColumn("side", F.lit("user"))
    items = dimension_statistics(fm.item_factors).withColumn("side", F.lit("item"))
    return users.unionByName(items).select("side", "dim", "mean", "variance")


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace an array<double> column by an ML vector column of the same name."""
    return df.withColumn(features, array_to_vector(F.col(features)))
