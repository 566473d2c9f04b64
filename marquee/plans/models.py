"""Model jobs: rating factors, taste segments and vector clustering.

Fits return DataFrames whose rows are checked by laws (normal equations,
nearest centres) rather than fixed values. Jobs that save a model take the
folder to save it in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import clustering as km
from marquee.operators.assignments import current_assignments, keep_segment_numbers
from marquee.operators.factors import factor_statistics as factor_stats
from marquee.operators.factors import dimension_statistics, dot, fit_factors, fitted_values
from marquee.operators.recommendations import best_products
from marquee.plans import segmentation as seg
from marquee.plans.ingestion import ratings, ratings_from_files, ratings_refresh, vectors
from marquee.operators.ingest import valid_ratings
from marquee.operators.sinks import write_table
from marquee.session import assignment_table, job_folder
from marquee.sources.tables import read_table
from marquee.sources.versions import publish_version

# Settings of the vector-file clustering.
VECTOR_K = 2
VECTOR_MAX_ITER = 20
# Stand-in centres for scoring with a fixed model: the first distinct vectors.
FIXED_CENTERS = 8


def cleaned_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ratings table written once to ``out`` (by default a new folder
    under the checkpoint root) and read back, for jobs that read it again
    after a fit; the written table also cuts the lineage."""
    out = out or job_folder(spark, "ratings")
    write_table(ratings(spark, root), out)
    return spark.read.parquet(out)


def als_fit(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Fitted value of every rated (user, movie) pair; the model is saved to
    ``model_dir`` (by default a new folder under the checkpoint root)."""
    r = cleaned_ratings(spark, root)
    fm = fit_factors(r)
    fm.model.write().overwrite().save(model_dir or job_folder(spark, "als_model"))
    return fitted_values(r, fm)


def user_factors(spark: SparkSession, root: str) -> DataFrame:
    """One 50-dimensional factor vector per user who rated."""
    return fit_factors(ratings(spark, root)).user_factors


def item_factors(spark: SparkSession, root: str) -> DataFrame:
    """One 50-dimensional factor vector per rated movie."""
    return fit_factors(ratings(spark, root)).item_factors


def factor_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance per factor dimension, users and items."""
    return factor_stats(fit_factors(ratings(spark, root)))


def factor_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The same statistics, fitted from the ratings CSV files in ``folder``."""
    return factor_stats(fit_factors(valid_ratings(ratings_from_files(spark, folder))))


def user_segments(spark: SparkSession, root: str, assignment_out: str | None = None) -> DataFrame:
    """Six taste segments of the users, published as the next version of the
    assignment table at ``assignment_out`` (by default the cluster's own).

    The segments are written once to a folder of this run, which is what
    is returned, and copied from there to the assignment table, so the fit
    runs once and a later write to the table does not change the result.
    """
    members = seg.segment_users(ratings(spark, root)).members
    run_copy = job_folder(spark, "user_segments")
    write_table(members, run_copy)
    members = spark.read.parquet(run_copy)
    publish_version(members, assignment_out or assignment_table(spark))
    return members


def segment_refit(spark: SparkSession, root: str, assignment_out: str | None = None) -> DataFrame:
    """Taste segments fitted again on the refreshed ratings, each keeping the number that most of its users had.

    Published as the next version of the assignment table, like
    :func:`user_segments`. Returns ``user_id, cluster_id, old_cluster_id``.
    """
    members = seg.segment_users(ratings_refresh(spark, root)).members
    current = current_assignments(read_table(spark, root, "segment_writes"))
    run_copy = job_folder(spark, "segment_refit")
    write_table(members, f"{run_copy}/fitted")
    refitted = keep_segment_numbers(spark.read.parquet(f"{run_copy}/fitted"), current, seg.USER_SEGMENTS)
    write_table(refitted, f"{run_copy}/numbered")
    refitted = spark.read.parquet(f"{run_copy}/numbered")
    publish_version(refitted.select("user_id", "cluster_id"), assignment_out or assignment_table(spark))
    return refitted


def item_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of the movies from their factors, numbered by smallest member."""
    return seg.segment_items(ratings(spark, root)).members


def user_segment_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The user segment model: ``cluster_id, center, size``."""
    return seg.segment_centroids(seg.segment_users(ratings(spark, root)))


def model_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, user and item factor rows and segment predictions of one run."""
    r = cleaned_ratings(spark, root)
    return seg.model_row_counts(r, seg.segment_users(r))


def segmentation_report(spark: SparkSession, root: str) -> DataFrame:
    """User and item segments from one fit: per kind and segment, the
    number of members and the smallest member id."""
    r = ratings(spark, root)
    users = seg.segment_users(r)
    items = seg.segment_items(r, users.factors)

    def sizes(s: seg.Segmentation, kind: str, id_col: str) -> DataFrame:
        return s.members.groupBy("cluster_id").agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("members"), F.min(id_col).alias("first_member")
        )

    return sizes(users, "user", "user_id").unionByName(sizes(items, "item", "movie_id")).select(
        "kind", "cluster_id", "members", "first_member"
    )


def vector_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of each dimension of the valid vectors."""
    return dimension_statistics(vectors(spark, root))


def kmeans_fit(spark: SparkSession, root: str, k: int = VECTOR_K, max_iter: int = VECTOR_MAX_ITER) -> DataFrame:
    """The centres of a seeded k-means fit of the vectors, numbered by smallest member line."""
    c = km.fit_kmeans(vectors(spark, root), k, max_iter, "line_id")
    return km.centers_table(spark, c.centers)


def cluster_model_table(
    spark: SparkSession, root: str, k: int = VECTOR_K, max_iter: int = VECTOR_MAX_ITER
) -> DataFrame:
    """The fitted vector model as centres, sizes and its distance measure."""
    v = vectors(spark, root)
    return km.cluster_model_table(v, km.fit_kmeans(v, k, max_iter, "line_id"), "line_id")


def model_reload_scoring(
    spark: SparkSession,
    root: str,
    model_dir: str | None = None,
    k: int = VECTOR_K,
    max_iter: int = VECTOR_MAX_ITER,
) -> DataFrame:
    """Fit, save to ``model_dir``, reload and score every vector."""
    v = vectors(spark, root)
    model_dir = model_dir or job_folder(spark, "vector_model")
    km.save_clustering(km.fit_kmeans(v, k, max_iter, "line_id"), model_dir)
    reloaded = km.load_clustering(spark, model_dir)
    return km.cluster_members(v, reloaded, "line_id")


def fixed_centers(spark: SparkSession, root: str, n: int = FIXED_CENTERS) -> list[list[float]]:
    """The first ``n`` distinct valid vectors in line order, used as stand-in centres."""
    return km.first_distinct_vectors(vectors(spark, root), n)


def nearest_center(spark: SparkSession, root: str) -> DataFrame:
    """Each valid vector's nearest stand-in centre and squared distance to it."""
    v = vectors(spark, root)
    return km.assign(v, fixed_centers(spark, root)).select("line_id", "cluster_id", "distance")


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances of the valid vectors to their nearest stand-in centres."""
    return km.clustering_cost(vectors(spark, root), fixed_centers(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = 123) -> DataFrame:
    """Each valid vector's part, train or test, decided by its line id and the seed."""
    return km.train_test_split(vectors(spark, root), seed).select("line_id", "split")


def cost_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Held-out cost and centres for each k of the search."""
    return km.cost_by_k(km.train_test_split(vectors(spark, root)))


def best_k(spark: SparkSession, root: str) -> DataFrame:
    """The k with the lowest held-out cost, ties to the smaller k."""
    return km.best_k(cost_by_k(spark, root))


def vector_clustering_report(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Two clusters of the vector file: cost, centres and the cluster of the
    all-ones vector. The model is saved to ``model_dir`` (by default a new
    folder under the checkpoint root), reloaded for scoring, and its table
    (centres, sizes, measure) is written next to it."""
    v = vectors(spark, root)
    c = km.fit_kmeans(v, VECTOR_K, VECTOR_MAX_ITER, "line_id")
    model_dir = model_dir or job_folder(spark, "vector_model")
    km.save_clustering(c, f"{model_dir}/clustering")
    c = km.load_clustering(spark, f"{model_dir}/clustering")
    write_table(km.cluster_model_table(v, c, "line_id"), f"{model_dir}/model_table")
    dims = len(c.centers[0])
    probe = km.nearest(F.array(*[F.lit(1.0)] * dims), km.centers_literal(c.centers))["cluster_id"]
    return km.clustering_cost(v, c.centers).select(
        "cost", km.centers_literal(c.centers).alias("centers"), probe.cast("int").alias("probe_cluster")
    )


def item_segment_centroids(spark: SparkSession, root: str) -> DataFrame:
    """The item segment model: ``cluster_id, center, size``."""
    return seg.segment_centroids(seg.segment_items(ratings(spark, root)))


def als_training_error(spark: SparkSession, root: str) -> DataFrame:
    """One row: ratings, the fit's root mean squared error over all of them
    (repeats included) and the ratings' standard deviation."""
    r = cleaned_ratings(spark, root)
    fitted = fitted_values(r, fit_factors(r))
    return r.join(fitted, ["user_id", "movie_id"]).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.stddev_pop("rating").alias("rating_stddev"),
    )


def movie_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` movies that each user hasn't rated and would like most by the rating model."""
    r = cleaned_ratings(spark, root)
    fm = fit_factors(r)
    rated = r.groupBy("user_id").agg(F.collect_set("movie_id").alias("skip"))
    users = fm.user_factors.join(rated, "user_id").select(F.col("user_id").alias("id"), "features", "skip")
    best = best_products(users, fm.item_factors.withColumnRenamed("movie_id", "id"), n)
    titles = read_table(spark, root, "movies").select(F.col("movie_id").alias("item"), "title")
    return best.join(titles, "item", "left").select(
        F.col("id").alias("user_id"), "item_rank", F.col("item").alias("movie_id"), "title", F.col("product").alias("prediction")
    )


def similar_movies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` movies most like each rated movie, by the cosine of their rating factors."""
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = F.transform("features", lambda x: x / F.col("length"))
    movies = item_factors(spark, root).withColumn("length", length).where("length > 0").select(
        F.col("movie_id").alias("id"), unit.alias("features")
    )
    return best_products(movies.withColumn("skip", F.array("id")), movies, n).select(
        F.col("id").alias("movie_id"), "item_rank", F.col("item").alias("similar_id"), F.col("product").alias("similarity")
    )


def rating_holdout_error(spark: SparkSession, root: str, percent: int = 60, seed: int = 123) -> DataFrame:
    """The rating model's error on ratings it wasn't fitted on, next to that of the mean rating.

    A hash of the user and the movie puts about ``percent`` of the pairs in
    the train part. Test ratings are scored when the train part has both
    their user and their movie.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id", "movie_id").cast("binary"))
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    r = cleaned_ratings(spark, root).withColumn("train", draw < percent)
    train = r.where("train")
    mean = train.agg(F.avg("rating")).first()[0]
    predicted = fitted_values(r.where("NOT train"), fit_factors(train))

    def rmse(guess: F.Column) -> F.Column:
        return F.sqrt(F.avg(F.when(F.col("prediction").isNotNull(), F.pow(F.col("rating") - guess, 2))))

    return r.join(predicted, ["user_id", "movie_id"], "left").agg(
        F.count_if("train").alias("train"),
        F.count_if(~F.col("train")).alias("test"),
        F.count("prediction").alias("scored"),
        rmse(F.col("prediction")).alias("rmse"),
        rmse(F.lit(mean)).alias("baseline_rmse"),
    )
