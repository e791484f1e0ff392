"""Cluster movies into segments by year, runtime, rating and audience size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.folders import stash

_FEATURES = ("year", "runtime_minutes", "average_rating", "audience")


def segment_movies(
    rated_movies: DataFrame, *, segments: int = 8, seed: int = 7
) -> DataFrame:
    """Run k-means on the standardised features of all movies with at least one vote.

    Returns each movie's `segment`, the `segment_size`, and the movie's `squared_distance` to the
    segment centroid. Only the feature statistics and one row per segment reach the driver.
    """
    movies = stash(
        rated_movies.where(F.col("num_votes") > 0)
        .withColumn("audience", F.log10("num_votes"))
        .select("movie_id", *_FEATURES)
    )
    stats = movies.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in _FEATURES)
    ).collect()[0]
    scaled = movies.withColumns(
        {name: _standardise(name, *stats[name]) for name in _FEATURES}
    )

    if any(stddev for _, stddev in stats):
        vectors = scaled.withColumn("features", array_to_vector(F.array(*_FEATURES)))
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = scaled.withColumn("segment", F.lit(0))

    centroids = clustered.groupBy("segment").agg(
        F.count("*").alias("segment_size"),
        *(F.avg(n).alias(f"mean_{n}") for n in _FEATURES),
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _FEATURES
    )
    return clustered.join(F.broadcast(centroids), "segment").select(
        "movie_id",
        "segment",
        "segment_size",
        squared_distance.alias("squared_distance"),
    )


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the rated movies in the latest snapshots into eight segments.

    Segments group movies with similar year, runtime, rating and audience, regardless of genre. A
    large `squared_distance` indicates an outlier.
    """
    return segment_movies(Catalogue.latest(spark, data_dir).rated_movies)


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
