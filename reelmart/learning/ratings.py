"""Predict a movie's rating from its year, runtime, genres and crew."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.learning.traits import (
    CREW_KINDS,
    TRAIN,
    bucketize,
    extract_movie_features,
    subset,
)
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import RATING_RANGE, Catalogue
from reelmart.sources.folders import stash

_FEATURE_KINDS = (*CREW_KINDS, "genre", "period", "length")
# Smoothing pseudo-count: the number of movies with the mean rating added to each feature.
_PRIOR_MOVIES = 3
_RIDGE_PENALTY = 0.001


def predict_ratings(catalogue: Catalogue) -> DataFrame:
    """Return every movie with its `actual_rating`, its `subset` and a `predicted_rating`.

    Features are target-encoded: a feature's effect is the smoothed mean deviation of its training
    movies from the global mean. A ridge regression then learns a weight for each feature kind.
    Test ratings and vote counts are never used.
    """
    rating = F.col("actual_rating")
    movies = stash(
        catalogue.movies.join(catalogue.ratings, "movie_id", "left")
        .withColumnRenamed("average_rating", "actual_rating")
        .withColumn("subset", subset(rating.isNotNull(), otherwise="unrated"))
        .withColumn("label", F.when(F.col("subset") == TRAIN, rating))
        .drop("title", "num_votes")
    )
    global_mean = movies.agg(F.avg("label")).collect()[0][0]
    if global_mean is None:
        features = movies
        raw_prediction = F.lit(sum(RATING_RANGE) / 2)
    else:
        features = stash(_compute_effects_by_kind(catalogue, movies, global_mean))
        raw_prediction = _fit_ridge_regression(features.where(F.isnotnull("label")))
    min_rating, max_rating = (F.lit(float(bound)) for bound in RATING_RANGE)
    prediction = F.round(F.greatest(min_rating, F.least(max_rating, raw_prediction)), 3)
    return features.select(
        "movie_id", rating, "subset", prediction.alias("predicted_rating")
    )


def predict_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every movie in the latest snapshots, including unrated ones.

    A fifth of the rated movies are held out as the `test` subset for evaluation.
    """
    return predict_ratings(Catalogue.latest(spark, data_dir))


def _compute_effects_by_kind(
    catalogue: Catalogue, movies: DataFrame, global_mean: float
) -> DataFrame:
    """Compute the mean feature effect per movie and feature kind.

    Uses leave-one-out encoding to avoid target leakage: if a training movie's own rating were
    included, the regression would overfit to people with a single movie.
    """
    features = stash(
        extract_movie_features(
            catalogue,
            movies,
            genre=list_items("genres"),
            period=bucketize("year", 5),
            length=bucketize("runtime_minutes", 10),
        ).select(
            "movie_id",
            "kind",
            "trait",
            (F.col("label") - global_mean).alias("deviation"),
        )
    )
    feature_stats = features.groupBy("trait").agg(
        F.sum("deviation").alias("total"), F.count("deviation").alias("movies")
    )
    leave_one_out_sum = F.zeroifnull("total") - F.zeroifnull("deviation")
    leave_one_out_count = F.col("movies") - F.isnotnull("deviation").cast("int")
    effect = leave_one_out_sum / (leave_one_out_count + _PRIOR_MOVIES)
    effects = (
        Skew.measure(features, "trait")
        .join(features, feature_stats, ["trait"], spread_by=["movie_id"])
        .groupBy("movie_id")
        .agg(
            *(
                F.zeroifnull(F.avg(F.when(F.col("kind") == k, effect))).alias(k)
                for k in _FEATURE_KINDS
            )
        )
    )
    return movies.select("movie_id", "actual_rating", "subset", "label").join(
        effects, "movie_id"
    )


def _fit_ridge_regression(training: DataFrame) -> Column:
    """Fit in one pass using the normal equations and return the model as a column expression."""
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_KINDS), outputCol="features"
    ).transform(training)
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, standardization=False
    ).fit(vectors)
    terms = (
        F.col(kind) * float(weight)
        for kind, weight in zip(_FEATURE_KINDS, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
