"""Predict a movie's genre from its title, year, runtime and crew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.functions.scores import score_desc
from reelmart.learning.traits import TRAIN, bucketize, extract_movie_features, subset
from reelmart.operators.ranking import top_n_per_group
from reelmart.operators.skew import Skew
from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.folders import stash

# Smoothing pseudo-count: the number of movies with no genre added to each feature.
_PRIOR_MOVIES = 4
_WORD_PATTERN = r"[\pL\pM\pN]+"


def predict_genres(catalogue: Catalogue) -> DataFrame:
    """Return every movie with its `genres`, its `subset` and one `predicted_genre`.

    Each feature votes for a genre with the square of that genre's share of the feature's training
    movies, so one discriminative word or person outweighs many features that only reflect the
    overall distribution. Movies with no known features fall back to the most frequent genre.
    """
    genres = list_items("genres")
    movies = stash(
        catalogue.movies.withColumn(
            "subset", subset(F.size(genres) > 0, otherwise="unlabelled")
        ).withColumn("labels", F.when(F.col("subset") == TRAIN, genres))
    )
    features = stash(
        extract_movie_features(
            catalogue,
            movies,
            word=F.array_distinct(
                F.regexp_extract_all(F.lower("title"), F.lit(_WORD_PATTERN), 0)
            ),
            period=bucketize("year", 5),
            length=bucketize("runtime_minutes", 15),
        ).select("movie_id", "trait", "labels")
    )
    votes = stash(_compute_feature_votes(features))
    genre_scores = (
        Skew.measure_pairs(features, votes, "trait")
        .join(features, votes, ["trait"], spread_by=["movie_id"])
        .groupBy("movie_id", "genre")
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = top_n_per_group(
        genre_scores, ["movie_id"], [score_desc("votes"), "genre"], 1
    )
    genre_counts = (
        movies.select(F.explode("labels").alias("label")).groupBy("label").count()
    )
    fallback_genre = (
        top_n_per_group(genre_counts, [], [F.desc("count"), "label"], 1)
        .select("label")
        .scalar()
    )
    return movies.join(predictions, "movie_id", "left").select(
        "movie_id",
        "genres",
        "subset",
        F.coalesce("genre", fallback_genre).alias("predicted_genre"),
    )


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every movie in the latest snapshots, including those without one.

    Movies without a genre would otherwise be left out of the genre rankings. A fifth of the
    labelled movies are held out as the `test` subset for evaluation.
    """
    return predict_genres(Catalogue.latest(spark, data_dir))


def _compute_feature_votes(features: DataFrame) -> DataFrame:
    training = features.where(F.isnotnull("labels"))
    feature_counts = training.groupBy("trait").agg(F.count("*").alias("movies"))
    feature_labels = training.select("trait", F.explode("labels").alias("genre"))
    share = F.col("count") / (F.col("movies") + _PRIOR_MOVIES)
    return (
        feature_labels.groupBy("trait", "genre")
        .count()
        .join(feature_counts, "trait")
        .select("trait", "genre", (share * share).alias("vote"))
    )
