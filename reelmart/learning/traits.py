"""Feature extraction and train/test splitting for the movie predictors.

A feature (`trait`) is a categorical value such as a person or a title word. Cardinality grows with
the number of people, so per-feature statistics stay in a table and are joined, never broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.plans.strict_silver import DIRECTOR, PERFORMERS, Catalogue

TRAIN, TEST = "train", "test"
CREW_KINDS = ("director", "performer", "crew")


def subset(is_labelled: Column, otherwise: str) -> Column:
    """Split labelled movies 80/20 into `train` and `test` by id hash. The rest get `otherwise`."""
    is_test = F.pmod(F.xxhash64("movie_id"), F.lit(5)) == 0
    return F.when(is_labelled, F.when(is_test, TEST).otherwise(TRAIN)).otherwise(
        otherwise
    )


def bucketize(column_name: str, width: int) -> Column:
    """Bin a numeric column by `width` and return the bucket as a single-element feature array."""
    return F.array(F.floor(F.col(column_name) / width).cast("string"))


def extract_movie_features(
    catalogue: Catalogue, movies: DataFrame, **feature_arrays: Column
) -> DataFrame:
    """Explode `movies` to one row per feature, with its `kind` and a hashed id, `trait`.

    Features are the movie's cast and crew, plus the elements of `feature_arrays`, keyed by kind.
    """
    role = F.col("role")
    kind = F.when(role == DIRECTOR, "director").when(
        role.isin(*PERFORMERS), "performer"
    )
    crew_features = catalogue.credits_on(movies).select(
        *movies.columns,
        kind.otherwise("crew").alias("kind"),
        F.col("person_id").alias("value")
    )
    groups = (
        F.struct(F.lit(k).alias("kind"), items.alias("items"))
        for k, items in feature_arrays.items()
    )
    attribute_features = movies.select("*", F.inline(F.array(*groups))).select(
        *movies.columns, "kind", F.explode("items").alias("value")
    )
    return (
        crew_features.unionByName(attribute_features)
        .withColumn("trait", F.xxhash64("kind", "value"))
        .drop("value")
    )
