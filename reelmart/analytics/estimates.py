"""Approximate aggregations that use mergeable sketches to avoid a full shuffle."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.cells import list_items
from reelmart.functions.scores import MIN_VOTES
from reelmart.plans.strict_silver import Catalogue
from reelmart.session import shuffle_partitions
from reelmart.sources.coverage import Coverage
from reelmart.sources.datasets import CREDITS, DATE
from reelmart.sources.dumps import Dumps, StoredDumps, read_cells
from reelmart.sources.folders import Folder, scratch_path
from reelmart.sources.tables import PartitionedTable

# 2^14 registers: a standard error of 0.8% in 16 KB.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"votes_p50": 0.5, "votes_p90": 0.9, "votes_p99": 0.99}
# A frequent-items sketch tracking m items has an error below (this value / m) of the total count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_people_per_genre(catalogue: Catalogue) -> DataFrame:
    """Return exact credit counts and approximate distinct people per genre and role."""
    movies = catalogue.movies.select("movie_id", list_items("genres").alias("genres"))
    approx_people = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("person_id"), _HLL_BITS)
    )
    return (
        catalogue.credits_on(movies)
        .where(F.isnotnull("role"))
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", "role")
        .agg(F.count("*").alias("credit_count"), approx_people.alias("approx_people"))
    )


def estimate_vote_quantiles(
    rated_movies: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Per genre, count all movies and those reaching `min_votes`, and estimate vote quantiles."""
    quantiles = F.percentile_approx(
        "num_votes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        rated_movies.withColumn("genre", F.explode(list_items("genres")))
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.count_if(F.col("num_votes") >= min_votes).alias("qualifying_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_people(
    credits: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find all person ids with at least `min_share` of the credits, and none below half of that.

    The sketch is sized for a maximum error of 0.25 * `min_share`, and the reporting threshold is
    0.75 * `min_share`. Partial sketches are merged in two stages so no single task merges them all.
    """
    max_tracked = ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = ceil(2 / min_share)
    num_merge_groups = ceil(shuffle_partitions(credits.sparkSession) ** 0.5)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("nconst"), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        read_cells(credits, "nconst")
        .where(F.isnotnull("nconst"))
        .groupBy(F.spark_partition_id() % num_merge_groups)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("rows").alias("rows"))
        .select(F.inline(top_items), "rows")
        .where(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(F.col("item").alias("person_id"), F.col("count").alias("approx_rows"))
    )


class CreditSketches:
    """Persists one HLL sketch of distinct credits per dump, so totals never rescan history."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            Folder(spark, root) / "gold" / "credit_sketches",
            f"row_count bigint, sketch binary, {DATE} date",
        )
        self._coverage = Coverage(Folder(spark, root) / "control" / "sketched_files")

    def update(self, dumps: StoredDumps) -> None:
        """Rebuild sketches only for dates whose files changed. Late data is always included."""
        credit_hash = F.when(
            F.isnotnull("tconst") & F.isnotnull("nconst"),
            F.xxhash64("tconst", "nconst"),
        )
        with self._coverage.changed_dates(dumps, CREDITS) as dates:
            if dates:
                credits = dumps.credits.where(F.col(DATE).isin(dates))
                sketches = (
                    read_cells(credits, "tconst", "nconst")
                    .groupBy(DATE)
                    .agg(
                        F.count("*").alias("row_count"),
                        F.hll_sketch_agg(credit_hash, _HLL_BITS).alias("sketch"),
                    )
                )
                self.table.replace_partitions(sketches, covering=dates)

    def totals(self) -> DataFrame:
        """Estimate per-dump and cumulative distinct credits. The window has one row per date."""
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(DATE))
        return self.table.read().select(
            DATE,
            "row_count",
            F.hll_sketch_estimate("sketch").alias("approx_in_dump"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_to_date"),
        )


def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct people per genre and role in the latest dumps.

    Credits are counted exactly and people to about 1%. A credit counts in each genre of its movie.
    """
    return estimate_people_per_genre(Catalogue.latest(spark, data_dir))


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selectivity of the vote threshold per genre in the latest dumps.

    Returns one row per genre with the movie count, the number of movies meeting the threshold, and
    the approximate median, 90th and 99th percentile vote counts.
    """
    return estimate_vote_quantiles(Catalogue.latest(spark, data_dir).rated_movies)


def approx_frequent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter person ids in all credits dumps, e.g. placeholders for uncredited work.

    These ids distort rankings and skew joins. Every id with at least 0.05% of the rows is found,
    without shuffling by id.
    """
    return estimate_frequent_people(Dumps.at(spark, data_dir).credits)


def approx_credits_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per credits dump and estimate per-dump and cumulative distinct credits.

    A credit is a (title, person) pair. Totals are computed by merging the stored sketches, so they
    stay cheap as history grows.
    """
    sketches = CreditSketches(spark, scratch_path(spark, "warehouse"))
    sketches.update(Dumps.at(spark, data_dir))
    return sketches.totals()
