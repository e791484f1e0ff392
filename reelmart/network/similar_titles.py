"""Exact similarity join on title crews, without comparing every pair that shares a person.

This is a prefix-filtered similarity join (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With every crew sorted by ascending person frequency, two similar
crews must have overlapping prefixes. The placeholder and other high-frequency people sort last,
so they count towards the similarity but generate no candidate pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.network.graph import PERSON_ID, TITLE_ID, credit_edges
from reelmart.operators.skew import Skew
from reelmart.sources.dumps import Dumps
from reelmart.sources.folders import stash

# Prevents floating-point error from making a filter stricter than the intended threshold.
_TOLERANCE_FACTOR = 1 - 1e-12


def find_similar_crews(
    edges: DataFrame,
    *,
    min_similarity: float = 0.75,
    min_shared: int = 4,
    largest_sorted_crew: int = 10_000,
) -> DataFrame:
    """Return title pairs that share at least `min_shared` people and meet the Jaccard threshold.

    A crew larger than `largest_sorted_crew` is not sorted in a single task; the whole crew is
    used as its prefix instead.
    """
    skew = Skew.measure(edges, TITLE_ID, PERSON_ID)
    threshold = min_similarity * _TOLERANCE_FACTOR
    prefixes = stash(
        _build_prefixes(edges, skew, threshold, min_shared, largest_sorted_crew)
    )
    candidates = stash(_generate_candidate_pairs(prefixes, threshold))

    overlap = F.col("shared_people")
    size = F.col("size")
    return (
        Skew.measure_pairs(candidates, edges, TITLE_ID)
        .join(candidates, edges, [TITLE_ID], spread_by=["other"])
        .join(
            edges.withColumnRenamed(TITLE_ID, "other"),
            ["other", PERSON_ID],
            "left_semi",
        )
        .groupBy(TITLE_ID, "other", "size", "other_size")
        .agg(F.count("*").cast("int").alias("shared_people"))
        .select(
            F.least(TITLE_ID, "other").alias("title_a"),
            F.greatest(TITLE_ID, "other").alias("title_b"),
            overlap,
            (overlap / (size + F.col("other_size") - overlap)).alias("similarity"),
        )
        .where((overlap >= min_shared) & (F.col("similarity") >= min_similarity))
    )


def similar_titles_by_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sequels and duplicate titles in the latest dump.

    Returns one row per pair of titles whose crews share at least four people and have a Jaccard
    similarity of at least 0.75.
    """
    return find_similar_crews(credit_edges(Dumps.at(spark, data_dir).latest().credits))


def _build_prefixes(
    edges: DataFrame,
    skew: Skew,
    threshold: float,
    min_shared: int,
    largest_sorted_crew: int,
) -> DataFrame:
    """Return each crew's prefix: the people who could be its first match with a similar crew.

    `reach` is the upper bound on the overlap if this person is the first match.
    """
    size = F.col("size")
    sizes = (
        edges.groupBy(TITLE_ID)
        .agg(F.count("*").alias("size"))
        .where(size >= min_shared)
    )
    frequencies = edges.groupBy(PERSON_ID).agg(F.count("*").alias("frequency"))
    crews = skew.join(skew.join(edges, frequencies, [PERSON_ID]), sizes, [TITLE_ID])
    large_crew_salt = F.when(size > largest_sorted_crew, F.col(PERSON_ID))
    crew_window = Window.partitionBy(TITLE_ID, large_crew_salt).orderBy(
        "frequency", PERSON_ID
    )
    return (
        crews.withColumn("reach", size - F.row_number().over(crew_window) + 1)
        .where(F.col("reach") >= F.greatest(F.lit(min_shared), threshold * size))
        .where(F.col("frequency") > 1)
        .select(PERSON_ID, TITLE_ID, "size", "reach")
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Pair each crew with crews of equal or larger size, using prefix and positional filtering."""

    def min_overlap(size: Column, other_size: Column) -> Column:
        return threshold / (1 + threshold) * (size + other_size)

    size = F.col("size")
    other_size = F.col("other_size")
    smaller = prefixes.where(F.col("reach") >= min_overlap(size, size))
    larger = prefixes.toDF(PERSON_ID, "other", "other_size", "other_reach")
    return (
        Skew.measure_pairs(larger, smaller, PERSON_ID)
        .join(larger, smaller, [PERSON_ID], spread_by=["other"])
        .where(
            (size < other_size)
            | ((size == other_size) & (F.col(TITLE_ID) < F.col("other")))
        )
        .where(F.least("reach", "other_reach") >= min_overlap(size, other_size))
        .select(TITLE_ID, "other", size, other_size)
        .distinct()
    )
