"""The popularity score, and the thresholds and orderings built on it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business defaults for the rankings.
MIN_VOTES = 5000
MIN_MOVIES = 3
TOP_MOVIES = 10
TOP_PEOPLE = 5


def popularity(
    rating: Column | str = "average_rating", votes: Column | str = "num_votes"
) -> Column:
    """Compute popularity as rating * log10(votes). Returns null for a movie with no votes."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating * F.log10(votes)


def published(score: Column | str) -> Column:
    """Round a score half up to two decimals, as published in the merged gold tables."""
    return F.round(score, 2)


def published_mean(name: str) -> Column:
    """Aggregate published scores into a mean, rounded half up to two decimals.

    Scores are summed as integer hundredths to keep the result deterministic. A floating-point mean
    could fall on either side of a rounding boundary, depending on task completion order.
    """
    hundredths = F.sum(F.round(F.col(name) * 100).cast("decimal(10,0)"))
    return F.round(hundredths / F.count(name)).cast("double") / 100


def score_desc(score: Column | str) -> Column:
    """Sort by score descending, nulls last, treating floating-point noise as a tie."""
    return F.round(score, 9).desc_nulls_last()
