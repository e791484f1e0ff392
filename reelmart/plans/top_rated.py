"""Top-rated movies per genre: the only gold table that is fully refreshed instead of merged."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import leak_problem, list_items
from reelmart.functions.scores import TOP_MOVIES
from reelmart.operators.ranking import top_n_with_rank
from reelmart.plans.steps import failures_logged
from reelmart.plans.strict_silver import Catalogue
from reelmart.sources.dumps import per_dump_key
from reelmart.sources.folders import scratch_path
from reelmart.sources.warehouse import CurrentWarehouse

log = logging.getLogger(__name__)

_MOVIE = ("movie_id", "title", "year", "runtime_minutes", "average_rating", "num_votes")


@dataclass(frozen=True)
class TopRatedReport:
    """Refresh summary. `suspect_genres` counts null genres and those with a missing-value token."""

    rows: int
    suspect_genres: int
    first_rows: list[Row]
    seconds: float


def best_rated_by_genre(rated_movies: DataFrame, top_n: int = TOP_MOVIES) -> DataFrame:
    """Rank each genre's movies by rating, then votes, then recency. There is no vote threshold."""
    genre = F.explode(list_items("genres")).alias("genre")
    candidates = rated_movies.select(per_dump_key(rated_movies, genre, *_MOVIE))
    order_by = [
        F.desc("average_rating"),
        F.desc("num_votes"),
        F.desc("year"),
        "movie_id",
    ]
    return top_n_with_rank(
        candidates, per_dump_key(candidates, "genre"), order_by, top_n
    )


def refresh_top_rated(
    warehouse: CurrentWarehouse, catalogue: Catalogue, top_n: int = TOP_MOVIES
) -> TopRatedReport:
    """Overwrite the table, then validate and preview the stored rows."""
    start_time = time.monotonic()
    table = warehouse.gold["top_rated_by_genre"]
    with failures_logged(warehouse.error_log, "refresh_top_rated"):
        table.create()
        row_count = table.replace(best_rated_by_genre(catalogue.rated_movies, top_n))
    stored_df = table.read()
    invalid_count = stored_df.where(leak_problem("genre").isNotNull()).count()
    if invalid_count:
        log.warning(
            "%s: %d genres are null or hold the missing-value token",
            table.name,
            invalid_count,
        )
    first_rows = stored_df.orderBy("genre", "rank").take(5)
    report = TopRatedReport(
        row_count, invalid_count, first_rows, time.monotonic() - start_time
    )
    log.info("%s: %s", table.name, report)
    return report


def refresh_top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the ten top-rated movies per genre from the latest dumps.

    Unlike the popularity ranking, this sorts by rating first, has no vote threshold, includes
    `rank`, and does not retain movies that drop out of the ranking.
    """
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    refresh_top_rated(warehouse, Catalogue.latest(spark, data_dir))
    return warehouse.gold["top_rated_by_genre"].read()
