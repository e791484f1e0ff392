"""Table definitions and schemas for the two warehouse pipelines.

The dated pipeline retains every dump, leniently cleaned, in tables partitioned by `ingestion_date`.
The current pipeline keeps the latest dump, strictly cleaned, and upserts it into keyed gold tables.
Both have a `silver/movies` table, so they need separate root directories.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.session import union_all
from reelmart.sources.datasets import DATASETS, DATE, LOADED, PEOPLE
from reelmart.sources.dumps import Dumps, StoredDumps
from reelmart.sources.folders import Folder
from reelmart.sources.tables import (
    LogTable,
    PartitionedTable,
    PlainTable,
    SnapshotTable,
    Table,
)

ERROR_LOG = "proc_name string, error_row string, error_desc string, logged_at timestamp"
CAST_CREW = "movie_id string, person_id string, person_name string, role string"
MOVIE_POPULARITY = "movie_id string, title string, average_rating double, num_votes int, popularity_score double"
AUDIT_DATES_SCHEMA = "dw_create_date date, dw_update_date date"
_GOLD_AUDIT_SCHEMA = f"{AUDIT_DATES_SCHEMA}, create_run int, update_run int"

_POPULARITY = (
    "movie_id string, title string, year int, popularity_score double, num_votes int, "
    "genres array<string>"
)
_DATED_SILVER = {
    "movies": (
        "tconst string, title_type string, primary_title string, original_title string, "
        "is_adult string, start_year int, end_year string, runtime_minutes int, "
        "genres array<string>"
    ),
    "ratings": "tconst string, average_rating double, num_votes int",
    "principals": (
        "tconst string, nconst string, ordering int, category string, job string, characters string"
    ),
    "names": PEOPLE.text_schema,
    "cast_crew": CAST_CREW,
}
_DATED_GOLD = {
    "popularity": _POPULARITY,
    "top_by_genre": f"genre string, {_POPULARITY}",
    "top_directors": (
        "person_id string, person_name string, avg_popularity double, movie_count bigint"
    ),
}

# Table name -> (schema, primary key).
_CURRENT_SILVER = {
    "movies": (
        "movie_id string, title string, year int, runtime_minutes int, genres string",
        ["movie_id"],
    ),
    "ratings": ("movie_id string, average_rating double, num_votes int", ["movie_id"]),
    "cast_crew": (CAST_CREW, ["movie_id", "person_id"]),
}
_CURRENT_GOLD = {
    "movie_popularity": (f"{MOVIE_POPULARITY}, {_GOLD_AUDIT_SCHEMA}", ["movie_id"]),
    "top_by_genre": (
        "genre string, movie_id string, title string, popularity_score double, num_votes int, "
        + _GOLD_AUDIT_SCHEMA,
        ["genre", "movie_id"],
    ),
    "director_analytics": (
        f"director string, avg_popularity_score double, movie_count int, {_GOLD_AUDIT_SCHEMA}",
        ["director"],
    ),
    "top_rated_by_genre": (
        "genre string, movie_id string, title string, year int, runtime_minutes int, "
        "average_rating double, num_votes int, rank int",
        ["genre", "movie_id"],
    ),
}


class Warehouse:
    """Bronze, silver and gold tables and an error log under one root directory."""

    bronze: Mapping[str, Table]
    silver: Mapping[str, Table]
    gold: Mapping[str, Table]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.error_log = LogTable(self.root / "silver" / "error_log", ERROR_LOG)

    def tables(self) -> Iterator[tuple[str, Table]]:
        """Yield a `(layer, table)` pair for every table."""
        yield from (("bronze", table) for table in self.bronze.values())
        yield from (
            ("silver", table) for table in (*self.silver.values(), self.error_log)
        )
        yield from (("gold", table) for table in self.gold.values())

    def create(self, *layers: str) -> None:
        """Create any missing tables in the given layers."""
        for layer, table in self.tables():
            if layer in layers:
                table.create()

    def dumps(self) -> Dumps:
        """Return the bronze layer as input for cleaning, quality checks and reports."""
        return Dumps(lambda dataset: self.bronze[dataset.name].read())

    def row_counts(self) -> DataFrame:
        """Return `layer`, `table_name` and `row_count` per table, using the Parquet footers."""
        return union_all(
            [
                table.read().select(
                    F.lit(layer).alias("layer"),
                    F.lit(table.name).alias("table_name"),
                    F.count("*").alias("row_count"),
                )
                for layer, table in self.tables()
            ]
        )

    def register_views(self) -> None:
        """Register each table's current contents as a temporary view named `<layer>_<table>`."""
        for layer, table in self.tables():
            table.read().createOrReplaceTempView(f"{layer}_{table.name}")


class DatedWarehouse(Warehouse):
    """A warehouse that retains every dump, with one partition per ingestion date.

    `<root>/bronze` has the same layout as a data directory, so every report can run on it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.exports = self.root / "exports"
        self.bronze = {
            name: PartitionedTable(
                self.root / "bronze" / f"{name}.parquet", dataset.bronze_schema
            )
            for name, dataset in DATASETS.items()
        }
        self.silver = {
            name: PartitionedTable(
                self.root / "silver" / name, f"{schema}, {DATE} date"
            )
            for name, schema in _DATED_SILVER.items()
        }
        self.gold = {
            name: PartitionedTable(self.root / "gold" / name, f"{schema}, {DATE} date")
            for name, schema in _DATED_GOLD.items()
        }

    def dumps(self) -> StoredDumps:
        self.create("bronze")
        return StoredDumps(self.root / "bronze")


class CurrentWarehouse(Warehouse):
    """A warehouse that keeps the latest dump in bronze and silver, and upserts into gold by key.

    `text` holds the optional silver tables that share the bronze schemas. `published` holds copies
    of the gold tables for external tools.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze = self._dump_shaped("bronze")
        self.text = self._dump_shaped("silver")
        self.silver = {
            name: SnapshotTable(
                self.root / "silver" / name, f"{schema}, dw_create_date timestamp", key
            )
            for name, (schema, key) in _CURRENT_SILVER.items()
        }
        self.gold = {
            name: SnapshotTable(self.root / "gold" / name, schema, key)
            for name, (schema, key) in _CURRENT_GOLD.items()
        }
        self.published = {
            name: PlainTable(self.root / "published" / name, table.schema)
            for name, table in self.gold.items()
        }

    def tables(self) -> Iterator[tuple[str, Table]]:
        yield from super().tables()
        yield from (("silver", table) for table in self.text.values())

    def _dump_shaped(self, layer: str) -> dict[str, SnapshotTable]:
        return {
            name: SnapshotTable(
                self.root / layer / name, f"{ds.text_schema}, {LOADED} timestamp"
            )
            for name, ds in DATASETS.items()
        }
