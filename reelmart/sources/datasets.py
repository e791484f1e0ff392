"""Schemas, keys and file layouts of the four source datasets."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE = "ingestion_date"
LOADED = "dw_load_date"


@dataclass(frozen=True)
class Layout:
    """The column mapping and line endings used to parse a file.

    `places` holds the zero-based field index of each dataset column, or None if the file lacks it.
    If `crlf` is set, a trailing carriage return is part of the line ending. `unknown` lists the
    unrecognized columns, which are dropped. `refusal` is the reason the file is rejected, if any.
    """

    places: tuple[int | None, ...]
    crlf: bool
    unknown: tuple[str, ...] = ()
    refusal: str | None = None


@dataclass(frozen=True)
class Dataset:
    """A source dataset definition: file name, columns in file order, and key columns."""

    name: str
    file_name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def header(self) -> str:
        """The expected header line."""
        return "\t".join(self.columns)

    @property
    def text_schema(self) -> str:
        """The DDL schema of the source columns, all strings. Casting happens in silver."""
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def bronze_schema(self) -> str:
        """The DDL schema of the source columns plus the ingestion date and load timestamp."""
        return f"{self.text_schema}, {DATE} date, {LOADED} timestamp"

    def by_position(self, header: str | None) -> Layout:
        """Map columns by position, using the header only to detect line endings."""
        return Layout(tuple(range(len(self.columns))), (header or "").endswith("\r"))

    def by_name(self, header: str | None) -> Layout:
        """Map columns by their names in the header.

        Padding, case and underscores are ignored, since the publisher writes `numVotes` for
        `num_votes`. A file is rejected if its header repeats a known column or lacks a key column,
        for example when the first line is empty or a data row.
        """
        header = header or ""
        header_names = [
            name.strip(" ") for name in header.removesuffix("\r").split("\t")
        ]
        column_lookup = {
            _normalize_column_name(column): column for column in self.columns
        }
        mapped = [
            column_lookup.get(_normalize_column_name(name)) for name in header_names
        ]
        errors = [
            f"names {column} twice"
            for column in self.columns
            if mapped.count(column) > 1
        ]
        errors += [f"lacks {column}" for column in self.key if column not in mapped]
        return Layout(
            tuple(
                mapped.index(column) if column in mapped else None
                for column in self.columns
            ),
            header.endswith("\r"),
            tuple(
                name
                for name, column in zip(header_names, mapped)
                if name and not column
            ),
            ", ".join(errors) or None,
        )

    def numbered_cells(self) -> list[Column]:
        """Alias columns as `cell_1`, `cell_2`, ..., null-padded so datasets can be unioned."""
        padding = [F.lit(None).cast("string")] * (MAX_WIDTH - len(self.columns))
        padded_columns = [*map(F.col, self.columns), *padding]
        return [
            column.alias(f"cell_{index}")
            for index, column in enumerate(padded_columns, 1)
        ]


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()


# The publisher's file names and column layouts.
TITLES = Dataset(
    "title_basics",
    "title.basics.tsv.gz",
    (
        "tconst",
        "title_type",
        "primary_title",
        "original_title",
        "is_adult",
        "start_year",
        "end_year",
        "runtime_minutes",
        "genres",
    ),
    key=("tconst",),
)
RATINGS = Dataset(
    "title_ratings",
    "title.ratings.tsv.gz",
    ("tconst", "average_rating", "num_votes"),
    key=("tconst",),
)
CREDITS = Dataset(
    "title_principals",
    "title.principals.tsv.gz",
    ("tconst", "ordering", "nconst", "category", "job", "characters"),
    key=("tconst", "nconst"),
)
PEOPLE = Dataset(
    "name_basics",
    "name.basics.tsv.gz",
    (
        "nconst",
        "primary_name",
        "birth_year",
        "death_year",
        "primary_profession",
        "known_for_titles",
    ),
    key=("nconst",),
)

DATASETS = {dataset.name: dataset for dataset in (TITLES, RATINGS, CREDITS, PEOPLE)}
MAX_WIDTH = max(len(dataset.columns) for dataset in DATASETS.values())
