"""Helpers for building small test inputs and comparing results against reference SQL."""

import gzip
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, time
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart.expected import load_expected_sql
from reelmart.sources.datasets import DATASETS, Dataset
from reelmart.sources.dumps import Dumps

DAY_1 = date(2025, 1, 1)
DAY_2 = date(2025, 1, 2)
DAY_3 = date(2025, 1, 5)

# Disable broadcast joins and partition coalescing so small tables behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    name: pa.schema(
        [(column, pa.string()) for column in dataset.columns]
        + [("ingestion_date", pa.date32()), ("dw_load_date", _UTC_TIMESTAMP)]
    )
    for name, dataset in DATASETS.items()
} | {
    "landed_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("dataset", pa.string()),
            ("file_path", pa.string()),
            ("modified_at", _UTC_TIMESTAMP),
            ("landed_at", _UTC_TIMESTAMP),
        ]
    ),
    "landed_lines": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
    ),
}
SCHEMAS |= {
    "drifted_files": SCHEMAS["landed_files"],
    "drifted_lines": SCHEMAS["landed_lines"],
}


def at(day: date, hour: int = 1, minute: int = 0) -> datetime:
    return datetime.combine(day, time(hour, minute), UTC)


def title(
    tconst, name="A title", year="2010", runtime="90", genres="Drama", *, day=DAY_1
):
    return (
        tconst,
        "movie",
        name,
        name,
        "0",
        year,
        "\\N",
        runtime,
        genres,
        day,
        at(day),
    )


def rating(tconst, average="7.0", votes="10000", *, day=DAY_1, loaded=None):
    return (tconst, average, votes, day, loaded or at(day))


def credit(
    tconst, nconst, role="director", ordering="1", characters=None, *, day=DAY_1
):
    return (tconst, ordering, nconst, role, None, characters, day, at(day))


def person(nconst, name="Some Name", *, day=DAY_1):
    return (nconst, name, None, None, None, None, day, at(day))


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to each named table in `data_dir`; create other missing tables empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, ())
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
            )
    return str(data_dir)


def create_dumps(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
) -> Dumps:
    return Dumps.at(spark, add_rows(data_dir, **tables))


def land_file(
    directory: Path, dataset: Dataset, rows: Iterable[Sequence], modified: datetime
) -> Path:
    """Write rows from `title`, `rating`, etc. to a gzipped TSV with the given modification time."""
    lines = (
        "\t".join(field or "" for field in row[: len(dataset.columns)]) for row in rows
    )
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / dataset.file_name
    path.write_bytes(gzip.compress("\n".join([dataset.header, *lines, ""]).encode()))
    os.utime(path, (modified.timestamp(), modified.timestamp()))
    return path


def land_day(landing: Path, day: date, modified: date | None = None, **tables) -> None:
    """Write one file per named dataset to the landing directory for `day`."""
    for name, rows in tables.items():
        land_file(landing / str(day), DATASETS[name], rows, at(modified or day))


def make_director_dump(
    votes: str = "10000", *, movies: int = 3, day: date = DAY_1
) -> dict[str, list[tuple]]:
    """Build a dump in which nm1 directs `movies` dramas, each rated 7.0 with `votes` votes."""
    title_ids = [f"tt{i}" for i in range(1, movies + 1)]
    return {
        "title_basics": [title(tconst, day=day) for tconst in title_ids],
        "title_ratings": [rating(tconst, votes=votes, day=day) for tconst in title_ids],
        "title_principals": [credit(tconst, "nm1", day=day) for tconst in title_ids],
        "name_basics": [person("nm1", day=day)],
    }


def data_files(directory: Path) -> dict[Path, int]:
    """Map each Parquet part file under `directory` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def corrupt_parquet_files(directory: Path) -> None:
    """Zero out the Parquet part files under a test directory, preserving sizes and mtimes."""
    for path, mtime_ns in data_files(directory).items():
        path.write_bytes(bytes(path.stat().st_size))
        os.utime(path, ns=(mtime_ns, mtime_ns))


def outage(*_arguments, **_options):
    """Simulate a write failure by raising OSError."""
    raise OSError("made-up outage")


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the shuffle write row count of each stage in the block."""
    sc, row_counts = spark.sparkContext._jsc.sc(), []
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield row_counts
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        row_counts.append(
            sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )


def shuffle_writes(
    spark: SparkSession, job: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run `job` and return each task's shuffle write metrics as (rows, bytes)."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    task_writes = []
    job()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in filter(None, map(tracker.getStageInfo, stage_ids)):
        tasks = sc.statusStore().taskList(stage.stageId, 0, max(stage.numTasks, 1))
        for task_index in range(tasks.size()):
            if (metrics := tasks.apply(task_index).taskMetrics()).isDefined():
                shuffle_metrics = metrics.get().shuffleWriteMetrics()
                task_writes.append(
                    (shuffle_metrics.recordsWritten(), shuffle_metrics.bytesWritten())
                )
    return task_writes


def scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the scratch tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("reelmart-stash-*"))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        (c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*values), key=_sort_key)


def expected_rows(name: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(load_expected_sql(name), data_dir))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the output of `sql`, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
