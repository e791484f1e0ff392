"""End-to-end CLI tests, from gzipped input files to query results."""

import pytest

from reelmart.cli import main
from reelmart.jobs import discover_jobs
from reelmart.sources.datasets import RATINGS
from reelmart.sources.warehouse import CurrentWarehouse
from reelmart.streaming.gold import LivePopularity
from tests.support import DAY_1, DAY_2, land_day, collect_rows, make_director_dump


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ROOT, LANDING and OUT to paths and returns the exit code."""
    land_day(tmp_path / "LANDING", DAY_1, **make_director_dump())

    def run_command(command: str, *extra_args: str) -> int:
        placeholders = ("ROOT", "LANDING", "OUT")
        args = [
            str(tmp_path / arg) if arg.startswith(placeholders) else arg
            for arg in command.split()
        ]
        return main([*args, *extra_args])

    return run_command


def test_dated_flow_output_is_readable_by_sql_jobs_and_streams(
    spark, run, tmp_path, capsys
):
    assert (
        run(
            f"run --root ROOT --landing LANDING --date {DAY_1} --incremental --by-header"
        )
        == 0
    )
    assert run("backfill --root ROOT") == 0

    run("sql --root ROOT --flow dated", "SELECT person_name FROM gold_top_directors")
    assert "Some Name" in capsys.readouterr().out

    run("job silver_ratings --data ROOT/bronze --output OUT --format csv --single-file")
    (export_path,) = (tmp_path / "OUT" / "silver_ratings.csv").glob("*.csv")
    assert "tt1,7.0,10000" in export_path.read_text().splitlines()

    run("stream popularity --data ROOT/bronze --root OUT/live")
    scores_df = LivePopularity(spark, str(tmp_path / "OUT" / "live")).scores.read()
    assert (
        collect_rows(scores_df, "popularity_score", "ingestion_date")
        == [(28.0, DAY_1)] * 3
    )


def test_current_flow_runs_step_by_step_or_daily(spark, run, tmp_path):
    land_day(tmp_path / "LANDING", DAY_2, **make_director_dump("100000", movies=1))
    commands = [
        "init --root ROOT",
        f"load-bronze --root ROOT --landing LANDING --date {DAY_1}",
        "load-silver --root ROOT --text-tables",
        f"load-gold --root ROOT --date {DAY_1}",
        "top-rated --root ROOT --top-n 2",
        f"daily --root ROOT --landing LANDING --date {DAY_2}",
        "purge --root ROOT",
        "publish --root ROOT",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    warehouse = CurrentWarehouse(spark, str(tmp_path / "ROOT"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "ROOT/published/movie_popularity"))
    ) == [("tt1", "A title", 7.0, 100_000, 35.0, DAY_1, DAY_2, 1, 2)]
    assert warehouse.gold["top_rated_by_genre"].read().count() == 2
    assert warehouse.text["title_basics"].read().count() == 3


@pytest.mark.parametrize(
    "name", ["lines", "load-monitor", "titles", "ratings", "credits"]
)
def test_stream_exports_output_table(spark, run, tmp_path, small_dir, name):
    assert run(f"stream {name} --root ROOT --output OUT --data", small_dir) == 0
    assert not spark.read.parquet(str(tmp_path / "OUT" / f"{name}.parquet")).isEmpty()


def test_csv_output_defaults_to_one_file_per_partition(run, tmp_path):
    run(
        "sql --root ROOT --output OUT --format csv",
        "SELECT id FROM range(0, 100, 1, 4)",
    )
    assert len(list((tmp_path / "OUT" / "result.csv").glob("*.csv"))) == 4


def test_run_supports_sampling(spark, run, tmp_path):
    land_day(tmp_path / "LANDING", DAY_2, **make_director_dump(movies=200))
    run(
        f"run --root ROOT --landing LANDING --date {DAY_2} --layer bronze --sample 0.25 --seed 4"
    )
    assert (
        25
        < spark.read.parquet(str(tmp_path / "ROOT/bronze/title_basics.parquet")).count()
        < 75
    )


def test_bronze_load_requires_landing_dir(run):
    with pytest.raises(SystemExit, match="--landing"):
        run("run --root ROOT")


def test_failed_load_returns_exit_code_1(run, tmp_path):
    # Corrupt the file to force a load failure.
    (tmp_path / "LANDING" / str(DAY_1) / RATINGS.file_name).write_bytes(b"not gzip")
    assert run(f"run --root ROOT --landing LANDING --date {DAY_1}") == 1


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert main(["jobs", "genre_pairs"]) == 0
    assert "lift" in capsys.readouterr().out
