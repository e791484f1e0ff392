"""Every job that has a SQL statement of its own name returns exactly what the statement does."""

from collections.abc import Callable
from pathlib import Path

import pytest

import reelmart
from reelmart.expected import load_expected_sql
from reelmart.jobs import discover_jobs
from reelmart.session import run_concurrently
from tests.support import assert_matches_sql

JOB_NAMES_WITH_SQL = {
    path.stem for path in Path(reelmart.__file__).parent.rglob("*.sql")
}
JOBS = [job for name, job in discover_jobs().items() if name in JOB_NAMES_WITH_SQL]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, job, small_dir, rough_dir, empty_dir):
    sql = load_expected_sql(job.__name__)

    def compare_on(data_dir: str) -> Callable[[], int]:
        return lambda: assert_matches_sql(job(spark, data_dir), sql, data_dir)

    folders = {"sample": small_dir, "rough": rough_dir, "empty": empty_dir}
    rows = run_concurrently(
        spark, {name: compare_on(folder) for name, folder in folders.items()}
    )
    assert rows["rough"] > 0
