"""Run load steps, log failures by step, and checkpoint progress so that runs can resume."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart.session import run_concurrently, create_local_df
from reelmart.sources.folders import Folder
from reelmart.sources.tables import LogTable

log = logging.getLogger(__name__)

T = TypeVar("T")

_FINISHED = "finished"


class StepFailed(RuntimeError):
    """Raised when a load step fails. Wraps the cause and stores the step name in `step`."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"{step}: {cause}")
        self.step = step


class RunJournal:
    """Tracks the completed steps of a run in marker files that survive a crash."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._done = set(folder.children())

    @classmethod
    def open(
        cls,
        runs_dir: Folder,
        label: str,
        *,
        resume: bool,
        inputs: Mapping[str, str] | None = None,
    ) -> "RunJournal":
        """Start a run or, with `resume`, continue the latest if it is unfinished and has `label`.

        Older runs are never resumed because later runs may have overwritten their tables. `inputs`
        maps the initial steps to their sources. If any source has changed since the run stopped, a
        new run carries over the completed initial steps with unchanged inputs and reruns the rest.
        """
        latest_run = max(runs_dir.children(), default="0_")
        previous = cls(runs_dir / latest_run)
        input_markers = {
            step: f"{step}@{source}" for step, source in (inputs or {}).items()
        }
        resumable = (
            resume
            and latest_run.partition("_")[2] == label
            and not previous.has(_FINISHED)
        )
        if resumable and all(map(previous.has, input_markers.values())):
            log.info("resuming run %s", latest_run)
            return previous
        folder = runs_dir / f"{previous.number + 1:08d}_{label}"
        folder.create()
        journal = cls(folder)
        for step, marker in input_markers.items():
            journal.record(marker)
            if resumable and previous.has(marker) and previous.has(step):
                journal.record(step)
        return journal

    @classmethod
    def last_finished(cls, runs_dir: Folder) -> int:
        """Return the number of the latest completed run, or 0 if there is none."""
        journals = (cls(runs_dir / name) for name in reversed(runs_dir.children()))
        return next(
            (journal.number for journal in journals if journal.has(_FINISHED)), 0
        )

    @property
    def number(self) -> int:
        """The run number, starting at 1."""
        return int(self._folder.name.partition("_")[0])

    def has(self, step: str) -> bool:
        return step in self._done

    def record(self, step: str) -> None:
        self._folder.mark(step)
        self._done.add(step)

    def finish(self) -> None:
        self.record(_FINISHED)


@dataclass(frozen=True)
class Steps:
    """Runs a layer's independent table writes concurrently, up to `workers` at a time."""

    spark: SparkSession
    journal: RunJournal | None = None
    workers: int = 6

    def run(self, layer: str, tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
        """Run the tasks not yet recorded in the journal and return their results by table name."""
        pending = {
            name: partial(self._run_one, f"{layer}.{name}", task)
            for name, task in tasks.items()
            if not (self.journal and self.journal.has(f"{layer}.{name}"))
        }
        return run_concurrently(self.spark, pending, self.workers)

    def _run_one(self, step: str, task: Callable[[], T]) -> T:
        try:
            result = task()
        except Exception as error:
            raise StepFailed(step, error) from error
        if self.journal:
            self.journal.record(step)
        return result


@contextmanager
def failures_logged(error_log: LogTable, job: str) -> Iterator[None]:
    """Append any exception to the error log with its step, message and timestamp, then re-raise."""
    try:
        yield
    except Exception as error:
        log.error("%s failed: %s", job, error)
        entry = (job, error.step if isinstance(error, StepFailed) else job, str(error))
        schema = "proc_name string, error_row string, error_desc string"
        try:
            error_df = create_local_df(error_log.spark, [entry], schema)
            error_log.append(error_df.withColumn("logged_at", F.current_timestamp()))
        except Exception:
            log.exception("the failure could not be written to the error log")
        raise
