"""Upsert and full refresh of a stored table, both with primary key validation."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.operators.dedup import missing_count
from reelmart.sources.folders import Scratch
from reelmart.sources.tables import DELETED, SnapshotTable

log = logging.getLogger(__name__)

CREATED = "dw_create_date"
UPDATED = "dw_update_date"
CREATE_RUN = "create_run"
UPDATE_RUN = "update_run"

UpdateRule = Callable[[Column, Column], Column]


class KeyViolation(ValueError):
    """Raised when a load is rejected because its source has duplicate or null keys."""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for one upsert. After a full rewrite, `written` is the table's row count."""

    inserted: int
    updated: int
    deleted: int
    written: int


def any_differs(*columns: str) -> UpdateRule:
    """Build a rule that updates a row only if any of `columns` changed (null-safe comparison)."""

    def has_changed(old: Column, new: Column) -> Column:
        before, after = (
            F.struct(*(row[name] for name in columns)) for row in (old, new)
        )
        return before != after

    return has_changed


def upsert(
    table: SnapshotTable,
    source: DataFrame,
    run_date: date | None = None,
    run_number: int | None = None,
    *,
    update_when: UpdateRule | None = None,
    delete_missing: bool = False,
    sparse: bool = False,
) -> MergeCounts:
    """Atomically merge `source` into `table` on the table's primary key.

    New keys are inserted. Matched keys are updated, subject to `update_when(old, new)` if given.
    Keys missing from the source are retained unless `delete_missing` is set. Audit columns, if
    present, are set to `run_date` and `run_number` on insert or update.

    An unconditional merge affects most rows and rewrites the table. A conditional merge writes
    only the changed rows. A `sparse` merge does the same and also avoids shuffling unmatched target
    rows; use it for sources that contain few of the target's keys, such as streaming micro-batches.
    """
    if sparse and delete_missing:
        raise ValueError(
            "a sparse merge does not look at the keys that its source lacks"
        )
    target = table.read()
    rewrite = update_when is None and not sparse
    with Scratch(table.spark) as scratch:
        if sparse and table.revision().generation:
            # Materialize the source so Spark knows its size and can broadcast a small key set.
            source = scratch.stash(source)
            target = target.join(
                source.select(*table.key), list(table.key), "left_semi"
            )
        matches = match_rows(
            target,
            source,
            table.key,
            update_when=update_when,
            delete_missing=delete_missing,
        )
        return apply_matches(table, matches, run_date, run_number, rewrite=rewrite)


def match_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    update_when: UpdateRule | None = None,
    delete_missing: bool = False,
) -> DataFrame:
    """Plan an upsert, returning the `old` and `new` structs and the merge `action` for each key.

    The action is `insert`, `update`, `delete`, `keep`, or `refuse` for a primary key violation.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(F.col("_violation"), "refuse")
        .when(old.isNull(), "insert")
        .when(new.isNull(), "delete" if delete_missing else "keep")
        .when(update_when(old, new) if update_when else F.lit(True), "update")
        .otherwise("keep")
    )
    return (
        target.select(*key, _value_struct(target, key).alias("old"))
        .join(_group_by_key(source, key), list(key), "full")
        .select(*key, old, new, action.alias("action"))
    )


def apply_matches(
    table: SnapshotTable,
    matches: DataFrame,
    run_date: date | None,
    run_number: int | None = None,
    *,
    rewrite: bool = False,
) -> MergeCounts:
    """Apply the output of `match_rows` to `table`, counting the actions during the write."""
    action = F.col("action")
    observation = Observation()
    actions = ("insert", "update", "delete", "refuse")
    df = matches.observe(
        observation, *(F.count_if(action == name).alias(name) for name in actions)
    )
    df = df.where(action != ("delete" if rewrite else "keep")).select(
        *(
            _merged_column(table, name, run_date, run_number).alias(name)
            for name in table.columns
        ),
        (action == "delete").alias(DELETED),
    )
    write = table.replace if rewrite else table.patch
    rows_written = write(
        df, check=lambda: _require_valid_keys(table, observation.get["refuse"])
    )
    metrics = observation.get
    counts = MergeCounts(
        metrics["insert"], metrics["update"], metrics["delete"], rows_written
    )
    log.info("%s: %s", table.name, counts)
    return counts


def full_refresh(table: SnapshotTable, source: DataFrame) -> int:
    """Overwrite the table, unless `source` violates its primary key. Return the row count."""
    observation = Observation()
    df = _group_by_key(source, table.key).observe(
        observation, F.count_if("_violation").alias("refuse")
    )
    return table.replace(
        df.select(*table.key, "new.*"),
        check=lambda: _require_valid_keys(table, observation.get["refuse"]),
    )


def _value_struct(df: DataFrame, key: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in key))


def _group_by_key(source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by key and flag duplicate or null keys, reusing the shuffle the load already needs."""
    return source.groupBy(*key).agg(
        F.first(_value_struct(source, key)).alias("new"),
        ((F.count("*") > 1) | (missing_count(key) > 0)).alias("_violation"),
    )


def _merged_column(
    table: SnapshotTable, name: str, run_date: date | None, run_number: int | None
) -> Column:
    if name in table.key:
        return F.col(name)
    action = F.col("action")
    old_value = F.col("old")[name]
    if name in (CREATED, UPDATED, CREATE_RUN, UPDATE_RUN):
        should_set = action == ("insert" if name in (CREATED, CREATE_RUN) else "update")
        audit_value = run_date if name in (CREATED, UPDATED) else run_number
        return F.when(should_set, F.lit(audit_value)).otherwise(old_value)
    return F.when(action == "keep", old_value).otherwise(F.col("new")[name])


def _require_valid_keys(table: SnapshotTable, violations: int) -> None:
    if violations:
        raise KeyViolation(
            f"{table.name}: {violations} value(s) of ({', '.join(table.key)}) are repeated or null "
            "in the source; the table is unchanged"
        )
