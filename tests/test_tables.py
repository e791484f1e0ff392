"""Tests for table overwrites, upserts, partial failures and protection of unmanaged files."""

import random
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart.operators.merge import (
    KeyViolation,
    MergeCounts,
    any_differs,
    full_refresh,
    upsert,
)
from reelmart.session import create_local_df
from reelmart.sources.folders import Folder, Scratch, scratch_path, stash
from reelmart.sources.tables import LogTable, PartitionedTable, SnapshotTable
from reelmart.sources.warehouse import AUDIT_DATES_SCHEMA
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    data_files,
    get_query_plan,
    collect_rows,
    scratch_tables,
)

KEYED_SCHEMA = "key string, value int"
DATED_SCHEMA = "value int, ingestion_date date"


@pytest.fixture
def keyed(spark, tmp_path):
    """Snapshot table seeded with a=1 and b=null on DAY_1."""
    table = SnapshotTable(
        Folder(spark, str(tmp_path)) / "keyed",
        f"{KEYED_SCHEMA}, {AUDIT_DATES_SCHEMA}",
        ["key"],
    )
    upsert(table, create_local_df(spark, [("a", 1), ("b", None)], KEYED_SCHEMA), DAY_1)
    return table


@pytest.fixture
def dated(spark, tmp_path):
    table = PartitionedTable(Folder(spark, str(tmp_path)) / "dated", DATED_SCHEMA)
    table.replace(create_local_df(spark, [(1, DAY_1), (2, DAY_2)], DATED_SCHEMA))
    return table


@pytest.mark.parametrize("kind", [LogTable, PartitionedTable, SnapshotTable])
def test_new_table_reads_as_empty_with_declared_schema(spark, tmp_path, kind):
    table = kind(Folder(spark, str(tmp_path)) / "new", DATED_SCHEMA)
    before_create_df = table.read()
    table.create()
    for df in (before_create_df, table.read()):
        assert df.isEmpty() and df.dtypes == [
            ("value", "int"),
            ("ingestion_date", "date"),
        ]


def test_upsert_sets_update_date_on_matches_and_preserves_unmatched_rows(spark, keyed):
    counts = upsert(
        keyed, create_local_df(spark, [("a", 1), ("c", 3)], KEYED_SCHEMA), DAY_2
    )
    assert counts == MergeCounts(inserted=1, updated=1, deleted=0, written=3)
    assert collect_rows(keyed.read()) == [
        ("a", 1, DAY_1, DAY_2),
        ("b", None, DAY_1, None),
        ("c", 3, DAY_2, None),
    ]


def test_conditional_upsert_writes_only_changed_rows(spark, keyed, tmp_path):
    files_before = data_files(tmp_path)
    condition = any_differs("value")
    source_df = create_local_df(spark, [("a", None), ("b", None)], KEYED_SCHEMA)
    assert upsert(keyed, source_df, DAY_2, update_when=condition) == MergeCounts(
        0, 1, 0, 1
    )
    assert upsert(keyed, source_df, DAY_3, update_when=condition) == MergeCounts(
        0, 0, 0, 0
    )
    assert collect_rows(keyed.read()) == [
        ("a", None, DAY_1, DAY_2),
        ("b", None, DAY_1, None),
    ]
    assert files_before.items() <= data_files(tmp_path).items()


def test_sparse_upsert_prefilters_target_with_broadcast_semi_join(
    spark, keyed, monkeypatch
):
    def capture_matches(_table, matches, *_args, **_kwargs):
        return get_query_plan(matches), collect_rows(matches, "key", "action")

    monkeypatch.setattr("reelmart.operators.merge.apply_matches", capture_matches)
    plan, actions = upsert(
        keyed, create_local_df(spark, [("a", 2)], KEYED_SCHEMA), sparse=True
    )
    assert "BroadcastHashJoin LeftSemi" in plan and actions == [("a", "update")]


def test_repeated_upserts_match_reference_dict(spark, keyed):
    rng = random.Random(5)
    expected = {"a": 1, "b": None}
    for step in range(14):
        source = {key: rng.choice([None, step]) for key in rng.sample("abcdefgh", 4)}
        delete_missing = step % 3 == 0
        expected = source if delete_missing else expected | source
        upsert(
            keyed,
            create_local_df(spark, list(source.items()), KEYED_SCHEMA),
            update_when=any_differs("value"),
            delete_missing=delete_missing,
            sparse=step % 3 == 1,
        )
        assert collect_rows(keyed.read(), "key", "value") == sorted(expected.items())
    assert keyed.revision().generation == 2


@pytest.mark.parametrize("load", [upsert, full_refresh])
@pytest.mark.parametrize(
    "rows", [[("c", 1), ("c", 1)], [(None, 1)]], ids=["repeated", "null"]
)
def test_source_with_duplicate_or_null_keys_is_rejected(spark, keyed, load, rows):
    rows_before = collect_rows(keyed.read())
    with pytest.raises(KeyViolation):
        load(
            keyed,
            create_local_df(spark, [(*row, DAY_2, None) for row in rows], keyed.schema),
        )
    assert collect_rows(keyed.read()) == rows_before


@pytest.mark.parametrize(
    "rule", [None, any_differs("value")], ids=["rewrite", "changes"]
)
def test_failed_upsert_leaves_table_unchanged(spark, keyed, rule):
    rows_before = collect_rows(keyed.read())
    value = (
        F.when(F.col("id") < 9, 1)
        .otherwise(F.raise_error("made-up failure"))
        .alias("value")
    )
    failing_df = spark.range(10).select(F.col("id").cast("string").alias("key"), value)
    with pytest.raises(PySparkException, match="made-up failure"):
        upsert(keyed, failing_df, DAY_2, update_when=rule)
    assert collect_rows(keyed.read()) == rows_before
    upsert(
        keyed, create_local_df(spark, [("c", 3)], KEYED_SCHEMA), DAY_2, update_when=rule
    )
    assert collect_rows(keyed.read()) == [*rows_before, ("c", 3, DAY_2, None)]


def test_partition_overwrite_leaves_other_partitions_untouched(spark, dated, tmp_path):
    day_1_dir = tmp_path / "dated" / f"ingestion_date={DAY_1}"
    files_before = data_files(day_1_dir)
    dated.replace_partitions(create_local_df(spark, [(5, DAY_2)], DATED_SCHEMA))
    assert collect_rows(dated.read()) == [(1, DAY_1), (5, DAY_2)]
    assert data_files(day_1_dir) == files_before


def test_partition_overwrite_clears_target_dates_without_input_rows(spark, dated):
    dated.replace_partitions(
        create_local_df(spark, [], DATED_SCHEMA), covering=[DAY_2, DAY_3]
    )
    assert collect_rows(dated.read()) == [(1, DAY_1)]


def test_empty_input_does_not_truncate_partitioned_table(spark, dated, caplog):
    assert dated.replace(create_local_df(spark, [], DATED_SCHEMA)) == 0
    assert dated.read().count() == 2 and "nothing written" in caplog.text
    dated.replace(create_local_df(spark, [(3, DAY_3)], DATED_SCHEMA))
    assert collect_rows(dated.read()) == [(3, DAY_3)]


def test_directory_with_unmanaged_files_is_not_overwritten(spark, dated, tmp_path):
    unmanaged_file = tmp_path / "dated" / "notes.txt"
    unmanaged_file.write_text("not part of the table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        dated.replace(create_local_df(spark, [(3, DAY_3)], DATED_SCHEMA))
    assert unmanaged_file.exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = stash(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_tables_are_deleted_on_context_exit_unless_retained(spark):
    scratch_before = scratch_tables(spark)
    with Scratch(spark) as scratch:
        scratch.stash(spark.range(1))
        retained_df = scratch.keep(scratch.stash(spark.range(2)))
    assert retained_df.count() == 2 and len(scratch_tables(spark) - scratch_before) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "trial")
