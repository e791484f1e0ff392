"""Tests for the generic operators against plain Python results and under key skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.operators.dedup import most_complete_row, keep_fullest
from reelmart.operators.ranking import top_n_with_rank
from reelmart.operators.skew import (
    COPY,
    DEFAULT_PROBE_FRACTION,
    PROBE_FRACTION,
    Skew,
    repeat_rows,
)
from reelmart.operators.snapshots import pair_with_previous_snapshot
from reelmart.session import broadcast_if_small, create_lookup_df, create_local_df
from tests.support import (
    LARGE_DATA_CONF,
    DAY_1,
    DAY_2,
    DAY_3,
    get_query_plan,
    collect_rows,
    with_settings,
)


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Skewed fact table where a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 1000
    )
    return spark.range(30_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    """Lookup table with two rows for each key below 900."""
    return spark.range(1800).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("value")
    )


def test_window_and_aggregate_dedup_select_most_complete_row(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.randrange(60),
            rng.choice([None, "a", "B", "ｚ", "😀"]),
            rng.choice([None, 9, 10]),
        )
        for _ in range(250)
    ]
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[row[0]].append(row)
    expected = {
        min(versions, key=lambda row: (row.count(None), [(v is None, v) for v in row]))
        for versions in rows_by_key.values()
    }
    df = create_local_df(spark, rows, "key int, text string, number int")
    aggregated_df = df.groupBy("key").agg(
        most_complete_row(["text", "number"]).alias("best")
    )
    for deduped_df in (
        keep_fullest(df, ["key"]),
        aggregated_df.select("key", "best.*"),
    ):
        actual = collect_rows(deduped_df, *df.columns)
        assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_ranks_are_exact_for_small_and_large_n(spark, n):
    df = spark.range(6000).withColumn("group", (F.col("id") < 5998).cast("int"))
    expected = {(5997 - i, 1, i + 1) for i in range(n)} | {(5999, 0, 1), (5998, 0, 2)}
    assert (
        set(collect_rows(top_n_with_rank(df, ["group"], [F.desc("id")], n))) == expected
    )


def test_default_sample_fraction_detects_only_hot_key(spark, facts):
    with with_settings(spark, {PROBE_FRACTION: DEFAULT_PROBE_FRACTION}):
        salt_buckets = Skew.measure(facts, "key", "id").pieces
    assert list(salt_buckets["key"]) == [0] and not salt_buckets["id"]


def test_keys_exceeding_average_partition_size_are_salted(spark):
    df = spark.range(60_000).selectExpr("IF(id < 28000, id % 700, id) AS key")
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert set(Skew.measure(df, "key").pieces["key"]) == set(range(700))


def test_key_with_few_rows_but_high_join_fanout_is_salted(spark):
    left_df = spark.range(20_000).selectExpr("IF(id < 400, 0, id) AS key", "id")
    right_df = left_df.toDF("key", "other")
    with with_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert not Skew.measure(left_df, "key").pieces["key"]
        skew = Skew.measure_pairs(left_df, right_df, "key")
        joined_df = skew.join(left_df, right_df, ["key"], spread_by=["id"])
        assert (
            joined_df.count() == 400 * 400 + 19_600
            and max_partition_fraction(joined_df) < 0.12
        )


def test_join_parallelism_scales_with_row_count_for_compressible_data(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    skew = Skew({"id": {}})
    large_df = spark.range(num_tasks * 500_000)
    lookup_df = spark.range(1000)
    joined_df = skew.sized_for(large_df).join(large_df, lookup_df, ["id"])
    partition_ids = collect_rows(joined_df.selectExpr("spark_partition_id()"))
    assert (
        len(partition_ids) == 1000
        and len(set(partition_ids)) == num_tasks
        and skew.sized_for(lookup_df) == skew
    )


def test_only_small_dataframes_get_broadcast_hint(spark, facts):
    large_df = create_lookup_df(spark, [(key,) for key in range(100_001)], "key bigint")
    with with_settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_query_plan(facts.join(large_df, "key"))
        assert "Broadcast" in get_query_plan(
            facts.join(broadcast_if_small(large_df.limit(5), 5), "key")
        )
        assert facts.join(large_df, "key").count() == facts.dropna().count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = Skew({"key": {0: 11, 7: 3, 950: 2}, "id": {}}).join(
        facts, lookup, ["key"], how
    )
    assert collect_rows(salted_df) == collect_rows(facts.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, lookup):
    with with_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert max_partition_fraction(facts.join(lookup, "key")) > 1 / 3
        assert (
            max_partition_fraction(
                Skew.measure(facts, "key", "id").join(facts, lookup, ["key"])
            )
            < 0.08
        )


@pytest.mark.parametrize(
    "pieces",
    [{"key": {}, "id": {}}, {"key": {0: 11}, "id": {}}, {"key": {0: 11}, "id": {3: 5}}],
    ids=["even", "hot key", "flood of copies"],
)
def test_join_deduplicated_matches_dedup_then_join(facts, lookup, pieces):
    version = F.when(F.col("id") % 7 > 0, F.col("id"))
    facts = facts.select(
        "key", (F.col("id") % 2000).alias("id"), version.alias("version")
    )
    actual_df = Skew(pieces).join_deduplicated(
        facts, keep_fullest, lookup, ["key"], "left"
    )
    expected_df = keep_fullest(facts, ["key", "id"]).join(lookup, "key", "left")
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_salted_full_outer_join_is_rejected(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        Skew({"key": {}}).join(facts, lookup, ["key"], "full")


def test_repeat_rows_fully_expands_large_count_across_partitions(spark):
    counts = [("many", 1_000_001), ("one", 1), ("none", 0)]
    repeated_df = repeat_rows(
        create_local_df(spark, counts, "key string, times bigint"), "times"
    )
    totals_df = repeated_df.groupBy("key").agg(F.count("*"), F.sum(COPY))
    assert collect_rows(totals_df) == [
        ("many", 1_000_001, sum(range(1_000_001))),
        ("one", 1, 0),
    ]
    assert (
        max_partition_fraction(repeated_df) < 3 / spark.sparkContext.defaultParallelism
    )


def test_rows_are_paired_with_previous_snapshot(spark):
    rows = [(DAY_1, None, 1), (DAY_2, None, 2), (DAY_1, "gap", 3), (DAY_3, "gap", 4)]
    df = create_local_df(spark, rows, "ingestion_date date, key string, value int")
    paired_df = pair_with_previous_snapshot(df, ["key"], [DAY_1, DAY_2, DAY_3])
    assert set(
        paired_df.select("key", "ingestion_date", "old.value", "new.value").collect()
    ) == {
        (None, DAY_1, None, 1),
        (None, DAY_2, 1, 2),
        (None, DAY_3, 2, None),
        ("gap", DAY_1, None, 3),
        ("gap", DAY_2, 3, None),
        ("gap", DAY_3, None, 4),
    }
