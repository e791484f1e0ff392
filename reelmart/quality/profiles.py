"""Data profiling for landed files and raw tables, before any cleaning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.cells import MISSING_SPELLINGS, NULL_TOKENS
from reelmart.functions.times import days_late
from reelmart.operators.dedup import missing_count
from reelmart.operators.sampling import Sample
from reelmart.operators.snapshots import pair_with_previous_snapshot
from reelmart.plans.dated_silver import parse_raw_rows
from reelmart.plans.strict_silver import select_dedup_candidates
from reelmart.session import union_all
from reelmart.sources.datasets import DATASETS, DATE, LOADED, TITLES, Dataset
from reelmart.sources.dumps import Dumps, read_cells
from reelmart.sources.landing import (
    LandedLines,
    dataset_property,
    is_data_line,
    is_known_dataset,
)


def check_files(landing: LandedLines) -> DataFrame:
    """Validate the header and count lines by type for each file of a known dataset.

    Lines are pre-aggregated by file and field count, so only counts are joined to the manifest.
    """
    line_text = F.col("line_text")
    is_header = F.col("line_no") == 1
    tab_count = F.octet_length(line_text) - F.octet_length(
        F.replace(line_text, F.lit("\t"))
    )
    line_counts_df = landing.lines.groupBy(
        "file_id",
        F.when(is_header, line_text).alias("header"),
        F.when(is_data_line(), tab_count + 1).alias("cells"),
    ).count()
    header = F.col("header")
    field_count = F.col("cells")
    expected_field_count = dataset_property(lambda dataset: len(dataset.columns))
    return (
        landing.manifest.where(is_known_dataset())
        .join(line_counts_df, "file_id", "left")
        .groupBy("file_id", "dataset")
        .agg(
            F.bool_or(header.eqNullSafe(dataset_property(lambda d: d.header))).alias(
                "header_ok"
            ),
            _count_rows_where(field_count.isNotNull()).alias("data_lines"),
            _count_rows_where(field_count.isNull() & header.isNull()).alias(
                "blank_lines"
            ),
            _count_rows_where(field_count < expected_field_count).alias("short_lines"),
            _count_rows_where(field_count > expected_field_count).alias("long_lines"),
        )
    )


def repeated_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the duplicate keys in each dump, with their total and distinct row counts."""
    keyed_df = read_cells(raw, *dataset.columns).dropna(subset=dataset.key)
    ids = (
        name if name in dataset.key else F.lit("").alias(name)
        for name in ("tconst", "nconst")
    )
    return (
        keyed_df.groupBy(keyed_df.columns)
        .count()
        .groupBy(*dataset.key, DATE)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .where(F.col("row_count") > 1)
        .select(DATE, *ids, "row_count", "version_count")
    )


def profile_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile missing values, padding, cardinality and max length per dump and source column.

    All columns are profiled in one scan. Partial aggregation by value before the shuffle
    distributes the exact distinct count and reduces frequent values to one row per task.
    """
    value, stored = F.col("value"), F.col("stored")
    value_counts_df = (
        raw.unpivot(DATE, list(dataset.columns), "column_name", "stored")
        .groupBy(DATE, "column_name", F.trim(stored).alias("value"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(stored != F.trim(stored)).alias("padded"),
        )
    )
    is_present = ~value.isin(*MISSING_SPELLINGS)
    return value_counts_df.groupBy(DATE, "column_name").agg(
        F.sum("count").alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_count"),
        _count_rows_where(value.isin(*NULL_TOKENS)).alias("token_count"),
        _count_rows_where(value == "").alias("blank_count"),
        _count_rows_where(is_present, "padded").alias("padded_count"),
        F.count_if(is_present).alias("distinct_count"),
        F.max(F.when(is_present, F.length(value))).alias("max_length"),
    )


def count_by_completeness(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count deduplication candidates by cleaning `rule`, dump and number of populated fields.

    Rows and columns come from the cleaning functions, so the counts match those used in cleaning.
    """

    def score_completeness(
        rule: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*key_columns, DATE)
        ]
        populated_count = len(value_columns) - missing_count(value_columns)
        return df.select(
            F.lit(rule).alias("rule"), DATE, populated_count.alias("filled_cells")
        )

    strict_df = score_completeness(
        "strict", select_dedup_candidates(raw, dataset), ["movie_id", "person_id"]
    )
    dump_row_count = F.sum("row_count").over(Window.partitionBy("rule", DATE))
    return (
        strict_df.union(
            score_completeness("lenient", parse_raw_rows(raw, dataset), dataset.key)
        )
        .groupBy("rule", DATE, "filled_cells")
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", F.col("row_count") / dump_row_count)
    )


def key_churn(dumps: Dumps, dataset: Dataset, max_loss_ratio: float = 0.1) -> DataFrame:
    """Count the keys retained, added and removed between consecutive dumps.

    `looks_truncated` is set if the fraction of keys removed exceeds `max_loss_ratio`. Check it
    before a full refresh, which would silently delete the keys missing from a truncated file.
    """
    keys_df = read_cells(dumps[dataset], *dataset.key).dropna().distinct()
    in_old = F.isnotnull("old")
    in_new = F.isnotnull("new")
    return (
        pair_with_previous_snapshot(
            keys_df.withColumn("listed", F.lit(True)), dataset.key, dumps.dates(dataset)
        )
        .where(F.isnotnull("previous_date"))
        .groupBy(DATE, "previous_date")
        .agg(
            F.count_if(in_old & in_new).alias("kept_keys"),
            F.count_if(~in_old).alias("added_keys"),
            F.count_if(~in_new).alias("lost_keys"),
            (F.count_if(~in_new) > max_loss_ratio * F.count_if(in_old)).alias(
                "looks_truncated"
            ),
        )
    )


def load_times(raw: DataFrame) -> DataFrame:
    """Return each dump's row count, load duration and late-arriving row statistics.

    Load timestamps are truncated to whole seconds before the duration is computed.
    """
    load_epoch_seconds = F.unix_seconds(LOADED)
    return raw.groupBy(DATE).agg(
        F.count("*").alias("row_count"),
        (F.max(load_epoch_seconds) - F.min(load_epoch_seconds)).alias(
            "duration_seconds"
        ),
        F.count_if(days_late() > 0).alias("late_rows"),
        F.greatest(F.max(days_late()), F.lit(0)).alias("max_days_late"),
    )


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header and field counts against its dataset's schema.

    The dated pipeline reads fields by position and tolerates ragged lines, so schema drift would
    go undetected. Returns one row per file, with `header_ok` and counts of data, blank, short and
    long lines.
    """
    return check_files(LandedLines.at(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys in every dump of all four datasets.

    A `version_count` of 1 means harmless exact duplicates; a higher count means conflicting rows
    that deduplication must resolve. Returns one row per dataset, date and key.
    """
    return _for_each_dataset(Dumps.at(spark, data_dir), repeated_keys)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in every dump of all four datasets.

    Compare dates to detect changes in how the publisher formats, pads or omits values.
    All counts are exact.
    """
    return _for_each_dataset(Dumps.at(spark, data_dir), profile_columns)


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump's distribution of the completeness score used to rank duplicates.

    Returns one row per dataset, `rule`, date and `filled_cells` value. The strict rule counts only
    the columns it keeps, as strings; the lenient rule counts all of them, after casting. A shift
    towards lower scores means that the source data has become sparser.
    """
    return _for_each_dataset(Dumps.at(spark, data_dir), count_by_completeness)


def dump_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained, added and removed key counts per dump, and flag possible truncation.

    Returns one row per dataset and date, excluding the first date. A dump is flagged if more than
    10% of the previous dump's keys are missing.
    """
    dumps = Dumps.at(spark, data_dir)
    return _for_each_dataset(dumps, lambda _, dataset: key_churn(dumps, dataset))


def load_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, duration and lateness of every bronze load.

    Returns one row per dataset and date. A row is late if its UTC load date is after its dump
    date, which shows how long a dump takes to arrive in full.
    """
    return _for_each_dataset(Dumps.at(spark, data_dir), lambda raw, _: load_times(raw))


def sample_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% sample of the raw title rows for quick development runs.

    Rows are sampled individually across all dumps and left uncleaned, so the sample has the same
    data quality issues as the full table.
    """
    return Sample().draw(Dumps.at(spark, data_dir).titles).select(*TITLES.columns, DATE)


def _for_each_dataset(
    dumps: Dumps, check: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    return union_all(
        [
            check(dumps[dataset], dataset).select(F.lit(name).alias("dataset"), "*")
            for name, dataset in DATASETS.items()
        ]
    )


def _count_rows_where(condition: Column, count_column: str = "count") -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(count_column))))
