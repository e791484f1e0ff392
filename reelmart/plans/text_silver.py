"""Silver tables that mirror the dump schemas, for queries not limited to recent movies.

All rows and columns are kept as strings. Cleaning only trims whitespace and normalizes
missing-value tokens to null.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.bronze import union_dataset_tables
from reelmart.plans.steps import Steps, failures_logged
from reelmart.sources.datasets import DATASETS, LOADED, Dataset
from reelmart.sources.dumps import Dumps, read_cells
from reelmart.sources.folders import scratch_path
from reelmart.sources.warehouse import CurrentWarehouse


def rebuild_text_tables(
    warehouse: CurrentWarehouse, dumps: Dumps | None = None
) -> dict[str, int]:
    """Rebuild the four tables from one dump each (bronze by default) and return row counts."""
    dumps = dumps or warehouse.dumps()

    def rebuild_table(dataset: Dataset) -> int:
        df = read_cells(dumps[dataset], *dataset.columns)
        return warehouse.text[dataset.name].replace(
            df.withColumn(LOADED, F.current_timestamp())
        )

    tasks = {
        name: partial(rebuild_table, dataset) for name, dataset in DATASETS.items()
    }
    with failures_logged(warehouse.error_log, "rebuild_text_tables"):
        return Steps(warehouse.spark).run("silver", tasks)


def silver_text_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest dumps in full and return the union of all four text tables.

    Values are trimmed and nulls normalized. Use these tables for series, shorts and older films,
    which the typed tables exclude.
    """
    warehouse = CurrentWarehouse(spark, scratch_path(spark, "warehouse"))
    rebuild_text_tables(warehouse, Dumps.at(spark, data_dir).latest())
    return union_dataset_tables(warehouse.text)
