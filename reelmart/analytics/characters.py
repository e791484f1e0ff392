"""Extract character names from credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.cells import json_strings
from reelmart.sources.dumps import Dumps, read_cells


def explode_characters(credits: DataFrame) -> DataFrame:
    """Return one row per title, person and character name. Only JSON string arrays are parsed."""
    return (
        read_cells(credits, "tconst", "nconst", "characters")
        .dropna()
        .withColumn("character_name", F.explode(json_strings("characters")))
        .withColumn("character_name", F.trim("character_name"))
        .where(F.col("character_name") != "")
        .drop("characters")
        .distinct()
    )


def character_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the characters each person plays in the latest credits dump.

    Credits store characters as a JSON array, which cannot be filtered or joined on directly. This
    job explodes it into one row per title, person and character.
    """
    return explode_characters(Dumps.at(spark, data_dir).latest().credits)
