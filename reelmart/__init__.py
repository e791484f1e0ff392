"""A bronze, silver and gold warehouse for movie-catalogue dumps, built on Spark DataFrames."""

__version__ = "0.1.0"
