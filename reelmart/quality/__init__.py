"""Data quality checks for source, loaded and cleaned data."""
