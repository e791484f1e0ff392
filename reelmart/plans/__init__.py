"""Warehouse load pipelines: landing to bronze, bronze to silver, and silver to gold."""
