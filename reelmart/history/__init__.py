"""Change history of the catalogue across dumps."""
