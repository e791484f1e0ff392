"""Reports built on the cleaned catalogue."""
