"""Data sources and sinks: dump files, the landing zone, stored tables and exports."""
