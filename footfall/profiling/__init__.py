"""Data quality and profiling reports for the session table."""
