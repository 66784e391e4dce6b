"""Whole jobs: each function takes a session and the folder holding the demand
tables (``<root>/<table>.parquet``), and returns the job's result DataFrame."""
