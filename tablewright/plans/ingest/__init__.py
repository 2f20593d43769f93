"""Ingestion jobs that read directories of CSV, JSON or Parquet files instead of a table."""
