"""Incremental ingestion of each day's files and tables into the data folder, leaving earlier days unchanged."""
