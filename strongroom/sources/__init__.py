"""Data sources and sinks: source system extracts, CSV folders and Parquet tables."""
