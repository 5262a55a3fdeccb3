"""Readers and writers: Parquet tables and zones, JSON Lines, CSV and JDBC."""
