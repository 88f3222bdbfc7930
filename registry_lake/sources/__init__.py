"""Readers and writers: Parquet tables, CSV files, JDBC databases, the landing area."""
