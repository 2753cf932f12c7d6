"""Readers and writers for CSV, Parquet, JDBC, SQL text and the table store."""
