"""Readers and writers: Parquet tables, text and CSV files, the CSV export parser, report sinks."""
