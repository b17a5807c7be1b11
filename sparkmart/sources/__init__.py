"""Readers and writers: staged CSV lines, Parquet, JSON documents, file listings."""
