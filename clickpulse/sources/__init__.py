"""Readers and writers: Parquet tables, landing folders and the message broker."""
