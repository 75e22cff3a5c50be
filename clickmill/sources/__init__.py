"""Readers and writers: CSV folders, JSON drops, Parquet tables and relational databases."""
