"""Readers and writers for Parquet directories, stored API responses and relational databases."""
