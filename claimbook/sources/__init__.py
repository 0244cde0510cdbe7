"""Readers for Parquet tables, file directories, zipped ledgers and registry files."""
