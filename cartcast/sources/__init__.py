"""Readers and writers for Parquet tables, CSV exports, uploaded files and job reports."""
