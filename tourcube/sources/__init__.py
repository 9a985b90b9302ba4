"""Readers for input tables, CSV files and Parquet folders."""
