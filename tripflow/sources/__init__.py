"""Readers for Parquet tables, CSV files and line streams, using explicit schemas."""
