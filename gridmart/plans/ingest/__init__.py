"""Ingest landed API pages, CSV files and workbooks into staged records."""
