"""Readers and writers for API pages, wide CSV files, workbooks, CSV zones, databases and the warehouse."""
