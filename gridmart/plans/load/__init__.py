"""Warehouse loading: constraints, upserts, period replacement, views and the daily run."""
