"""A data warehouse of monthly electricity and macroeconomic data, built and analysed with Spark."""

__version__ = "0.1.0"
