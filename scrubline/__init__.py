"""Cleaning, publishing and reporting jobs for dirty tabular data on Spark."""

__version__ = "0.2.0"
