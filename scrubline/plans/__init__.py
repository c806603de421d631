"""Batch jobs, grouped by domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``; without one they write to a new folder in the shared scratch space.
"""
