"""Batch jobs, organized by domain.

Each job is a function that takes a SparkSession and the input table directory and returns a DataFrame.
Jobs that also write datasets take a ``JobConfig``. Each package lists its jobs in ``__all__``; jobs are composed
of transformations that take and return DataFrames.
"""
