"""Batch jobs, organized by domain.

Each module has up to three layers: DataFrame transformations, functions that apply them to a `Warehouse`,
and job entry points, which take `(spark, data_dir, settings)` and return their result.
"""
