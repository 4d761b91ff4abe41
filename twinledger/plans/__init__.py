"""Batch jobs, organized by domain.

Each module defines DataFrame transformations, followed by its jobs: functions that take
``(spark, data_dir)``, read the input tables, apply the transformations and write the results.
"""
