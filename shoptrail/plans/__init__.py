"""Predefined plans that run the library's jobs and reports on a dataset directory.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes goes to a new
workspace under ``spark.checkpoint.dir``. Most plans have a matching ``*_SQL`` constant: a DuckDB
reference query, written for clarity rather than scale, that the tests compare against. For plans
with approximate results, ``*_EXACT_SQL`` computes the exact values.
"""
