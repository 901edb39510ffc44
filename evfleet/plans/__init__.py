"""The jobs of the package: normalization, loads, history, reports, checks.

Each job has a DataFrame-level function and an ``*_at(spark, root, ...)``
function that reads the landed tables under ``root`` and runs it.
"""
