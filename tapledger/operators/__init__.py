"""Back-office batch jobs, grouped by domain.

Each module has two layers. Transformations take DataFrames and return a DataFrame. Jobs take
``(spark, source)`` and keyword parameters; they read the tables, apply a transformation, write any
persistent output under ``out``, and return the resulting rows.
"""
