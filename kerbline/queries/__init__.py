"""Predefined queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Queries use the default study and, unless their name says otherwise, exact quartiles. Queries that
write data use a new folder under ``spark.checkpoint.dir``; those that save a report also take a
``report_folder``. Where a query can be expressed in SQL, a ``*_SQL`` constant next to the function
holds the DuckDB equivalent, and the tests compare the two results.
"""
