"""Named queries that each run a plan, job or stream over the standard tables in a data directory.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Intermediate output is written to a
scratch directory. If the result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds
the equivalent DuckDB query, and the tests compare the two results.
"""
