"""Predefined queries: functions of ``(spark, data_dir)`` that run a report or job end to end.

``data_dir`` contains the input tables. Queries that write output take a ``target`` directory,
which defaults to a new one under the shared directory. Streaming queries replay their input table
and return once all available data is processed. The ``*_SQL`` constants are equivalent DuckDB
queries, used to verify the results independently.
"""
