"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Queries that save tables or models write to a new scratch directory under Spark's shared checkpoint
directory; call the function in ``tillcast.jobs`` to choose the output path. Where a result can be specified
exactly, a ``.sql`` file next to the query gives an independent reference implementation, and tests compare the two.
"""
