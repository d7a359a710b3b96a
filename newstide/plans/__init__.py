"""Named queries over a news archive: functions of ``(spark, table_dir)`` that return a DataFrame.

Queries that produce output write it to the shared directory, then read it back and return it.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a
straightforward DuckDB reference implementation, which the tests compare the query against.
"""
