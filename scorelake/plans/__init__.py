"""Named queries and jobs. Each takes ``(spark, input_dir)`` and returns a DataFrame.

Queries are read-only. Jobs also take an ``output_dir``, write their tables there and return the written data. That
directory can then be used as the ``input_dir`` of any query. The ``sql`` directory contains DuckDB SQL reference
implementations of the relational queries, which the tests compare against.
"""
