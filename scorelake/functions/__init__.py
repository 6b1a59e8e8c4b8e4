"""Scalar SQL expression builders.

Except for the HTML readers, each function takes SQL expressions, usually column names, and returns a SQL
expression composed of Spark built-ins for use in ``selectExpr``, ``where`` or ``expr``. This lets DataFrame jobs
and registered SQL functions share a single definition.
"""
