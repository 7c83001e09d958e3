"""Scalar SQL expression builders.

Each function takes Spark SQL expressions, usually column names, and returns a Spark SQL expression.
They compose through string formatting and can be used in ``selectExpr``, ``where`` and ``spark.sql``.
"""
