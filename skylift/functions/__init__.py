"""Scalar and aggregate expression builders that use only Spark's built-in functions.

They take and return Spark SQL expression strings, so they can be nested and used in ``select``,
``where``, ``agg``, lambdas and ``spark.sql``. ``named`` converts these strings to aliased columns.
"""

from skylift.functions.sql import literal, named

__all__ = ["literal", "named"]
