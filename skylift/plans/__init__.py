"""Batch jobs, organized by subject area.

Each job is a function with the signature ``(spark, data_dir, *, options)`` that returns a
DataFrame. It reads its input tables and passes them to a transformation in the same module, which
works on DataFrames from any source. A ``.sql`` file named after the job holds the reference query
used by the tests.

Jobs that write output accept a ``warehouse`` and default to a new scratch warehouse.
"""
