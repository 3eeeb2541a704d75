"""Job definitions.

Each job is a function ``(spark, data_dir, settings=DEFAULTS)`` that reads its inputs, writes any
tables it is responsible for, and returns its result. Each job module has a companion ``_sql``
module with equivalent DuckDB queries, which the tests use as a reference implementation.
"""
