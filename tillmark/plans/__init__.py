"""Runnable jobs that wire together inputs, operators and outputs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``; if it is omitted, they write to a scratch directory that exists for the lifetime of the application.

Each job module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, used as a reference in tests.
"""
