"""Named queries: functions that take ``(spark, source_dir)`` and return one DataFrame.

Each query is self-contained. If it needs a stored table or model, it builds it first in a workspace
under ``output_dir`` if provided, and otherwise in a new subdirectory of ``spark.checkpoint.dir``.
Each ``*_sql`` module provides the equivalent DuckDB SQL for its query module, for use in tests.
"""
