"""Predefined queries over an enrolment data directory, each a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; to choose the output
location, call the underlying job in ``rollmatch.plans`` or ``rollmatch.streaming``. The ``*_sql``
modules provide the DuckDB SQL reference implementations that the tests compare against.
"""
