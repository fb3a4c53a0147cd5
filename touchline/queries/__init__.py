"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables use a new
temporary workspace; call the job in ``touchline.plans`` or ``touchline.streaming`` to persist the output.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
