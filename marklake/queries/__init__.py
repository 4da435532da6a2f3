"""Built-in queries over a directory of input tables.

Every public function here takes ``(spark, tables)`` and returns a DataFrame. ``tables`` is a
directory with one ``NAME.parquet`` per input schema. Queries that write tables use a new workspace
under ``spark.checkpoint.dir``; to choose the output path, call the job in ``plans`` or
``streaming`` directly.

Each module has a companion ``MODULE_sql`` with the equivalent DuckDB SQL, used by the tests.
"""
