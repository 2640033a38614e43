"""Ready-to-run queries of the form ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``NAME.parquet``. Queries that publish tables write to a new folder under
``spark.checkpoint.dir``; to publish to a custom location, call the job in ``docketry.plans`` or
``docketry.streaming``. Each ``*_sql`` module contains DuckDB SQL reference queries for the corresponding module,
which the tests use to verify results.
"""
