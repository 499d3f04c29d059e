"""Named queries: functions of ``(spark, folder)``, where ``folder`` contains the standard tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each package also
contains simple DuckDB reference implementations of its queries, one per ``.sql`` file. The
tests compare each query's result with that of its reference SQL.
"""
