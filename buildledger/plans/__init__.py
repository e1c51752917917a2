"""Jobs over a folder of tables: each reads what it needs and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters; jobs that write tables take
a ``work_dir`` and otherwise use a fresh folder under ``spark.checkpoint.dir``.
"""
