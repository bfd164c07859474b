"""Query plans: one function per query, ``(spark, tables_dir, ...) -> DataFrame``.

Each function reads the tables it needs from ``tables_dir`` (a folder of
``<table>.parquet``), declares its plan with the DataFrame API and returns it
unevaluated.  Parameters have the defaults the service and dashboard use.
"""
