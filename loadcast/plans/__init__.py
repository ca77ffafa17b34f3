"""Jobs and queries over a folder of tables.

Each public function takes ``(spark, tables)`` where ``tables`` is the folder
holding ``<name>.parquet`` tables, and returns a DataFrame.  Jobs that the
team runs end to end also write their tables under the session's shared
folder (see ``loadcast.workspace``) and return what they wrote.
Constants ending in ``_SQL`` state the same result in plain SQL over the
same tables; the tests run them on DuckDB and compare.
"""
