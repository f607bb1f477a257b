"""Jobs: build one source's database, or annotate variants, from input tables.

Every job function has the form ``job(spark, tables_dir, ...)`` and returns a
DataFrame; ``tables_dir`` holds the input tables as ``<name>.parquet``.  Build
jobs write their database(s), manifest and rejects below the session's
checkpoint folder (or ``out_dir``) and return the database as read back.
"""
