"""Named jobs: each reads the tables it needs from a folder and returns its result DataFrame.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
file (or folder) per table, named ``<table>.parquet``.
"""
