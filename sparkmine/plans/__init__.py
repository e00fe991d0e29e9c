"""Jobs: read the input tables from a folder, run operators, return or write results.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet file or
folder per input table (``play_history.parquet``, ``artist_catalog.parquet``, ...).
"""
