"""Named jobs over the tables of a data folder.

Each public function takes ``(spark, data_dir)`` and returns the result
DataFrame; ``data_dir`` holds one ``{table}.parquet`` per raw table.
"""
