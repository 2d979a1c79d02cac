"""Jobs: read the input tables of a folder, run the operators, write stores.

Every job takes ``(spark, data_dir, ...)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame. Jobs that keep a
store write it under ``store`` (default: a new folder under the session's
shared folder) and return the stored copy.
"""
