"""Input tables read from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema.

    Parquet files are read with the schema of ``engagekit.schemas``; a column
    whose stored type cannot be read as the declared type fails the scan.
    Filters and column selections applied later are pushed into the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, d).activity``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
