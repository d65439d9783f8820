"""Reading the Parquet tables of an input folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUBE_TABLES = ("airport_cube", "territory_cube")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
