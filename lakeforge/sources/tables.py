"""Reading the lake's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, *, glob: str | None = None) -> DataFrame:
    """Read back a written Parquet dataset, optionally only files matching ``glob``."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
