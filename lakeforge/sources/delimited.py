"""Delimited text and JSON input with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, path: str, *, header: bool = True,
                      delimiter: str = ",", sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header line and column types inferred from the values.

    Inference costs an extra pass over the data; ``sampling_ratio`` below 1
    infers from a sample. Declare a schema instead for production loads.
    """
    return (spark.read.option("header", header).option("delimiter", delimiter)
            .option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path))


def read_json_records(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """JSON records (one per line, or whole files with ``multi_line``) with inferred types."""
    return spark.read.option("multiLine", multi_line).json(path)
