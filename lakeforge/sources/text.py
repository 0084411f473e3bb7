"""Line-oriented text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or directory of files: ``file_path``, ``value``."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), "value"))
