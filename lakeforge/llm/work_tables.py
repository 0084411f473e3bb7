"""Intermediate tables of the text jobs, written to the cluster's shared folder.

A written table cuts the lineage: executors lost later do not force earlier
steps to run again, and a step that two later steps read runs once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeforge.session import new_work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def partitions(spark: SparkSession) -> int:
    """Number of parts that the jobs deal their rows into."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def write_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder, free the disk of its shuffles, and read it back."""
    return write_in_turn([df], job)


def write_in_turn(frames: list[DataFrame], job: str) -> DataFrame:
    """:func:`write_table` for all rows of ``frames``, one after the other: only one frame's shuffles are on disk at a time."""
    spark = frames[0].sparkSession
    path = new_work_dir(spark, job)
    with _freed_shuffles(spark):
        for df in frames:
            df.write.mode("append").parquet(path)
    return spark.read.schema(frames[0].schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """:func:`write_table` for the length of a block; its files go at the end, so results drawn from it must be written within."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    with _freed_shuffles(spark):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
