"""Parallelism for CPU-heavy row parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Split an input that has fewer partitions than task slots, before heavy parsing.

    A table stored as one row group or one unsplittable file is scanned by a
    single task, so JSON decoding or tokenizing would run on one core. Such
    input is dealt round-robin over ``min_partitions`` (default: the task
    slots). An input that already has enough partitions, as any large table
    has, is returned unchanged and costs no shuffle. Only the partition count
    of the planned scan is inspected; no job runs.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(target)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
