"""Full extraction of relational tables over JDBC, read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_table(spark: SparkSession, url: str, table: str, *,
                   partition_column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None,
                   properties: dict[str, str] | None = None,
                   fetch_size: int = 10_000) -> DataFrame:
    """Every row of ``table``.

    With a numeric ``partition_column`` and its bounds, the read is split
    into ``num_partitions`` range queries run by executors in parallel (the
    bounds only shape the ranges; rows outside them are still read).
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_sql_table(spark, url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)
