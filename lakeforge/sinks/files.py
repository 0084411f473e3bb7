"""File sinks: Parquet, CSV and word-count text, each replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, *, compression: str = "snappy",
                  mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet dataset (gzip, snappy or zstd)."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, *, quote_all: bool = False,
              mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header line; ``quote_all`` quotes every field."""
    (df.write.mode(mode).option("header", True).option("quoteAll", quote_all)
     .csv(path))


def count_line(style: str):
    """Text form of a (word, count) row: ``tab`` gives word<TAB>n, ``tuple`` gives ('word', n)."""
    if style == "tab":
        return F.concat_ws("\t", F.col("word"), F.col("count").cast("string"))
    if style == "tuple":
        return F.format_string("('%s', %d)", F.col("word"), F.col("count"))
    raise ValueError(f"unknown count line style {style!r}")


def write_counts_text(counts: DataFrame, path: str, *, style: str, order: list) -> None:
    """Write one text line per (word, count) row in the given global order.

    The sort is a range-partitioned distributed sort, so part files follow one
    another in order and no single task receives all rows.
    """
    (counts.orderBy(*order).select(count_line(style).alias("value"))
     .write.mode("overwrite").text(path))


def read_counts_text(spark, path: str, *, style: str) -> DataFrame:
    """Parse lines written by :func:`write_counts_text` back into (word, count)."""
    lines = spark.read.text(path)
    if style == "tab":
        sep = F.length("value") - F.locate("\t", F.reverse("value")) + 1
        return lines.select(F.substring("value", F.lit(1), sep - 1).alias("word"),
                            F.substring("value", sep + 1, F.length("value")).cast("bigint")
                            .alias("count"))
    if style == "tuple":
        parts = F.regexp_extract_all("value", F.lit(r"^\('(.*)', (\d+)\)$"), 1)
        nums = F.regexp_extract_all("value", F.lit(r"^\('(.*)', (\d+)\)$"), 2)
        return lines.select(parts[0].alias("word"), nums[0].cast("bigint").alias("count"))
    raise ValueError(f"unknown count line style {style!r}")
