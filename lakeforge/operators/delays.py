"""Exact percentiles per group without sorting or holding a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int], *, width: int = 1_000_000) -> DataFrame:
    """(group, rows, p<percent>..., largest): values that occur, at position percent x rows / 100, rounded up, in ascending order.

    ``value`` is a whole number. Rows are counted per bucket of ``width`` values; the counts tell which buckets hold the wanted positions.
    Those are counted again in about sqrt(width) parts, and only the parts that hold a position value by value. So only counts are ever
    sorted, however large the group. The buckets looked into, at most one per group and percent, are sent to every task.
    Null groups and values are left out.
    """
    step = math.isqrt(width - 1) + 1
    values = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value, F.floor(F.col(value) / width).alias("bucket"))
              .withColumn("part", F.floor((F.col(value) - F.col("bucket") * width) / step)))
    places = {p: F.floor((F.col("rows") * p + 99) / 100) for p in percents}
    wanted = F.lit(False)
    for place in places.values():
        wanted |= (place > F.col("before")) & (place <= F.col("before") + F.col("n"))
    rows = F.count(F.lit(1)).alias("n")
    found = [group, "rows", "largest", "before"]

    def earlier(*within: str, order: str) -> F.Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    everything = Window.partitionBy(group)
    buckets = (values.groupBy(group, "bucket").agg(rows, F.max(value).alias("top"))
               .select(group, "bucket", "n", F.sum("n").over(everything).alias("rows"), F.max("top").over(everything).alias("largest"),
                       earlier(group, order="bucket").alias("before")).where(wanted).drop("n"))
    parts = (values.join(F.broadcast(buckets), [group, "bucket"]).groupBy(*found, "bucket", "part").agg(rows)
             .withColumn("before", F.col("before") + earlier(group, "bucket", order="part")).where(wanted).drop("n"))
    single = (values.join(F.broadcast(parts), [group, "bucket", "part"]).groupBy(*found, "bucket", "part", value).agg(rows)
              .withColumn("upto", F.col("before") + earlier(group, "bucket", "part", order=value) + F.col("n")))
    return single.groupBy(group, "rows", "largest").agg(*[F.min(F.when(F.col("upto") >= place, F.col(value))).alias(f"p{p}") for p, place in places.items()])
