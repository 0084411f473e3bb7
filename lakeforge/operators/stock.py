"""Stock that is sold out, from sale events in the order of their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sold_out(events: DataFrame, products: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """(produto_id, estoque, sold_out_at, evento_id, units_sold): the event at which each product's sales reach its stock.

    ``events`` has each event once (evento_id, produto_id, data_venda, quantidade); a null quantity sells nothing, a negative one gives
    stock back. Sales are added up in order of event time, then of event id. Events are summed per slice of time first: from each slice's
    sum and highest running sum follows the slice in which the stock runs out, so a product that sells all the time is
    spread over tasks by slice and only one of its slices is looked at again. Products that are never sold out have no row.
    """
    events = events.select("produto_id", "evento_id", "data_venda", F.coalesce("quantidade", F.lit(0)).cast("long").alias("n"),
                           F.floor(F.unix_seconds("data_venda") / slice_seconds).alias("slice"))
    events = events.join(products.select("produto_id", "estoque"), "produto_id")
    within = Window.partitionBy("produto_id", "slice").orderBy("data_venda", "evento_id").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("running", F.sum("n").over(within))
    slices = running.groupBy("produto_id", "slice").agg(F.first("estoque").alias("stock"), F.sum("n").alias("sum"), F.max("running").alias("top"))
    earlier = Window.partitionBy("produto_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0)))
    reached = F.when(F.col("before") + F.col("top") >= F.col("stock"), F.struct("slice", "before"))
    last = slices.groupBy("produto_id").agg(F.sum("sum").alias("units_sold"), F.min(reached).alias("last")).where("last is not null")
    last = last.select("produto_id", "units_sold", F.col("last.slice").alias("slice"), F.col("last.before").alias("before"))
    at = F.min(F.struct("data_venda", "evento_id")).alias("at")
    return (running.join(last, ["produto_id", "slice"]).where(F.col("before") + F.col("running") >= F.col("estoque"))
            .groupBy("produto_id", "estoque", "units_sold").agg(at)
            .select("produto_id", "estoque", F.col("at.data_venda").alias("sold_out_at"), F.col("at.evento_id").alias("evento_id"), "units_sold"))
