"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.overlap import common_members
from lakeforge.sources.tables import read_table


def recommend_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` other products for each product, those whose buyers overlap most with its own.

    The similarity of two products is the share of customers who bought both among those who bought either.
    """
    bought = sales.where("quantidade > 0").select("produto_id", "cliente_id").dropna().distinct()
    buyers = bought.groupBy("produto_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = common_members(bought, "produto_id", "cliente_id")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("left").alias("produto_id"), F.col("right").alias("recommended_id")),
        F.struct(F.col("right").alias("produto_id"), F.col("left").alias("recommended_id")))).alias("p"), "common").select("p.*", "common")
    sized = (both.join(buyers, "produto_id").join(buyers.select(F.col("produto_id").alias("recommended_id"), F.col("n").alias("m")), "recommended_id")
             .withColumn("similarity", F.col("common") / (F.col("n") + F.col("m") - F.col("common"))))
    best = Window.partitionBy("produto_id").orderBy(F.desc("similarity"), "recommended_id")
    return (sized.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("produto_id", "rank", "recommended_id", F.col("common").alias("common_buyers"), "similarity"))


def also_bought_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommendations for every product sold."""
    return recommend_products(read_table(spark, root, "purchases"))


# Expected-result SQL (DuckDB).
ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT produto_id, cliente_id FROM purchases WHERE quantidade > 0 AND produto_id IS NOT NULL AND cliente_id IS NOT NULL),
n AS (SELECT produto_id, count(*) AS n FROM b GROUP BY ALL),
c AS (SELECT x.produto_id, y.produto_id AS recommended_id, count(*) AS common
      FROM b x JOIN b y ON x.cliente_id = y.cliente_id AND x.produto_id <> y.produto_id GROUP BY ALL),
s AS (SELECT c.*, common / (n.n + m.n - common) AS similarity FROM c JOIN n USING (produto_id) JOIN n m ON m.produto_id = recommended_id)
SELECT produto_id, CAST(row_number() OVER w AS INTEGER) AS rank, recommended_id, CAST(common AS BIGINT) AS common_buyers, similarity
FROM s WINDOW w AS (PARTITION BY produto_id ORDER BY similarity DESC, recommended_id) QUALIFY row_number() OVER w <= 10
"""
