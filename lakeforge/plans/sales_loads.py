"""Loads of the sales export: by increment, under the source's constraints, and into a daily table that follows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import loads
from lakeforge.operators.quality import apply_defaults
from lakeforge.session import ensure_utc, new_work_dir
from lakeforge.sources.tables import read_table

DATASET, TABLE = "vendas", "purchases"
SALES_SCHEMA = ("venda_id bigint, cliente_id bigint, produto_id bigint, data_venda timestamp_ntz, quantidade int, "
                "valor_unitario decimal(12,2), desconto decimal(5,4)")


def load_new_sales(sales: DataFrame, lake_root: str, load_id: str) -> DataFrame:
    """Add the sales above the bookmark to the lake and return all sales loaded so far, with the load that brought each."""
    added = loads.append_increment(sales, "venda_id", lake_root, DATASET, TABLE, load_id)
    print(f"load {load_id}: {added} new sales")
    return loaded_sales(sales.sparkSession, lake_root)


def loaded_sales(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every sale in the lake once."""
    return loads.read_increments(spark, f"{SALES_SCHEMA}, _load_id string", lake_root, DATASET, TABLE)


def one_per_sale(sales: DataFrame) -> DataFrame:
    """Each ``venda_id`` once; of rows that share one but differ, the smallest."""
    others = [c for c in sales.columns if c != "venda_id"]
    once = sales.groupBy("venda_id").agg(F.min(F.struct(*others)).alias("row"))
    return once.select("venda_id", *[F.col("row")[c].alias(c) for c in others])


def checked_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale once, its default discount filled in, with ``accepted`` and, in ``rejected_by``, the columns that break a constraint."""
    sales = apply_defaults(one_per_sale(sales), {"desconto": 0})
    known = [parents.select(key).dropna().distinct().withColumn(f"{key}_known", F.lit(True))
             for key, parents in (("cliente_id", customers), ("produto_id", products))]
    joined = sales.join(known[0], "cliente_id", "left").join(known[1], "produto_id", "left")
    holds: dict[str, Column] = {
        "cliente_id": F.col("cliente_id_known"), "produto_id": F.col("produto_id_known"), "quantidade": F.col("quantidade") > 0,
        "valor_unitario": F.col("valor_unitario") >= 0, "desconto": F.col("desconto").between(0, 1)}
    broken = F.concat_ws(",", *[F.when(~F.coalesce(rule, F.lit(False)), column) for column, rule in holds.items()])
    return joined.select(*sales.columns, (broken == "").alias("accepted"), F.when(broken != "", broken).alias("rejected_by"))


def constrained_sales_load_job(sales: DataFrame, customers: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Write the sales that keep every constraint to ``<path>/accepted=true`` and the others, with reasons, to ``<path>/accepted=false``.

    Both tables come from one write, so they always belong to the same run and no sale is in both or in neither.
    """
    checked = checked_sales(sales, customers, products)
    checked.write.mode("overwrite").partitionBy("accepted").parquet(path)
    written = sales.sparkSession.read.schema(checked.schema).parquet(path).select(*checked.columns)
    written.groupBy("accepted").count().show()
    return written


def constrained_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of the export, accepted or quarantined."""
    ensure_utc(spark)
    return constrained_sales_load_job(*(read_table(spark, root, t) for t in ("purchases", "shoppers", "products")),
                                      new_work_dir(spark, "constrained_sales"))


def paid_value() -> Column:
    """What a sale earned, exactly; a missing price adds nothing and a missing discount is none."""
    factor = F.lit(1).cast("decimal(5,4)") - F.coalesce("desconto", F.lit(0).cast("decimal(5,4)"))
    value = F.col("quantidade").cast("decimal(10,0)") * F.col("valor_unitario")
    return F.coalesce((value * factor).cast("decimal(30,6)"), F.lit(0).cast("decimal(30,6)"))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales, items and revenue per date of sale."""
    return sales.groupBy(F.to_date("data_venda").alias("dt")).agg(
        F.count(F.lit(1)).alias("num_vendas"), F.sum("quantidade").cast("bigint").alias("itens"),
        F.round(F.sum(paid_value()), 2).cast("double").alias("faturamento"))


DAILY_SCHEMA = "dt date, num_vendas bigint, itens bigint, faturamento double, refreshed_by string"


def refresh_daily_sales(spark: SparkSession, lake_root: str, load_id: str) -> DataFrame:
    """Bring the daily table up to date after a load: only the days that it brought a sale for are computed and written again."""
    sales = loaded_sales(spark, lake_root)
    touched = sales.where(F.col("_load_id") == load_id).select(F.to_date("data_venda").alias("dt")).distinct()
    days = (daily_sales(sales.join(touched, F.to_date("data_venda") == F.col("dt"), "left_semi"))
            .withColumn("refreshed_by", F.lit(load_id)))
    path = f"{loads.table_location(lake_root, DATASET, 'daily_sales')}"
    (days.repartition("dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select("dt", "num_vendas", "itens", "faturamento", "refreshed_by")


# Expected-result SQL (DuckDB).
ONE_PER_SALE_SQL = """
WITH once AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY venda_id ORDER BY cliente_id, produto_id, data_venda, quantidade,
                             valor_unitario NULLS FIRST, desconto NULLS FIRST) = 1)
"""

CONSTRAINED_SALES_LOAD_SQL = ONE_PER_SALE_SQL + """
, c AS (
  SELECT * REPLACE (coalesce(desconto, 0) AS desconto), nullif(concat_ws(',',
    CASE WHEN cliente_id IS NULL OR cliente_id NOT IN (SELECT cliente_id FROM shoppers) THEN 'cliente_id' END,
    CASE WHEN produto_id IS NULL OR produto_id NOT IN (SELECT produto_id FROM products) THEN 'produto_id' END,
    CASE WHEN quantidade > 0 THEN NULL ELSE 'quantidade' END,
    CASE WHEN valor_unitario >= 0 THEN NULL ELSE 'valor_unitario' END,
    CASE WHEN coalesce(desconto, 0) BETWEEN 0 AND 1 THEN NULL ELSE 'desconto' END), '') AS rejected_by
  FROM once)
SELECT * EXCLUDE (rejected_by), rejected_by IS NULL AS accepted, rejected_by FROM c
"""
