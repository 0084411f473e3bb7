"""Customer accounts: merged where they share an e-mail address, and scored by what they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.sales_loads import ONE_PER_SALE_SQL, one_per_sale, paid_value
from lakeforge.session import ensure_utc, new_work_dir, shared_dir
from lakeforge.sinks.files import write_parquet
from lakeforge.sources.tables import read_table

SLICES = 10_000


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """One row per customer: accounts with the same e-mail, but for case and surrounding spaces, are one.

    The smallest id is kept; a missing city or state comes from the next account that has one. Accounts with an empty or
    missing e-mail stay alone.
    """
    email = F.lower(F.trim("email"))
    alone = F.when(F.coalesce(email, F.lit("")) == "", F.col("cliente_id"))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("cliente_id"))).alias(c)
    merged = accounts.withColumns({"email": email, "_alone": alone}).groupBy("email", "_alone").agg(
        F.min("cliente_id").alias("kept"), F.min_by("nome", "cliente_id").alias("nome"), first("cidade"), first("estado"),
        F.min("criado_em").alias("criado_em"), F.sort_array(F.collect_set("cliente_id")).alias("ids"))
    return merged.select(F.col("kept").alias("cliente_id"), "nome", "email", "cidade", "estado", "criado_em",
                         F.array_remove("ids", F.col("kept")).alias("merged_ids"))


def merge_customers_job(accounts: DataFrame, sales: DataFrame, path: str) -> DataFrame:
    """Write the merged customers to ``<path>/customers`` and all sales, moved to the kept accounts, to ``<path>/sales``.

    Sales of unknown customers are kept unchanged. Returns the customers with their number of sales.
    """
    spark = accounts.sparkSession
    write_parquet(merge_accounts(accounts), f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    moved = merged.select(F.explode("merged_ids").alias("cliente_id"), F.col("cliente_id").alias("kept"))
    rows = sales.join(moved, "cliente_id", "left").withColumn("cliente_id", F.coalesce("kept", "cliente_id")).select(*sales.columns)
    write_parquet(rows, f"{path}/sales")
    counts = spark.read.parquet(f"{path}/sales").select("cliente_id", "venda_id").distinct().groupBy("cliente_id").agg(F.count("venda_id").alias("num_vendas"))
    write_parquet(merged.join(counts, "cliente_id", "left").fillna({"num_vendas": 0}), f"{path}/customers")
    return spark.read.parquet(f"{path}/customers")


def customer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Customers after accounts that share an e-mail were merged."""
    ensure_utc(spark)
    return merge_customers_job(read_table(spark, root, "shoppers"), read_table(spark, root, "purchases"), new_work_dir(spark, "customer_merge"))


def smaller_counts(rows: DataFrame, value: str, number: Column) -> DataFrame:
    """(value, smaller): for each distinct value, how many rows have a smaller one.

    ``number`` gives the value as a number. Equal values are counted first; the counts are added up in slices of the range of values, and
    the slices' sums in turn, so no task sees all rows.
    """
    counts = rows.groupBy(value, number.cast("double").alias("_number")).agg(F.count(F.lit(1)).alias("n"))
    low, high = counts.agg(F.min("_number"), F.max("_number")).first()
    width = max(1e-9, ((high or 0) - (low or 0)) / SLICES)
    sliced = counts.withColumn("_slice", F.floor((F.col("_number") - F.lit(low or 0.0)) / width))
    sums = sliced.groupBy("_slice").agg(F.sum("n").alias("sum"))  # at most SLICES + 1 rows
    before = sums.select("_slice", (F.sum("sum").over(Window.orderBy("_slice")) - F.col("sum")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("_slice").orderBy(value)) - F.col("n")
    return (sliced.withColumn("inside", inside).join(F.broadcast(before), "_slice")
            .select(value, (F.col("before") + F.col("inside")).alias("smaller")))


def score_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each buying customer's latest sale, number of sales and spending, with a score from 1 to 5 for each.

    A score is 1 + 5 x L / N, rounded down, where L of all N customers have a smaller value; equal values get equal scores. Sales of nothing
    and of unknown customers don't count.
    """
    shared_dir(sales.sparkSession)
    bought = one_per_sale(sales.where("quantidade > 0")).join(customers.select("cliente_id").distinct(), "cliente_id", "left_semi")
    scored = bought.groupBy("cliente_id").agg(
        F.max("data_venda").alias("last_sale"), F.count(F.lit(1)).alias("num_vendas"),
        F.round(F.sum(paid_value()), 2).alias("total_gasto")).checkpoint()
    customers_scored = scored.count()
    measures = {"recency_score": ("last_sale", F.unix_micros(F.col("last_sale").cast("timestamp"))),
                "frequency_score": ("num_vendas", F.col("num_vendas")), "value_score": ("total_gasto", F.col("total_gasto"))}
    rows = scored
    for score, (value, number) in measures.items():
        rank = (1 + F.floor(5 * F.col("smaller") / F.lit(customers_scored))).cast("int").alias(score)
        rows = rows.join(smaller_counts(scored, value, number).select(value, rank), value)
    return rows.select("cliente_id", "last_sale", "num_vendas", F.col("total_gasto").cast("double").alias("total_gasto"), *measures)


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Whom a campaign should address: customers scored by how recently, how often and for how much they bought."""
    ensure_utc(spark)
    return score_customers(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"))


# Expected-result SQL (DuckDB).
CUSTOMER_MERGE_SQL = """
WITH a AS (SELECT *, nullif(lower(trim(email, ' ')), '') AS e FROM shoppers),
m AS (
  SELECT min(cliente_id) AS cliente_id, arg_min(nome, cliente_id) AS nome, arg_min(lower(trim(email, ' ')), cliente_id) AS email,
         arg_min(cidade, cliente_id) FILTER (cidade IS NOT NULL) AS cidade, arg_min(estado, cliente_id) FILTER (estado IS NOT NULL) AS estado,
         min(criado_em) AS criado_em, list_sort(list(DISTINCT cliente_id)) AS ids
  FROM a GROUP BY e, CASE WHEN e IS NULL THEN cliente_id END
), n AS (SELECT m.cliente_id, count(DISTINCT venda_id) AS num_vendas FROM (SELECT cliente_id, unnest(ids) AS id FROM m) m
         JOIN purchases p ON p.cliente_id = m.id GROUP BY ALL)
SELECT cliente_id, nome, email, cidade, estado, criado_em, ids[2:] AS merged_ids, CAST(coalesce(num_vendas, 0) AS BIGINT) AS num_vendas
FROM m LEFT JOIN n USING (cliente_id)
"""

CUSTOMER_VALUE_SCORES_SQL = ONE_PER_SALE_SQL.replace("SELECT * FROM purchases", "SELECT * FROM purchases WHERE quantidade > 0") + """
, c AS (
  SELECT cliente_id, max(data_venda) AS last_sale, CAST(count(*) AS BIGINT) AS num_vendas,
         round(coalesce(sum(CAST(quantidade * valor_unitario AS DECIMAL(20, 2)) * CAST(1 - coalesce(desconto, 0) AS DECIMAL(6, 4))), 0), 2) AS total_gasto
  FROM once WHERE cliente_id IN (SELECT cliente_id FROM shoppers) GROUP BY cliente_id)
SELECT cliente_id, last_sale, num_vendas, CAST(total_gasto AS DOUBLE) AS total_gasto,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY num_vendas) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_gasto) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM c
"""
