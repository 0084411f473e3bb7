"""Sales warehouse: revenue and sale count by customer state and product category.

Sales (``purchases``) join their customer (``shoppers``) for the state and
their product (``products``) for the category and list price. Revenue is the
exact decimal sum of quantity times list price, rounded once to 2 places.

Plan shape: sales are first reduced to one row per (customer, product), so that
the joins move few rows and a customer with many sales is already collapsed.
Spark picks each join by the sizes it finds and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.ordered import totals_before
from lakeforge.session import ensure_utc
from lakeforge.sources.tables import read_table

SALES = "purchases"
CUSTOMERS = "shoppers"
PRODUCTS = "products"
IDS_PER_SLICE = 100_000  # sales looked at by one task when ids give the order


def star_join(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its customer's state and its product's category and list price.

    Inner joins: a sale without a customer or product row is dropped. Keys are
    unique in both dimensions, so no sale multiplies.
    """
    prod = products.select("produto_id", "categoria", "preco")
    cust = customers.select("cliente_id", "estado")
    with_product = sales.join(prod, "produto_id")
    joined = with_product.join(cust, "cliente_id")
    return joined.select(
        "venda_id", "cliente_id", "produto_id", "estado", "categoria", "quantidade",
        "preco", (F.col("quantidade") * F.col("preco")).alias("valor"))


def sales_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue at list price and sale count per (state, category), highest revenue first."""
    prod = products.select("produto_id", "categoria", "preco")
    cust = customers.select("cliente_id", "estado")
    # One row per customer and product first: a customer with very many sales moves few rows.
    pairs = (sales.groupBy("cliente_id", "produto_id")
             .agg(F.sum("quantidade").alias("quantidade"), F.count(F.lit(1)).alias("_n")))
    lines = pairs.join(prod, "produto_id").join(cust, "cliente_id")
    grouped = (lines.groupBy("estado", "categoria")
               .agg(F.sum(F.col("quantidade") * F.col("preco")).alias("_total"), F.sum("_n").alias("_n")))
    return (grouped.select(
        "estado", "categoria",
        F.round(F.col("_total"), 2).cast("double").alias("total_vendido"),
        F.col("_n").cast("bigint").alias("num_vendas"))
        .orderBy(F.desc("total_vendido"), "estado", "categoria"))


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id; rows sharing a ``venda_id`` are copies of each other."""
    return sales.dropDuplicates(["venda_id"])


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose non-null customer or product id has no parent row.

    A null reference is not checked, as with SQL foreign keys.
    """
    cust = customers.select("cliente_id").dropna().distinct().withColumn("_c", F.lit(True))
    prod = products.select("produto_id").dropna().distinct().withColumn("_p", F.lit(True))
    base = sales.select("venda_id", "cliente_id", "produto_id")
    flagged = base.join(cust, "cliente_id", "left")
    flagged = flagged.join(prod, "produto_id", "left")
    no_c = F.col("cliente_id").isNotNull() & F.col("_c").isNull()
    no_p = F.col("produto_id").isNotNull() & F.col("_p").isNull()
    return (flagged.where(no_c | no_p)
            .select("venda_id", "cliente_id", "produto_id",
                    F.when(no_c & no_p, "both").when(no_c, "cliente").otherwise("produto")
                    .alias("missing")))


def revenue_by_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """List-price revenue beside revenue actually paid, per month and category.

    Paid revenue is quantity x unit price paid x (1 - discount), with an
    omitted discount taken as 0 and sales without a paid price left out of
    that sum. Both sums are exact decimals rounded once to 2 places.
    """
    prod = products.select("produto_id", "categoria", "preco")
    lines = sales.select("produto_id", "data_venda", "quantidade",
                                        "valor_unitario", "desconto").join(prod, "produto_id")
    paid = (F.col("quantidade") * F.col("valor_unitario")
            * (F.lit(1) - F.coalesce("desconto", F.lit(0).cast("decimal(5,4)"))))
    return (lines.groupBy(F.trunc("data_venda", "month").alias("mes"), "categoria")
            .agg(F.count(F.lit(1)).alias("num_vendas"),
                 F.round(F.sum(F.col("quantidade") * F.col("preco")), 2).cast("double")
                 .alias("receita_lista"),
                 F.round(F.sum(paid), 2).cast("double").alias("receita_paga"))
            .orderBy("mes", "categoria"))


def invalid_state_codes(customers: DataFrame) -> DataFrame:
    """Customers whose state is not an upper-case two-letter code.

    ``estado_limpo`` is the trimmed, upper-cased value when that is a valid
    code (' sp' gives 'SP'), else null (spelled-out names, one letter, null).
    """
    return (customers.where(F.col("estado").isNull() | ~F.col("estado").rlike(r"^[A-Z]{2}\z"))
            .select("cliente_id", "estado", cleaned_state(F.col("estado")).alias("estado_limpo")))


def cleaned_state(estado) -> F.Column:
    """Trimmed, upper-cased state code when that is two letters A-Z, else null."""
    cleaned = F.upper(F.trim(estado))
    return F.when(cleaned.rlike(r"^[A-Z]{2}\z"), cleaned)


def state_summary(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customers, distinct sales and list-price revenue per cleaned state code.

    Customers are counted from the customer table (with or without sales);
    sales are counted once per sale id and must have a customer and product.
    States that cannot be cleaned form one group with a null code. Sales are
    reduced to one row per customer before they meet the customer table.
    """
    cust = customers.select("cliente_id", cleaned_state(F.col("estado")).alias("estado"))
    per_state_customers = cust.groupBy("estado").agg(F.count(F.lit(1)).alias("clientes"))
    lines = distinct_sales(sales).select("cliente_id", "produto_id", "quantidade").join(products.select("produto_id", "preco"), "produto_id")
    per_customer = lines.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("quantidade") * F.col("preco")).alias("_total"))
    per_state_sales = (per_customer.join(cust, "cliente_id")
                       .groupBy("estado").agg(F.sum("_n").alias("vendas"),
                                              F.sum("_total").alias("_total")))
    a, b = per_state_customers.alias("a"), per_state_sales.alias("b")
    both = a.join(b, F.col("a.estado").eqNullSafe(F.col("b.estado")), "full_outer")
    return both.select(
        F.coalesce("a.estado", "b.estado").alias("estado"),
        F.coalesce("clientes", F.lit(0)).cast("bigint").alias("clientes"),
        F.coalesce("vendas", F.lit(0)).cast("bigint").alias("vendas"),
        F.round(F.col("_total"), 2).cast("double").alias("receita"))


def late_sales(sales: DataFrame, tolerance_days: int = 1) -> DataFrame:
    """Sales dated more than ``tolerance_days`` before the latest date among
    the sales with a lower id: rows that reached the export late.

    Copies of a sale count once. ``dias_atraso`` is how many days earlier
    than that latest date the sale is dated.
    """
    distinct = distinct_sales(sales.select("venda_id", "data_venda").dropna())
    ordered = totals_before(distinct, ["venda_id"], F.floor(F.col("venda_id") / IDS_PER_SLICE), maxima={"ultima_anterior": F.col("data_venda")})
    lag = (F.unix_micros(F.col("ultima_anterior").cast("timestamp"))
           - F.unix_micros(F.col("data_venda").cast("timestamp"))) / 86_400_000_000
    return (ordered.where(F.col("data_venda")
                          < F.col("ultima_anterior") - F.make_dt_interval(days=F.lit(tolerance_days)))
            .select("venda_id", "data_venda", "ultima_anterior", lag.alias("dias_atraso")))


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    ensure_utc(spark)
    return (read_table(spark, root, SALES), read_table(spark, root, CUSTOMERS),
            read_table(spark, root, PRODUCTS))


def sales_by_state_category(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: revenue and sale count by customer state and product category."""
    sales, customers, products = _tables(spark, root)
    return sales_summary(sales, customers, products)


def sales_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Sales enriched with state, category, list price and line value."""
    sales, customers, products = _tables(spark, root)
    return star_join(sales, customers, products)


def sales_summary_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The sales report counting each sale id once, as the export repeats rows."""
    sales, customers, products = _tables(spark, root)
    return sales_summary(distinct_sales(sales), customers, products)


def orphan_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales referencing a customer or product that does not exist."""
    sales, customers, products = _tables(spark, root)
    return orphan_sales(sales, customers, products)


def net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly list-price and paid revenue per product category."""
    sales, _, products = _tables(spark, root)
    return revenue_by_month(sales, products)


def customer_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, sales and revenue per cleaned state code."""
    sales, customers, products = _tables(spark, root)
    return state_summary(sales, customers, products)


def late_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales dated more than a day before sales with lower ids."""
    return late_sales(_tables(spark, root)[0])


def invalid_state_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a malformed state code, and the code it cleans to."""
    return invalid_state_codes(_tables(spark, root)[1])


# Expected-result SQL (DuckDB) for the reports above, over tables registered under their names.
SALES_BY_STATE_CATEGORY_SQL = """
SELECT c.estado, p.categoria,
       CAST(ROUND(SUM(v.quantidade * p.preco), 2) AS DOUBLE) AS total_vendido,
       CAST(COUNT(*) AS BIGINT) AS num_vendas
FROM purchases v
JOIN shoppers c ON v.cliente_id = c.cliente_id
JOIN products p ON v.produto_id = p.produto_id
GROUP BY c.estado, p.categoria
ORDER BY total_vendido DESC, c.estado, p.categoria
"""

SALES_STAR_JOIN_SQL = """
SELECT v.venda_id, v.cliente_id, v.produto_id, c.estado, p.categoria, v.quantidade,
       p.preco, CAST(v.quantidade * p.preco AS DECIMAL(23, 2)) AS valor
FROM purchases v
JOIN shoppers c ON v.cliente_id = c.cliente_id
JOIN products p ON v.produto_id = p.produto_id
"""

SALES_SUMMARY_DEDUPLICATED_SQL = """
WITH v AS (SELECT DISTINCT * FROM purchases)
SELECT c.estado, p.categoria,
       CAST(ROUND(SUM(v.quantidade * p.preco), 2) AS DOUBLE) AS total_vendido,
       CAST(COUNT(DISTINCT v.venda_id) AS BIGINT) AS num_vendas
FROM v
JOIN shoppers c ON v.cliente_id = c.cliente_id
JOIN products p ON v.produto_id = p.produto_id
GROUP BY c.estado, p.categoria
ORDER BY total_vendido DESC, c.estado, p.categoria
"""

ORPHAN_SALES_SQL = """
SELECT v.venda_id, v.cliente_id, v.produto_id,
       CASE WHEN nc AND np THEN 'both' WHEN nc THEN 'cliente' ELSE 'produto' END AS missing
FROM (
  SELECT v.*,
         (v.cliente_id IS NOT NULL AND c.cliente_id IS NULL) AS nc,
         (v.produto_id IS NOT NULL AND p.produto_id IS NULL) AS np
  FROM purchases v
  LEFT JOIN (SELECT DISTINCT cliente_id FROM shoppers) c ON v.cliente_id = c.cliente_id
  LEFT JOIN (SELECT DISTINCT produto_id FROM products) p ON v.produto_id = p.produto_id
) v
WHERE nc OR np
"""

# The report job's result table holds the same rows as the flagship report.
SALES_REPORT_JOB_SQL = SALES_BY_STATE_CATEGORY_SQL

NET_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', v.data_venda) AS DATE) AS mes, p.categoria,
       CAST(COUNT(*) AS BIGINT) AS num_vendas,
       CAST(ROUND(SUM(v.quantidade * p.preco), 2) AS DOUBLE) AS receita_lista,
       CAST(ROUND(SUM(v.quantidade * v.valor_unitario * (1 - coalesce(v.desconto, 0))), 2) AS DOUBLE) AS receita_paga
FROM purchases v JOIN products p ON v.produto_id = p.produto_id
GROUP BY ALL
"""

INVALID_STATE_CODES_SQL = """
SELECT cliente_id, estado,
       CASE WHEN regexp_full_match(upper(trim(estado)), '[A-Z]{2}') THEN upper(trim(estado)) END AS estado_limpo
FROM shoppers
WHERE estado IS NULL OR NOT regexp_full_match(estado, '[A-Z]{2}')
"""

LATE_SALES_ROWS_SQL = """
SELECT venda_id, data_venda, ultima_anterior,
       (epoch_us(ultima_anterior) - epoch_us(data_venda)) / 86400000000.0 AS dias_atraso
FROM (
  SELECT venda_id, data_venda,
         max(data_venda) OVER (ORDER BY venda_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS ultima_anterior
  FROM (SELECT DISTINCT venda_id, data_venda FROM purchases
        WHERE venda_id IS NOT NULL AND data_venda IS NOT NULL))
WHERE data_venda < ultima_anterior - INTERVAL 1 DAY
"""

CUSTOMER_STATE_SUMMARY_SQL = """
WITH c AS (
  SELECT cliente_id,
         CASE WHEN regexp_full_match(upper(trim(estado)), '[A-Z]{2}') THEN upper(trim(estado)) END AS estado
  FROM shoppers
), v AS (SELECT DISTINCT * FROM purchases),
cs AS (SELECT estado, COUNT(*) AS clientes FROM c GROUP BY estado),
ss AS (
  SELECT c.estado, COUNT(*) AS vendas, SUM(v.quantidade * p.preco) AS total
  FROM v JOIN products p ON v.produto_id = p.produto_id JOIN c ON v.cliente_id = c.cliente_id
  GROUP BY c.estado)
SELECT coalesce(cs.estado, ss.estado) AS estado, CAST(coalesce(clientes, 0) AS BIGINT) AS clientes,
       CAST(coalesce(vendas, 0) AS BIGINT) AS vendas, CAST(ROUND(total, 2) AS DOUBLE) AS receita
FROM cs FULL OUTER JOIN ss ON cs.estado IS NOT DISTINCT FROM ss.estado
"""
