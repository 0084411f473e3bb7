"""The sales warehouse as catalog tables: typed tables declared over the raw
files, the report written into a result table, and how dropping managed and
external tables treats their files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.sales import sales_summary
from lakeforge.session import ensure_utc, new_work_dir
from lakeforge.sinks.files import write_parquet
from lakeforge.sources import catalog
from lakeforge.sources.tables import read_table, table_path

# Typed declarations of the raw inputs; scans still read only the columns used.
RAW_TABLES = {
    "purchases": ("venda_id BIGINT, cliente_id BIGINT, produto_id BIGINT, data_venda TIMESTAMP_NTZ, "
                  "quantidade INT, valor_unitario DECIMAL(12,2), desconto DECIMAL(5,4)"),
    "shoppers": ("cliente_id BIGINT, nome STRING, email STRING, cidade STRING, estado STRING, "
                 "criado_em TIMESTAMP_NTZ"),
    "products": ("produto_id BIGINT, nome STRING, categoria STRING, preco DECIMAL(12,2), "
                 "estoque INT, criado_em TIMESTAMP_NTZ"),
}
RESULT_COLUMNS = "estado STRING, categoria STRING, total_vendido DOUBLE, num_vendas BIGINT"


def database_for(root: str, prefix: str = "vendas") -> str:
    """A database name tied to one data folder, so declarations never point elsewhere."""
    return f"{prefix}_{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def sales_report_job(spark: SparkSession, root: str, database: str, result_location: str,
                     show: bool = True) -> DataFrame:
    """Declare the raw tables, compute the report, overwrite the result table, and show and return it, highest revenue first."""
    ensure_utc(spark)
    catalog.ensure_database(spark, database)
    for name, cols in RAW_TABLES.items():
        catalog.external_table(spark, f"`{database}`.`{name}`", cols, table_path(root, name))
    result = f"`{database}`.`resultado_vendas`"
    catalog.result_table(spark, result, RESULT_COLUMNS, result_location)
    report = sales_summary(spark.table(f"`{database}`.`purchases`"),
                           spark.table(f"`{database}`.`shoppers`"),
                           spark.table(f"`{database}`.`products`"))
    catalog.insert_overwrite(report, result)
    table = spark.table(result).orderBy(F.desc("total_vendido"), "estado", "categoria")
    if show:
        table.show(table.count(), truncate=False)  # a row per state and category
    return table


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the report job into the database tied to ``root``; return the result table."""
    return sales_report_job(spark, root, database_for(root),
                            new_work_dir(spark, "sales_report") + "/resultado")


def _rows_at(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return 0
        raise


def managed_vs_external_drop(spark: SparkSession, root: str) -> DataFrame:
    """Drop a managed result table and an external table; report which files survive.

    The external table is declared over a folder holding a copy of the sales;
    the managed table holds the sales report. After both drops the external
    folder still has its rows and the managed table's folder is gone.
    """
    ensure_utc(spark)
    work = new_work_dir(spark, "drop_demo")
    database = database_for(work, "demo")
    catalog.ensure_database(spark, database, f"{work}/warehouse")
    sales_folder = f"{work}/raw/purchases"
    sales = read_table(spark, root, "purchases")
    write_parquet(sales, sales_folder)
    ext = f"`{database}`.`vendas_externas`"
    catalog.external_table(spark, ext, ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                  for f in sales.schema.fields), sales_folder)
    managed = f"`{database}`.`resultado_gerenciado`"
    catalog.managed_table(sales_summary(sales, read_table(spark, root, "shoppers"),
                                        read_table(spark, root, "products")), managed)
    managed_folder = f"{work}/warehouse/resultado_gerenciado"
    before = {"external": _rows_at(spark, sales_folder), "managed": _rows_at(spark, managed_folder)}
    spark.sql(f"DROP TABLE {ext}")
    spark.sql(f"DROP TABLE {managed}")
    after = {"external": _rows_at(spark, sales_folder), "managed": _rows_at(spark, managed_folder)}
    rows = [(kind, before[kind], after[kind], after[kind] == before[kind] and before[kind] > 0)
            for kind in ("external", "managed")]
    return spark.createDataFrame(
        rows, "table_kind string, rows_before_drop bigint, rows_after_drop bigint, files_kept boolean")
