"""Full extraction of the relational sales source into a Parquet lake.

The source tables (customers, products, sales) are copied in full, with a
load id and a deterministic row id on every row. A full refresh replaces each
table's dataset; an append load adds a copy. Each completed load writes one
history record per table, which survives later replaces.

The tables are read from the lake's Parquet copies here; a live database is
read the same way through :func:`lakeforge.sources.jdbc.read_sql_table`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import loads
from lakeforge.session import ensure_utc, new_work_dir
from lakeforge.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_KEYS = {"shoppers": ["cliente_id"], "products": ["produto_id"],
               "purchases": ["venda_id"]}
DATASET = "vendas"
SELECTION_PATTERNS = ("purchases.venda_id", "purchases.data_venda", "purchases.valor_*",
                      "shoppers.*")


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three source tables by name."""
    ensure_utc(spark)
    return {name: read_table(spark, root, name) for name in SOURCE_KEYS}


def sql_source_to_lake_job(tables: dict[str, DataFrame], lake_root: str, dataset: str,
                           load_id: str) -> DataFrame:
    """Replace each table's dataset and record the load; rows now stored per table."""
    stored = loads.load_tables(tables, lake_root, dataset, load_id, keys=SOURCE_KEYS,
                               disposition="replace")
    log.info("load %s: %s", load_id, stored)
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(t, n, load_id) for t, n in stored.items()],
                                 "table_name string, rows_loaded bigint, load_id string")


def sql_source_to_lake(spark: SparkSession, root: str, load_id: str = "L1") -> DataFrame:
    """Full refresh of the three source tables into a fresh lake folder."""
    lake = new_work_dir(spark, "sql_source_lake")
    return sql_source_to_lake_job(source_tables(spark, root), lake, DATASET, load_id)


def load_history_log(spark: SparkSession, root: str) -> DataFrame:
    """History after two full refreshes (L1 then L2) of an empty lake: six records."""
    lake = new_work_dir(spark, "load_history")
    tables = source_tables(spark, root)
    for load_id in ("L1", "L2"):
        sql_source_to_lake_job(tables, lake, DATASET, load_id)
    return loads.load_history(spark, lake, DATASET).select(
        "load_id", "table_name", "row_count", "status", "loaded_at")


def append_load(spark: SparkSession, root: str) -> DataFrame:
    """The sales table loaded twice with the default (append) disposition."""
    lake = new_work_dir(spark, "append_load")
    sales = source_tables(spark, root)["purchases"]
    for load_id in ("L1", "L2"):
        loads.load_tables({"purchases": sales}, lake, DATASET, load_id, disposition="append")
    return spark.read.parquet(loads.table_location(lake, DATASET, "purchases"))


def lineage_columns(spark: SparkSession, root: str, load_id: str = "L1") -> DataFrame:
    """Every sale with ``_load_id`` and a deterministic ``_row_id`` of (load id, venda_id)."""
    return loads.add_lineage(source_tables(spark, root)["purchases"], load_id,
                             SOURCE_KEYS["purchases"])


def selected_columns_load(spark: SparkSession, root: str,
                          patterns: tuple[str, ...] = SELECTION_PATTERNS) -> DataFrame:
    """Load only the columns matching ``table.column`` patterns; report what was loaded."""
    lake = new_work_dir(spark, "selected_load")
    chosen = loads.select_by_patterns(source_tables(spark, root), patterns)
    stored = loads.load_tables(chosen, lake, DATASET, "L1", disposition="replace")
    rows = [(t, c, stored[t]) for t, df in chosen.items() for c in df.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint")


# Expected-result SQL (DuckDB).
SQL_SOURCE_TO_LAKE_SQL = """
SELECT 'shoppers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_loaded, 'L1' AS load_id FROM shoppers
UNION ALL SELECT 'products', COUNT(*), 'L1' FROM products
UNION ALL SELECT 'purchases', COUNT(*), 'L1' FROM purchases
"""

APPEND_LOAD_SQL = """
SELECT *, 'L1' AS _load_id FROM purchases
UNION ALL
SELECT *, 'L2' AS _load_id FROM purchases
"""

LINEAGE_COLUMNS_SQL = """
SELECT *, 'L1' AS _load_id,
       sha256(to_json({'load_id': 'L1', 'venda_id': venda_id})::VARCHAR) AS _row_id
FROM purchases
"""

SELECTED_COLUMNS_LOAD_SQL = """
SELECT 'purchases' AS table_name, c AS column_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM purchases) AS row_count
FROM (SELECT unnest(['venda_id', 'data_venda', 'valor_unitario']) AS c)
UNION ALL
SELECT 'shoppers', c, (SELECT CAST(COUNT(*) AS BIGINT) FROM shoppers)
FROM (SELECT unnest(['cliente_id', 'nome', 'email', 'cidade', 'estado', 'criado_em']) AS c)
"""
