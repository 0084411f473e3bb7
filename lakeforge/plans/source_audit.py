"""Audits of the relational sales source: row counts, constraint rules, keys,
e-mail uniqueness, defaults and key cardinality.

The source schema's constraints (NOT NULL, lengths, ranges, primary keys,
unique e-mail, foreign keys and column defaults) become queries that report
violations instead of rejecting writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import quality as Q
from lakeforge.session import ensure_utc
from lakeforge.sources.tables import read_table

SOURCE_TABLES = ("shoppers", "products", "purchases")
PRIMARY_KEYS = {"shoppers": "cliente_id", "products": "produto_id", "purchases": "venda_id"}
# Columns with a default: a null there means the value was omitted.
SALE_DEFAULTS = {"desconto": 0}


def source_rules() -> dict[str, list[Q.Rule]]:
    """The source schema's rules per table."""
    return {
        "shoppers": [
            Q.not_null("nome"), Q.max_length("nome", 120),
            Q.not_null("email"), Q.max_length("email", 160),
            Q.not_null("cidade"), Q.max_length("cidade", 100),
            Q.not_null("estado"), Q.max_length("estado", 2),
        ],
        "products": [
            Q.not_null("nome"), Q.max_length("nome", 150),
            Q.not_null("categoria"), Q.max_length("categoria", 100),
            Q.not_null("preco"), Q.check("preco_non_negative", F.col("preco") >= 0),
            Q.not_null("estoque"), Q.check("estoque_non_negative", F.col("estoque") >= 0),
        ],
        "purchases": [
            Q.not_null("cliente_id"), Q.not_null("produto_id"), Q.not_null("data_venda"),
            Q.not_null("quantidade"), Q.check("quantidade_positive", F.col("quantidade") > 0),
            Q.not_null("valor_unitario"),
            Q.check("valor_unitario_non_negative", F.col("valor_unitario") >= 0),
            Q.check("desconto_range", (F.col("desconto") >= 0) & (F.col("desconto") <= 1)),
        ],
    }


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row count per source table."""
    return Q.table_counts({t: _read(spark, root, t) for t in SOURCE_TABLES})


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each NOT NULL, length and range rule, per table and rule."""
    parts = [Q.check_rules(_read(spark, root, t), t, source_rules()[t]) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values occurring more than once."""
    parts = [Q.duplicate_keys(_read(spark, root, t), t, k) for t, k in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """E-mails (compared exactly) held by more than one customer."""
    return Q.shared_values(_read(spark, root, "shoppers"), "email", "cliente_id")


def apply_sale_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Sales with an omitted discount set to the source default of zero."""
    return Q.apply_defaults(_read(spark, root, "purchases"), SALE_DEFAULTS)


CARDINALITY_KEYS = (("purchases", "venda_id"), ("shoppers", "email"), ("sale_events", "msg_key"))


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null and exact distinct keys for loaded tables."""
    return Q.key_cardinality([(t, _read(spark, root, t), k) for t, k in CARDINALITY_KEYS])


def approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null and estimated distinct keys from mergeable HyperLogLog sketches."""
    return Q.key_cardinality([(t, _read(spark, root, t), k) for t, k in CARDINALITY_KEYS],
                             approximate=True)


# Expected-result SQL (DuckDB).
TABLE_ROW_COUNTS_SQL = """
SELECT 'shoppers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shoppers
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'purchases', CAST(COUNT(*) AS BIGINT) FROM purchases
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'shoppers' AS table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT COUNT(*) FILTER (WHERE nome IS NULL) AS nome_not_null,
         COUNT(*) FILTER (WHERE length(nome) > 120) AS nome_max_120,
         COUNT(*) FILTER (WHERE email IS NULL) AS email_not_null,
         COUNT(*) FILTER (WHERE length(email) > 160) AS email_max_160,
         COUNT(*) FILTER (WHERE cidade IS NULL) AS cidade_not_null,
         COUNT(*) FILTER (WHERE length(cidade) > 100) AS cidade_max_100,
         COUNT(*) FILTER (WHERE estado IS NULL) AS estado_not_null,
         COUNT(*) FILTER (WHERE length(estado) > 2) AS estado_max_2
  FROM shoppers) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'products', rule, CAST(violations AS BIGINT) FROM (
  SELECT COUNT(*) FILTER (WHERE nome IS NULL) AS nome_not_null,
         COUNT(*) FILTER (WHERE length(nome) > 150) AS nome_max_150,
         COUNT(*) FILTER (WHERE categoria IS NULL) AS categoria_not_null,
         COUNT(*) FILTER (WHERE length(categoria) > 100) AS categoria_max_100,
         COUNT(*) FILTER (WHERE preco IS NULL) AS preco_not_null,
         COUNT(*) FILTER (WHERE preco < 0) AS preco_non_negative,
         COUNT(*) FILTER (WHERE estoque IS NULL) AS estoque_not_null,
         COUNT(*) FILTER (WHERE estoque < 0) AS estoque_non_negative
  FROM products) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL
SELECT 'purchases', rule, CAST(violations AS BIGINT) FROM (
  SELECT COUNT(*) FILTER (WHERE cliente_id IS NULL) AS cliente_id_not_null,
         COUNT(*) FILTER (WHERE produto_id IS NULL) AS produto_id_not_null,
         COUNT(*) FILTER (WHERE data_venda IS NULL) AS data_venda_not_null,
         COUNT(*) FILTER (WHERE quantidade IS NULL) AS quantidade_not_null,
         COUNT(*) FILTER (WHERE quantidade <= 0) AS quantidade_positive,
         COUNT(*) FILTER (WHERE valor_unitario IS NULL) AS valor_unitario_not_null,
         COUNT(*) FILTER (WHERE valor_unitario < 0) AS valor_unitario_non_negative,
         COUNT(*) FILTER (WHERE desconto < 0 OR desconto > 1) AS desconto_range
  FROM purchases) UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""

DUPLICATE_KEYS_SQL = """
SELECT 'shoppers' AS table_name, cliente_id AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM shoppers WHERE cliente_id IS NOT NULL GROUP BY cliente_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', produto_id, CAST(COUNT(*) AS BIGINT)
FROM products WHERE produto_id IS NOT NULL GROUP BY produto_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'purchases', venda_id, CAST(COUNT(*) AS BIGINT)
FROM purchases WHERE venda_id IS NOT NULL GROUP BY venda_id HAVING COUNT(*) > 1
"""

EMAIL_CONFLICTS_SQL = """
SELECT email, CAST(COUNT(*) AS BIGINT) AS occurrences, list_sort(list(cliente_id)) AS cliente_ids
FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
"""

APPLY_SALE_DEFAULTS_SQL = """
SELECT venda_id, cliente_id, produto_id, data_venda, quantidade, valor_unitario,
       coalesce(desconto, CAST(0 AS DECIMAL(5, 4))) AS desconto
FROM purchases
"""

KEY_CARDINALITY_SQL = """
SELECT 'purchases' AS table_name, 'venda_id' AS key_column, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(venda_id) AS BIGINT) AS non_null, CAST(COUNT(DISTINCT venda_id) AS BIGINT) AS distinct_keys
FROM purchases
UNION ALL SELECT 'shoppers', 'email', COUNT(*), COUNT(email), COUNT(DISTINCT email) FROM shoppers
UNION ALL SELECT 'sale_events', 'msg_key', COUNT(*), COUNT(msg_key), COUNT(DISTINCT msg_key) FROM sale_events
"""
