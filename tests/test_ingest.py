"""Loads into the lake: replace, append, lineage, history, selection and JDBC reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import loads
from lakeforge.plans import ingest
from lakeforge.sources.jdbc import column_bounds, read_sql_table
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def test_replace_twice_keeps_one_copy_and_history(spark, sf001, scratch_dir):
    tables = ingest.source_tables(spark, sf001)
    ingest.sql_source_to_lake_job(tables, scratch_dir, "v", "L1")
    out = ingest.sql_source_to_lake_job(tables, scratch_dir, "v", "L2")
    rows = {r.table_name: r.rows_loaded for r in out.collect()}
    assert rows == {t: df.count() for t, df in tables.items()}
    stored = spark.read.parquet(loads.table_location(scratch_dir, "v", "purchases"))
    assert stored.select("_load_id").distinct().collect()[0][0] == "L2"
    hist = loads.load_history(spark, scratch_dir, "v").collect()
    assert [(h.load_id, h.status) for h in hist].count(("L1", "completed")) == 3
    assert len(hist) == 6
    assert max(h.loaded_at for h in hist if h.load_id == "L1") < min(
        h.loaded_at for h in hist if h.load_id == "L2")


def test_round_trip_equals_source(spark, sf001, scratch_dir):
    tables = ingest.source_tables(spark, sf001)
    ingest.sql_source_to_lake_job(tables, scratch_dir, "v", "L1")
    back = spark.read.parquet(loads.table_location(scratch_dir, "v", "shoppers"))
    assert back.drop("_load_id", "_row_id").exceptAll(tables["shoppers"]).count() == 0
    assert tables["shoppers"].exceptAll(back.drop("_load_id", "_row_id")).count() == 0


def test_row_ids(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "venda_id bigint")
    a = [r._row_id for r in loads.add_lineage(df, "L1", ["venda_id"]).collect()]
    b = [r._row_id for r in loads.add_lineage(df.repartition(3), "L1", ["venda_id"])
         .orderBy("venda_id").collect()]
    c = loads.add_lineage(df, "L2", ["venda_id"]).first()._row_id
    assert a[0] == a[1] and len(set(a)) == 3 and all(len(x) == 64 for x in a)
    assert set(a) == set(b) and c not in a


def test_selection_patterns(spark):
    t = {"purchases": spark.createDataFrame([(1, 2.0, 3.0, "x")],
                                            "venda_id int, valor_a double, valor_b double, Venda string"),
         "products": spark.createDataFrame([(1,)], "produto_id int")}
    chosen = loads.select_by_patterns(t, ["purchases.valor_*", "purchases.venda_id"])
    assert list(chosen) == ["purchases"]
    assert chosen["purchases"].columns == ["venda_id", "valor_a", "valor_b"]


def test_jdbc_partitioned_read(spark, sf001):
    # An in-memory embedded database: no server, no port.
    url = "jdbc:derby:memory:lakeforge_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    orders = spark.read.parquet(f"{sf001}/purchases.parquet").select(
        "venda_id", "cliente_id", "quantidade").dropDuplicates(["venda_id"])
    (orders.write.format("jdbc").option("url", url).option("dbtable", "VENDAS")
     .options(**props).mode("overwrite").save())
    lo, hi = column_bounds(spark, url, "VENDAS", '"venda_id"', props)
    back = read_sql_table(spark, url, "VENDAS", partition_column="venda_id", lower_bound=lo,
                          upper_bound=hi, num_partitions=4, properties=props)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == orders.count()
    assert back.agg(F.sum("quantidade")).first()[0] == orders.agg(F.sum("quantidade")).first()[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (ingest.sql_source_to_lake, ingest.SQL_SOURCE_TO_LAKE_SQL),
    (ingest.append_load, ingest.APPEND_LOAD_SQL),
    (ingest.lineage_columns, ingest.LINEAGE_COLUMNS_SQL),
    (ingest.selected_columns_load, ingest.SELECTED_COLUMNS_LOAD_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))
