"""Catalog tables: typed declarations over files, result tables and drop behaviour."""

from __future__ import annotations

from lakeforge.plans import sales, warehouse
from lakeforge.sources import catalog
from tests.oracle import assert_matches_sql


def test_report_job_twice_leaves_same_table(spark, sf001, scratch_dir):
    db = warehouse.database_for(scratch_dir, "t")
    first = warehouse.sales_report_job(spark, sf001, db, f"{scratch_dir}/res", show=False).collect()
    second = warehouse.sales_report_job(spark, sf001, db, f"{scratch_dir}/res", show=False).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    assert_matches_sql(spark.table(f"`{db}`.`resultado_vendas`"), sales.SALES_BY_STATE_CATEGORY_SQL, sf001)


def test_existing_declaration_is_kept(spark, sf001, scratch_dir):
    catalog.ensure_database(spark, "keep_db")
    catalog.external_table(spark, "keep_db.t", "cliente_id BIGINT", f"{sf001}/shoppers.parquet")
    again = catalog.external_table(spark, "keep_db.t", "produto_id BIGINT", f"{sf001}/products.parquet")
    assert again.columns == ["cliente_id"]


def test_csv_declaration_reads_bad_fields_as_null(spark, scratch_dir):
    with open(f"{scratch_dir}/c.csv", "w") as handle:
        handle.write("id,estado\n1,SP\nx,RJ\n3\n")
    t = catalog.external_table(spark, "keep_db_csv", "id INT, estado STRING", scratch_dir,
                               fmt="csv", options={"header": "true"})
    assert sorted((r.id, r.estado) for r in t.collect() if r.id is not None) == [(1, "SP"), (3, None)]
    assert [r.estado for r in t.collect() if r.id is None] == ["RJ"]


def test_drop_managed_deletes_files_external_keeps(spark, sf001):
    got = {r.table_kind: r for r in warehouse.managed_vs_external_drop(spark, sf001).collect()}
    assert got["external"].files_kept and got["external"].rows_after_drop > 0
    assert not got["managed"].files_kept and got["managed"].rows_after_drop == 0


def test_delimited_text_like_a_warehouse(spark, scratch_dir):
    with open(f"{scratch_dir}/v.csv", "w") as handle:
        handle.write('id,nome,preco\n1,"Caneta",2.5\n2,\\N,x\n')
    t = catalog.external_table(spark, "keep_db_text", "id INT, nome STRING, preco DOUBLE", scratch_dir,
                               fmt="csv", options=catalog.DELIMITED_TEXT_OPTIONS)
    rows = {r.id: (r.nome, r.preco) for r in t.collect()}
    assert rows == {1: ('"Caneta"', 2.5), 2: (None, None)}


def test_sql_over_view(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2)], "k string, v int")
    got = catalog.sql_over_view(df, "valores", "SELECT k, SUM(v) AS total FROM valores GROUP BY k ORDER BY k")
    assert [tuple(r) for r in got.collect()] == [("a", 5), ("b", 1)]
