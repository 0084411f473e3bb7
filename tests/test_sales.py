"""Sales report, star join, de-duplicated report and orphan sales."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import sales
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

SALES_SCHEMA = "venda_id bigint, cliente_id bigint, produto_id bigint, quantidade int"


@pytest.fixture()
def tiny(spark):
    customers = spark.createDataFrame([(1, "north"), (2, "south"), (3, None)],
                                      "cliente_id bigint, estado string")
    products = spark.createDataFrame([(1, "tools", "10.25"), (2, "books", "4.10")],
                                     "produto_id bigint, categoria string, preco string"
                                     ).withColumn("preco", F.col("preco").cast("decimal(12,2)"))
    rows = [(1, 1, 1, 2), (2, 1, 1, 1), (3, 2, 2, 5), (4, 2, 1, 2), (5, 9, 1, 1),
            (6, None, 2, 1), (6, None, 2, 1), (7, 1, None, 3), (8, 3, 2, -1)]
    return spark.createDataFrame(rows, SALES_SCHEMA), customers, products


def test_summary_small_case(tiny):
    s, c, p = tiny
    got = [tuple(r) for r in sales.sales_summary(s, c, p).collect()]
    assert got == [("north", "tools", 30.75, 2), ("south", "books", 20.5, 1),
                   ("south", "tools", 20.5, 1), (None, "books", -4.1, 1)]


def test_star_join_types_and_drops(tiny):
    s, c, p = tiny
    out = sales.star_join(s, c, p)
    assert out.schema.simpleString() == (
        "struct<venda_id:bigint,cliente_id:bigint,produto_id:bigint,estado:string,"
        "categoria:string,quantidade:int,preco:decimal(12,2),valor:decimal(23,2)>")
    assert sorted(r.venda_id for r in out.collect()) == [1, 2, 3, 4, 8]


def test_orphans(tiny):
    s, c, p = tiny
    got = sorted(tuple(r) for r in sales.orphan_sales(s, c, p).collect())
    assert got == [(5, 9, 1, "cliente")]


def test_dedup_counts_each_sale_once(tiny):
    s, c, p = tiny
    doubled = s.unionByName(s.where("venda_id = 3"))
    assert ([tuple(r) for r in sales.sales_summary(sales.distinct_sales(doubled), c, p).collect()]
            == [tuple(r) for r in sales.sales_summary(s, c, p).collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (sales.sales_by_state_category, sales.SALES_BY_STATE_CATEGORY_SQL),
    (sales.sales_star_join, sales.SALES_STAR_JOIN_SQL),
    (sales.sales_summary_deduplicated, sales.SALES_SUMMARY_DEDUPLICATED_SQL),
    (sales.orphan_sales_report, sales.ORPHAN_SALES_SQL),
    (sales.net_revenue_by_month, sales.NET_REVENUE_BY_MONTH_SQL),
    (sales.invalid_state_codes_report, sales.INVALID_STATE_CODES_SQL),
    (sales.late_sales_rows, sales.LATE_SALES_ROWS_SQL),
    (sales.customer_state_summary, sales.CUSTOMER_STATE_SUMMARY_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_report_is_sorted_and_sums_to_joined_rows(spark, sf001):
    report = sales.sales_by_state_category(spark, sf001).collect()
    keys = [(-r.total_vendido, r.estado or "", r.categoria) for r in report]
    assert keys == sorted(keys)
    assert sum(r.num_vendas for r in report) == sales.sales_star_join(spark, sf001).count()


def test_plan_prunes_columns_and_broadcasts(spark, sf001):
    plan = sales.sales_by_state_category(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<cliente_id:bigint,produto_id:bigint,quantidade:int>" in plan


def test_paid_revenue_uses_discount_and_skips_missing_prices(spark):
    from decimal import Decimal
    import datetime as dt
    sold = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5), 2, Decimal("10.00"), Decimal("0.1000")),
         (1, dt.datetime(2026, 1, 9), 1, None, None),
         (1, dt.datetime(2026, 2, 1), 1, Decimal("4.00"), None)],
        "produto_id bigint, data_venda timestamp_ntz, quantidade int, "
        "valor_unitario decimal(12,2), desconto decimal(5,4)")
    products = spark.createDataFrame([(1, "tools", Decimal("11.00"))],
                                     "produto_id bigint, categoria string, preco decimal(12,2)")
    got = [tuple(r) for r in sales.revenue_by_month(sold, products).collect()]
    assert got == [(dt.date(2026, 1, 1), "tools", 2, 33.0, 18.0),
                   (dt.date(2026, 2, 1), "tools", 1, 11.0, 4.0)]


def test_state_codes(spark):
    customers = spark.createDataFrame([(1, "SP"), (2, " rj "), (3, "Sao Paulo"), (4, None), (5, "S")],
                                      "cliente_id bigint, estado string")
    got = [tuple(r) for r in sales.invalid_state_codes(customers).orderBy("cliente_id").collect()]
    assert got == [(2, " rj ", "RJ"), (3, "Sao Paulo", None), (4, None, None), (5, "S", None)]


def test_late_sales_brute_force(spark):
    import datetime as dt
    days = [1, 5, 3, 9, 2, 9, 10, 4, 4]
    rows = [(i + 1, dt.datetime(2026, 1, d)) for i, d in enumerate(days)] + [(3, dt.datetime(2026, 1, 3))]
    df = spark.createDataFrame(rows, "venda_id bigint, data_venda timestamp_ntz")
    got = sorted((r.venda_id, r.dias_atraso) for r in sales.late_sales(df).collect())
    want, latest = [], None
    for i, d in enumerate(days):
        if latest is not None and d < latest - 1:
            want.append((i + 1, float(latest - d)))
        latest = d if latest is None else max(latest, d)
    assert got == want


def test_state_summary_counts_customers_without_sales(tiny):
    s, c, p = tiny
    got = {r.estado: (r.clientes, r.vendas, r.receita) for r in sales.state_summary(s, c, p).collect()}
    assert got == {None: (3, 5, 67.65)}


def test_state_code_with_line_break_is_invalid(spark):
    rows = spark.createDataFrame([(1, "SP\n"), (2, "SP")], "cliente_id bigint, estado string")
    assert [r.cliente_id for r in sales.invalid_state_codes(rows).collect()] == [1]
