"""Increments with a bookmark, constraints, the daily table and customer accounts; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeforge.operators import loads
from lakeforge.plans import customers as C
from lakeforge.plans import sales_loads as S
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

DAY = dt.datetime(2026, 3, 1, 10)


def sale(number: int, *, customer: int = 1, product: int = 1, day: int = 0, n: int = 1, price: str | None = "2.00", off: str | None = None) -> tuple:
    return (number, customer, product, DAY + dt.timedelta(days=day), n, price and Decimal(price), off and Decimal(off))


def test_increments(spark, scratch_dir, monkeypatch):
    table = lambda *rows: spark.createDataFrame(rows, S.SALES_SCHEMA)
    state = lambda: sorted((r.venda_id, r._load_id) for r in S.loaded_sales(spark, scratch_dir).collect())
    assert state() == []
    S.load_new_sales(table(sale(1), sale(1), sale(2, day=1)), scratch_dir, "L1")
    days = {r.dt.day: (r.num_vendas, r.faturamento, r.refreshed_by) for r in S.refresh_daily_sales(spark, scratch_dir, "L1").collect()}
    assert state() == [(1, "L1"), (2, "L1")] and days == {1: (1, 2.0, "L1"), 2: (1, 2.0, "L1")}
    grown = table(sale(1), sale(2, day=1), sale(3, day=1, n=3, off="0.5"), sale(4, day=-2))
    with monkeypatch.context() as patch:  # the load fails after its rows were written
        patch.setattr(loads, "_commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.load_new_sales(grown, scratch_dir, "lost")
    assert state() == [(1, "L1"), (2, "L1")]
    files = {f for f in S.loaded_sales(spark, scratch_dir).inputFiles()}
    S.load_new_sales(grown, scratch_dir, "L2")
    S.load_new_sales(grown, scratch_dir, "L3")
    assert state() == [(1, "L1"), (2, "L1"), (3, "L2"), (4, "L2")]
    assert files <= set(S.loaded_sales(spark, scratch_dir).inputFiles())
    days = {r.dt.day: (r.num_vendas, r.faturamento, r.refreshed_by) for r in S.refresh_daily_sales(spark, scratch_dir, "L2").collect()}
    assert days == {1: (1, 2.0, "L1"), 2: (2, 5.0, "L2"), 27: (1, 2.0, "L2")}
    assert [(r.load_id, r.row_count) for r in loads.load_history(spark, scratch_dir, S.DATASET).collect()] == [("L1", 2), ("L2", 2)]


def test_constraints(spark, scratch_dir):
    rows = [sale(1), sale(1), sale(2, customer=9), sale(3, product=9, n=0, price=None, off="1.5"), sale(4, off="1"), sale(5, price="-1", n=-1), sale(6, price="0")]
    sales = spark.createDataFrame(rows, S.SALES_SCHEMA)
    customers, products = spark.createDataFrame([(1,), (1,)], "cliente_id bigint"), spark.createDataFrame([(1,)], "produto_id bigint")
    expected = {1: None, 2: "cliente_id", 3: "produto_id,quantidade,valor_unitario,desconto", 4: None, 5: "quantidade,valor_unitario", 6: None}
    for _ in range(2):  # a second run changes neither table
        got = S.constrained_sales_load_job(sales, customers, products, scratch_dir).collect()
        assert len(got) == 6 and {r.venda_id: r.rejected_by for r in got} == expected
        assert all(r.accepted == (r.rejected_by is None) and r.desconto is not None for r in got)
        assert spark.read.parquet(f"{scratch_dir}/accepted=true").count() == 3 == spark.read.parquet(f"{scratch_dir}/accepted=false").count()


def test_merged_accounts(spark, scratch_dir):
    rows = [(3, "C", " Ana@x.com", "Rio", None, None), (1, "A", "ana@X.com ", None, "SP", DAY), (2, "B", "", None, None, None), (5, "E", "  ", None, None, None),
            (4, "D", "ÁLVARO@x", None, None, None), (6, "F", "álvaro@x", "Ita", "MG", DAY)]
    accounts = spark.createDataFrame(rows, "cliente_id bigint, nome string, email string, cidade string, estado string, criado_em timestamp_ntz")
    sales = spark.createDataFrame([sale(1, customer=3), sale(2), sale(2), sale(3, customer=77)], S.SALES_SCHEMA)
    got = {r.cliente_id: r for r in C.merge_customers_job(accounts, sales, scratch_dir).collect()}
    assert {k: (r.merged_ids, r.num_vendas) for k, r in got.items()} == {1: ([3], 2), 2: ([], 0), 5: ([], 0), 4: ([6], 0)}
    assert (got[1].nome, got[1].email, got[1].cidade, got[1].estado, got[4].cidade) == ("A", "ana@x.com", "Rio", "SP", "Ita")
    assert sorted(r.cliente_id for r in spark.read.parquet(f"{scratch_dir}/sales").collect()) == [1, 1, 1, 77]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(S.constrained_sales_load, S.CONSTRAINED_SALES_LOAD_SQL), (C.customer_merge, C.CUSTOMER_MERGE_SQL),
                                      (C.customer_value_scores, C.CUSTOMER_VALUE_SCORES_SQL)])
def test_jobs_match_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_root(scale)), sql, data_root(scale))
