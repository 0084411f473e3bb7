"""Constraint rules, keys, shared values, defaults, counts and cardinality."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import quality as Q
from lakeforge.plans import source_audit
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def test_rules_null_passes_checks(spark):
    df = spark.createDataFrame([("ab", 1), (None, -1), ("abc", None), ("é" * 2, 0)],
                               "estado string, q int")
    rules = [Q.not_null("estado"), Q.max_length("estado", 2),
             Q.check("q_positive", F.col("q") > 0)]
    got = {r.rule: r.violations for r in Q.check_rules(df, "t", rules).collect()}
    assert got == {"estado_not_null": 1, "estado_max_2": 1, "q_positive": 2}


def test_duplicate_keys_and_shared_values(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, "A@X"), (3, " a@x"), (4, "a@x"), (4, "a@x"),
                                (None, None), (None, None)], "id bigint, email string")
    dups = [tuple(r) for r in Q.duplicate_keys(df, "t", "id").collect()]
    assert dups == [("t", 4, 2)]
    shared = [tuple(r) for r in Q.shared_values(df, "email", "id").collect()]
    assert shared == [("a@x", 3, [1, 4, 4])]


def test_defaults_fill_only_nulls(spark):
    df = spark.createDataFrame([(Decimal("0.5"), None), (None, None)],
                               "desconto decimal(5,4), valor decimal(12,2)")
    once = Q.apply_defaults(df, {"desconto": 0})
    assert [(r.desconto, r.valor) for r in once.collect()] == [(Decimal("0.5000"), None),
                                                              (Decimal("0.0000"), None)]
    assert once.schema == df.schema
    assert once.collect() == Q.apply_defaults(once, {"desconto": 0}).collect()


def test_cardinality_laws(spark, sf001):
    exact = {r.table_name: r for r in source_audit.key_cardinality(spark, sf001).collect()}
    approx = {r.table_name: r for r in source_audit.approx_key_cardinality(spark, sf001).collect()}
    for name, r in exact.items():
        assert r.distinct_keys <= r.non_null <= r.row_count
        a = approx[name]
        assert (a.row_count, a.non_null) == (r.row_count, r.non_null)
        assert abs(a.distinct_estimate - r.distinct_keys) <= 0.05 * r.distinct_keys


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (source_audit.table_row_counts, source_audit.TABLE_ROW_COUNTS_SQL),
    (source_audit.constraint_violations, source_audit.CONSTRAINT_VIOLATIONS_SQL),
    (source_audit.duplicate_keys, source_audit.DUPLICATE_KEYS_SQL),
    (source_audit.email_conflicts, source_audit.EMAIL_CONFLICTS_SQL),
    (source_audit.apply_sale_defaults, source_audit.APPLY_SALE_DEFAULTS_SQL),
    (source_audit.key_cardinality, source_audit.KEY_CARDINALITY_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_reconcile_keys_null_safe(spark):
    src = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    dst = spark.createDataFrame([(2,), (3,), (None,)], "k bigint")
    got = sorted(tuple(r) for r in Q.reconcile_keys(src, dst, ["k"]).collect())
    assert got == [(1, "missing"), (3, "extra")]


def test_an_empty_text_is_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,), ("",)], "k string")
    for approximate in (False, True):
        row = Q.key_cardinality([("t", rows, "k")], approximate=approximate).first()
        assert tuple(row) == ("t", "k", 4, 3, 2)
