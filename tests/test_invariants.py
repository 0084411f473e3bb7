"""Invariants: tokenizers agree with plain regular expressions on generated text,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeforge.operators import words as W
from lakeforge.plans import events, sales
from lakeforge.sources.tables import read_table

ALPHABET = "aZé ç'\t\n\r\f\x0b\xa0.,-1İK"


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_tokenizers_match_regexes(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    ws = {r.word: r["count"] for r in W.word_counts(df, "whitespace").collect()}
    assert ws == dict(Counter(t for v in lines for t in re.findall(r"[^ \t\n\r\f]+", v)))
    letters = {r.word: r["count"] for r in W.word_counts(df, "letters").collect()}
    assert letters == dict(Counter(t for v in lines for t in re.findall(r"[a-z]+", v.lower())))


def test_reports_ignore_partitioning(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    customers = read_table(spark, sf001, "shoppers")
    products = read_table(spark, sf001, "products")
    one = sales.sales_summary(purchases.coalesce(1), customers, products).collect()
    many = sales.sales_summary(purchases.repartition(13), customers.repartition(5), products).collect()
    assert one == many


def test_late_events_ignore_partitioning(spark, sf001):
    from lakeforge.operators import events as E
    decoded = E.timed_events(events.decoded_messages(spark, sf001))
    a = sorted(tuple(r) for r in E.late_events(decoded, slice_seconds=1).collect())
    b = sorted(tuple(r) for r in E.late_events(decoded.repartition(9), slice_seconds=3600).collect())
    assert a == b and len(a) > 0
