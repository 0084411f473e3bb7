"""Events landed once, however the stream is cut, and alerts raised once; all events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from lakeforge.operators.stock import sold_out
from lakeforge.plans import event_landing as L
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

T0 = dt.datetime(2026, 7, 1, 12)


def message(offset: int, seconds: float, event_id: str | None, *, body: str | None = None, **fields) -> tuple:
    event = {"evento_id": event_id, "produto_id": 1, "quantidade": 1, "data_venda": (T0 + dt.timedelta(seconds=seconds)).isoformat()} | fields
    return ("vendas", 0, offset, T0 + dt.timedelta(seconds=seconds), None, body or json.dumps(event))


# The first arrival of "a" has the highest offset; "b" ties on time.
MESSAGES = [message(0, 5, "a", quantidade=5), message(1, 9, "b"), message(2, 9, "b"), message(3, 2, "c"), message(4, 1, None),
            message(5, 3, "d", data_venda="soon"), message(6, 4, "x", body="ping"), message(7, 6, "A"), message(8, 1, "a", quantidade=8)]
EXPECTED = {(0, "a", "duplicate", None), (1, "b", "landed", None), (2, "b", "duplicate", None), (3, "c", "landed", None),
            (4, None, "dead_letter", "no_evento_id"), (5, "d", "dead_letter", "no_data_venda"), (6, None, "dead_letter", "not_json"),
            (7, "A", "landed", None), (8, "a", "landed", None)}


def test_sold_out_equals_a_plain_sum(spark):
    draw = random.Random(0)
    stock = {p: draw.randint(-2, 60) for p in range(20)}
    events = [(f"e{draw.random()}", draw.randint(0, 22), T0 + dt.timedelta(seconds=draw.randint(0, 90)), draw.choice([None, -3, 0, 1, 2, 5])) for _ in range(900)]
    expected = {}
    for product, left in stock.items():
        mine = sorted((e for e in events if e[1] == product), key=lambda e: (e[2], e[0]))
        total = 0
        for event in mine:
            total += event[3] or 0
            if total >= left and product not in expected:
                expected[product] = (event[0], sum(e[3] or 0 for e in mine))
    frame = spark.createDataFrame(events, "evento_id string, produto_id bigint, data_venda timestamp, quantidade int")
    products = spark.createDataFrame(list(stock.items()), "produto_id bigint, estoque int")
    got = sold_out(frame, products, slice_seconds=10).collect()
    assert {r.produto_id: (r.evento_id, r.units_sold) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(L.idempotent_event_landing(spark, root), L.IDEMPOTENT_EVENT_LANDING_SQL, root)
    assert_matches_sql(L.stock_alerts(spark, root), L.STOCK_ALERTS_SQL, root)
