"""Event decoding, windows, lateness, redelivery, the window stream and the landing job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakeforge.operators import events as E
from lakeforge.plans import events
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

MSG = "topic string, msg_partition int, msg_offset bigint, broker_ts timestamp_ntz, msg_key string, body string"
BASE = dt.datetime(2026, 7, 1)


def body(second: float, categoria: str = "Livros", **extra) -> str:
    event = {"evento_id": f"e{second}", "cliente_id": 1, "produto_id": 2, "categoria": categoria,
             "quantidade": 1, "valor_total": 10.0,
             "data_venda": (BASE + dt.timedelta(seconds=second)).isoformat(timespec="milliseconds")}
    event.update(extra)
    return json.dumps(event, ensure_ascii=False)


def messages(spark, bodies, start_offset=0, arrival=None):
    rows = [("vendas", 0, start_offset + i, arrival or BASE + dt.timedelta(seconds=i), "1", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MSG)


def test_decode_odd_bodies(spark):
    # Made-up message bodies, some deliberately broken.
    bodies = [body(1), "ping", '{"evento_id": "x", "cliente_id": 3, "categoria": "Mo',
              json.dumps({"evento_id": "a", "valor_total": "19,90", "quantidade": None,
                          "data_venda": "2026-07-01 10:00:00", "categoria": " LIVROS "}),
              json.dumps({"evento_id": "b", "valor_total": 7, "data_venda": "01/07/2026 10:00"}),
              json.dumps({"evento_id": "c", "data_venda": "2026-07-01T10:00"}),
              json.dumps({"evento_id": "d", "categoria": "Eletrônicos",
                          "data_venda": "2026-07-01T10:00:00.123456"}), "[1, 2]"]
    rows = E.decode_messages(messages(spark, bodies)).orderBy("msg_offset").collect()
    assert [r.parse_ok for r in rows] == [True, False, False, True, True, True, True, False]
    assert rows[0].data_venda == BASE + dt.timedelta(seconds=1)
    assert rows[1].evento_id is None and rows[2].evento_id is None
    assert rows[3].valor_total is None and rows[3].quantidade is None
    assert rows[3].categoria == " LIVROS " and rows[3].data_venda == dt.datetime(2026, 7, 1, 10)
    assert rows[4].valor_total == 7.0 and rows[4].data_venda is None
    assert rows[5].data_venda is None
    assert rows[6].categoria == "Eletrônicos"
    assert rows[6].data_venda == dt.datetime(2026, 7, 1, 10, 0, 0, 123456)


def test_windows_epoch_aligned(spark):
    decoded = E.decode_messages(messages(spark, [body(5), body(29), body(30), body(59.999)]))
    got = sorted((r.window_start.second, r.qtd_eventos) for r in E.window_sales(decoded).collect())
    assert got == [(0, 2), (30, 2)]


def test_late_events_match_brute_force(spark):
    seconds = [5, 29, 30, 39, 20, 40, 10, 75, 3, 100, 44]
    decoded = E.decode_messages(messages(spark, [body(s) for s in seconds]))
    got = sorted(r.msg_offset for r in E.late_events(decoded, slice_seconds=3).collect())
    want, latest = [], None
    for i, s in enumerate(seconds):
        window_end = (s // 30 + 1) * 30
        if latest is not None and window_end <= latest - 10:
            want.append(i)
        latest = s if latest is None else max(latest, s)
    assert got == want


def test_redelivered(spark):
    msgs = messages(spark, [body(1), body(2), body(1), body(1)])
    got = E.redelivered(E.decode_messages(msgs)).collect()
    assert [(r.evento_id, r.copies) for r in got] == [("e1", 3)]
    assert got[0].first_arrival < got[0].last_arrival


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (events.decode_sale_events, events.DECODE_SALE_EVENTS_SQL),
    (events.tumbling_sales_batch, events.TUMBLING_SALES_BATCH_SQL),
    (events.late_events_dropped, events.LATE_EVENTS_DROPPED_SQL),
    (events.duplicate_event_ids, events.DUPLICATE_EVENT_IDS_SQL),
    (events.peak_category_windows, events.PEAK_CATEGORY_WINDOWS_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_peak_window_ties_take_the_earliest(spark):
    import datetime as dt
    w = spark.createDataFrame(
        [("Livros", dt.datetime(2026, 7, 1, 0, 1), 5.0, 1), ("Livros", dt.datetime(2026, 7, 1, 0, 0, 30), 5.0, 2),
         ("Livros", dt.datetime(2026, 7, 1, 9), 1.0, 1), ("Livros", dt.datetime(2026, 7, 2, 9), None, 3)],
        "categoria string, window_start timestamp, faturamento double, qtd_eventos bigint")
    got = [tuple(r) for r in E.peak_windows(w).collect()]
    assert got == [("Livros", dt.date(2026, 7, 1), dt.datetime(2026, 7, 1, 0, 0, 30), 5.0, 2)]


def test_fields_of_the_wrong_kind_are_null(spark):
    # Bodies made up for the test.
    bodies = ['{"evento_id": 123, "categoria": {"a": 1}, "valor_total": "NaN", "quantidade": 2}',
              '{"evento_id": "a", "valor_total": 3, "data_venda": "2026-07-01 10:00:00\\n"}',
              '{"evento_id": "a"} trailing', '{"a": 1}, {"b": 2}', "ping", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    got = [tuple(r) for r in E.decode_messages(rows, keep=("n",)).orderBy("n").collect()]
    assert got[0] == (0, True, None, None, None, None, 2, None, None)
    assert got[1] == (1, True, "a", None, None, None, None, 3.0, None)
    assert [r[1:] for r in got[2:]] == [(False,) + (None,) * 7] * 4


def test_each_body_is_parsed_once(spark, capsys):
    E.decode_messages(messages(spark, [body(1)])).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_numbers_at_the_edges_of_their_types(spark):
    # Bodies made up for the test.
    bodies = ['{"quantidade": 2147483647, "valor_total": 1.50}', '{"quantidade": 2147483648, "valor_total": 1e3}', '{"quantidade": 1.5}', '{}', '5', '[{}]']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    got = [(r.parse_ok, r.quantidade, r.valor_total) for r in E.decode_messages(rows, keep=("n",)).orderBy("n").collect()]
    assert got == [(True, 2147483647, 1.5), (True, None, 1000.0), (True, None, None), (True, None, None), (False, None, None), (False, None, None)]
