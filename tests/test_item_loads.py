"""Complete loads, repeated records and flat tables; the pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import loads
from lakeforge.operators.nesting import normalize_records, split_mixed, typed_records

REQUESTS = ("resource string, request_url string, page_offset bigint, page_limit int, requested_at timestamp_ntz, "
            "http_status int, body string")
T0 = dt.datetime(2026, 7, 4, 9)


def page(resource: str, offset: int, total: int, records: list, *, at: int = 0, status: int = 200, body: str | None = None) -> tuple:
    text = body or json.dumps({"count": total, "next": None, "previous": None, "results": records})
    return (resource, "u", offset, 100, T0 + dt.timedelta(seconds=at), status, text)


def names(*values: str) -> list[dict]:
    return [{"name": v} for v in values]


def test_rare_mixed_and_deeply_nested_fields(spark):
    records = [{"name": f"n{k}"} for k in range(50)]
    records += [{"name": "deep", "rare": 5, "a": {"b": {"c": "x"}}, "lists": [{"in": {"more": [{"z": 1}, {"z": 2}]}}, {"in": None}]},
                {"name": "mixed", "price": "12,90"}, {"name": "number", "price": 3.5}, {"name": None, "price": None, "lists": []}]
    frame = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "id long, record string").select("id", F.parse_json("record").alias("record"))
    tables = {n: split_mixed(t) for n, t in normalize_records(typed_records(frame).select("id", "record.*"), ["id"], "t").items()}
    rows = {r.id: r for r in tables["t"].collect()}
    assert (rows[50].rare, rows[50].a__b__c, rows[0].rare) == (5, "x", None)
    assert [(rows[k].price, rows[k].price__text) for k in (51, 52, 53)] == [(None, "12,90"), (3.5, None), (None, None)]
    assert sorted(tables) == ["t", "t__lists", "t__lists__in__more"]
    assert sorted(r.z for r in tables["t__lists__in__more"].collect()) == [1, 2]
