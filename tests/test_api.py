"""Paged API: reading by total or until a short page, coverage, reconciliation, audit,
and the parallel REST data source over file URLs (no server involved)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from lakeforge.plans import api
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

RESPONSES = ("resource string, request_url string, page_offset bigint, page_limit int, "
             "requested_at timestamp_ntz, http_status int, body string")
T0 = dt.datetime(2026, 7, 4, 9)


def page_body(names, offset, total, size=100):
    results = [{"name": n, "url": f"u/{n}"} for n in names[offset:offset + size]]
    return json.dumps({"count": total, "next": None, "previous": None, "results": results})


def responses(spark, names, offsets, total=None, resource="r", extra=()):
    total = len(names) if total is None else total
    rows = [(resource, f"u?offset={o}", o, 100, T0 + dt.timedelta(seconds=i), 200,
             page_body(names, o, total)) for i, o in enumerate(offsets)]
    return spark.createDataFrame(rows + list(extra), RESPONSES)


NAMES = [f"n{i:03d}" for i in range(250)]


def write_pages(folder, names, size=100):
    os.makedirs(folder, exist_ok=True)
    for offset in range(0, len(names) + size, size):
        with open(os.path.join(folder, f"page-{offset}.json"), "w") as handle:
            handle.write(page_body(names, offset, len(names), size))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (api.api_to_lake, api.API_TO_LAKE_SQL),
    (api.normalize_nested_pages, api.NORMALIZE_NESTED_PAGES_SQL),
    (api.paged_read_without_total, api.PAGED_READ_WITHOUT_TOTAL_SQL),
    (api.page_coverage, api.PAGE_COVERAGE_SQL),
    (api.reconcile_api_names, api.RECONCILE_API_NAMES_SQL),
    (api.api_request_outcomes, api.API_REQUEST_OUTCOMES_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_reload_leaves_one_copy(spark, sf001, scratch_dir):
    resp = spark.read.parquet(f"{sf001}/api_pages.parquet")
    first = api.api_to_lake_job(resp, scratch_dir, "api", "L1").records.count()
    second = api.api_to_lake_job(resp, scratch_dir, "api", "L2")
    assert spark.read.parquet(second.path).count() == first == second.records.count()


def test_audit_flags_shifted_pages(spark, sf001):
    audit = {(r.check_name): r for r in api.load_audit_job(spark, sf001).collect()}
    assert audit["row_count"].passed and audit["sentinel"].passed
    assert audit["overall"].observed == ("pass" if all(
        r.passed for k, r in audit.items() if k != "overall") else "fail")
