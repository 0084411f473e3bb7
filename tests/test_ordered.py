"""Running totals, exact percentiles and unusual sales against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.delays import exact_percentiles
from lakeforge.operators.ordered import totals_before
from lakeforge.operators.spending import unusual_sales
from lakeforge.plans import event_landing, events
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

T0 = dt.datetime(2026, 7, 1, 12)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_totals_before(spark, width):
    rng = random.Random(5)
    rows = [(k, rng.choice("ab"), rng.choice([None, rng.randrange(-9, 9)])) for k in range(80)]
    df = spark.createDataFrame(rows, "k long, who string, x long").repartition(5)
    got = totals_before(df, ["k"], F.floor(F.col("k") / width), keys=["who"], sums={"total": F.col("x")}, maxima={"top": F.col("x")})
    for r in got.collect():
        earlier = [x for k, who, x in rows if k < r.k and who == r.who and x is not None]
        assert (r.total, r.top) == (sum(earlier), max(earlier, default=None))
    assert got.count() == len(rows) and got.columns == ["k", "who", "x", "total", "top"]


@pytest.mark.parametrize("width", [1, 10, 1_000_000])
def test_exact_percentiles(spark, width):
    rng = random.Random(width)
    groups = {g: [rng.randrange(-30, 60) for _ in range(n)] for g, n in (("one", 1), ("few", 20), ("many", 301))} | {"same": [4] * 50}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), (None, 3)]
    got = exact_percentiles(spark.createDataFrame(rows, "g string, v long"), "g", "v", (50, 95, 99), width=width).collect()
    want = {g: (len(v), max(v), *[sorted(v)[math.ceil(Fraction(p * len(v), 100)) - 1] for p in (50, 95, 99)]) for g, v in groups.items()}
    assert {r.g: (r["rows"], r.largest, r.p50, r.p95, r.p99) for r in got} == want


def test_percentiles_never_shuffle_all_values(spark, capsys):
    """Single values pass between tasks only from the small parts that hold a wanted position."""
    got = exact_percentiles(spark.range(0, 200_000, 1, 4).selectExpr("'a' AS g", "id * 5 AS v"), "g", "v", (50, 99))
    assert [tuple(r) for r in got.collect()] == [("a", 200_000, 999_995, 499_995, 989_995)]
    got.explain()
    plan = capsys.readouterr().out
    keyed = [line for line in plan.splitlines() if "hashpartitioning(" in line and " v#" in line.split("hashpartitioning(")[1]]
    assert keyed and all("part#" in line for line in keyed) and "SortMergeJoin" not in plan


def test_unusual_sales(spark):
    """Exactly ten times the mean isn't unusual, one cent more is; the flagged sale counts for the next."""
    amounts = {1: [1, 1, 1, 1, 100, 1], 2: [0.1] * 5 + [1.0, 2.51, 5], 3: [2] * 5 + [20.01, 20.01]}
    rows = [(f"{who}-{k}", who, float(x), T0 + dt.timedelta(minutes=25 * k), 0, k) for who, values in amounts.items() for k, x in enumerate(values)]
    df = spark.createDataFrame(rows, "evento_id string, cliente_id long, valor_total double, broker_ts timestamp_ntz, msg_partition int, msg_offset long")
    for seconds in (60, 3600, 10**6):
        got = {r.evento_id: (r.previous_events, r.usual_value) for r in unusual_sales(df.repartition(3), slice_seconds=seconds).collect()}
        assert got == {"2-6": (6, pytest.approx(0.25)), "3-5": (5, 2.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(events.arrival_delay_percentiles(spark, root), events.ARRIVAL_DELAY_PERCENTILES_SQL, root)
    assert_matches_sql(event_landing.fraud_alerts(spark, root), event_landing.FRAUD_ALERTS_SQL, root)
