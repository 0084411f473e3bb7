"""The word index and common buyers on small rows made up for the tests, and against SQL."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from lakeforge.operators import overlap
from lakeforge.plans import recommendations as R
from lakeforge.plans import text_index as X
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tile", [4, 2048])
def test_common_members(spark, monkeypatch, tile):
    monkeypatch.setattr(overlap, "TILE", tile)
    monkeypatch.setattr(overlap, "BLOCK", 8)
    monkeypatch.setattr(overlap, "MEMBERS_PER_TASK", 30)
    draw = random.Random(0)
    sets = {m: {draw.randrange(11) * 7 for _ in range(draw.randrange(1, 5))} for m in range(100)}
    sets[100] = {g * 7 for g in range(11)}  # a member of all groups
    rows = [(g, m) for m, groups in sets.items() for g in groups] * 2 + [(None, 1), (3, None)]
    got = overlap.common_members(spark.createDataFrame(rows, "g bigint, m bigint"), "g", "m").collect()
    expected = Counter(pair for groups in sets.values() for pair in combinations(sorted(groups), 2))
    assert {(min(r.left, r.right), max(r.left, r.right)): r.common for r in got} == expected and len(got) == len(expected)
    assert overlap.common_members(spark.createDataFrame([], "g bigint, m bigint"), "g", "m").count() == 0


def test_lookup_reads_a_small_part(spark, scratch_dir):
    lines = [("a", 1, "Casa casa, PÃO d'água"), ("a", 2, "rua"), ("a", 3, "casa"), ("b", 9, "CASA"), ("b", 10, "")]
    lines += [("c", k, f"w{chr(97 + k % 26)}{chr(97 + k // 26)}") for k in range(600)]
    index = X.write_index(spark.createDataFrame(lines, "file_path string, line_no bigint, value string"), scratch_dir)
    found = X.look_up(spark, scratch_dir, "Casa")
    assert {tuple(r) for r in found.collect()} == {("casa", "a", 3, 2, 1), ("casa", "b", 1, 1, 9)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*shard#\d+ = \d+", plan) and "EqualTo(word,casa)" in plan
    files = {r[0] for r in found.select("_metadata.file_path").collect()}
    assert len(files) == 1 and len(index.inputFiles()) > 20
    assert X.look_up(spark, scratch_dir, "nowhere").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(R.also_bought_products, R.ALSO_BOUGHT_PRODUCTS_SQL), (X.text_search_index, X.TEXT_SEARCH_INDEX_SQL),
                                      (X.file_keywords, X.FILE_KEYWORDS_SQL)])
def test_jobs_match_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_root(scale)), sql, data_root(scale))
