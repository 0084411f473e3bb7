"""Master list and edition merges of journals, and the lake's inventory; the journals are made up for the tests."""

from __future__ import annotations

import pytest

from lakeforge.operators import editions as E
from lakeforge.operators.versions import VersionedTable
from lakeforge.plans import journal_editions as J
from lakeforge.plans import lake_inventory
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

SCHEMA = "fonte string, issn string, titulo string, fator_impacto double, total_citacoes int"
ROWS = [("jcr", "1234-567x", "Old", 2.0, 5), ("jcr", " 1234 567X", "Best", 3.0, None), ("jcr", "12345\t67X", None, 3.0, None), ("jcr", "0000-0001", None, None, 7),
        ("jcr", "123-4567", "Short", 9.0, 9), ("jcr", None, "None", 9.0, 9), ("scimago", "1234567x", "Other", None, 8),
        ("scimago", "0000-0001", "Late title", 1.5, None), ("scimago", "99999999", "New", None, None), ("scimago", "9999-999Y", "Bad", 1.0, 1)]


def test_master_list(spark):
    got = {tuple(r) for r in E.master_list(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {("1234-567X", "Best", "both", 3.0, None, None, 8), ("0000-0001", "Late title", "both", None, 1.5, 7, None),
                   ("9999-9999", "New", "scimago", None, None, None, None)}


def test_edition_changes_one_version(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    table = VersionedTable(spark, scratch_dir)
    table.replace(E.one_row_per_journal(rows.where("fonte = 'jcr'")))
    first = sorted(map(tuple, table.read(1).collect()))
    edition = rows.where("fonte = 'scimago'")
    got = {tuple(r) for r in J.publish_edition(table, edition).collect()}
    assert got == {("1234-567X", "updated", "Best", 3.0, 3.0, None, 8), ("0000-0001", "updated", None, None, 1.5, 7, 7),
                   ("9999-9999", "inserted", "New", None, None, None, None)}
    assert J.publish_edition(table, edition).isEmpty()
    assert sorted(map(tuple, table.read(1).collect())) == first
    assert [(r.version, r.operation, r.row_count) for r in table.history().collect()] == [(1, "overwrite", 2), (2, J.MERGE, 3), (3, J.MERGE, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    root = data_root(scale)
    assert_matches_sql(J.journal_master_list(spark, root), J.JOURNAL_MASTER_LIST_SQL, root)
    assert_matches_sql(J.journal_edition_merge(spark, root), J.JOURNAL_EDITION_MERGE_SQL, root)


def test_inventory_counts_files_and_rows(spark, scratch_dir, capfd):
    spark.range(10).selectExpr("id AS b", "id % 2 AS a", "'L' AS _load_id").repartition(3).write.partitionBy("a").parquet(f"{scratch_dir}/some")
    spark.range(0).write.parquet(f"{scratch_dir}/none")
    got = {r.dataset: r for r in lake_inventory.inventory(spark, {"some": f"{scratch_dir}/some", "none": f"{scratch_dir}/none"}).collect()}
    assert (got["some"].row_count, got["some"].column_names) == (10, "a,b") and got["some"].data_files >= 2 and got["some"].total_bytes > 0
    assert (got["none"].row_count, got["none"].column_names) == (0, "id")


def test_inventory_of_all_loads(spark, sf001):
    got = {r.dataset: r for r in lake_inventory.lake_inventory(spark, sf001).collect()}
    assert set(got) == {"shoppers", "products", "purchases", "api_records"}
    assert got["purchases"].row_count == spark.read.parquet(f"{sf001}/purchases.parquet").count()
    assert got["api_records"].column_names == "name,page_offset,position,resource,url"
