"""Text, CSV and JSON readers, nested normalization and load validation."""

from __future__ import annotations

import json

from lakeforge.operators import journals as J
from lakeforge.operators.nesting import normalize_records
from lakeforge.operators.validation import file_stats, validate_load
from lakeforge.sinks.files import write_csv, write_parquet
from lakeforge.sources.delimited import read_csv_inferred, read_json_records
from lakeforge.sources.text import read_text_lines


def test_read_text_lines(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "w") as handle:
        handle.write("first line\n\nthird\tline\n")
    rows = read_text_lines(spark, scratch_dir).collect()
    assert [r.value for r in rows] == ["first line", "", "third\tline"]
    assert rows[0].file_path.endswith("a.txt")


def test_csv_headers_map_to_canonical_names(spark, scratch_dir):
    header = ["Rank", "Full Journal Title", "Abbreviated Title", "ISSN", "Total Cites",
              "Journal Impact Factor"]
    with open(f"{scratch_dir}/jcr.csv", "w") as handle:
        handle.write(",".join(header) + "\n1,Alpha,A, 0001-0001 ,120,2.5\n2,Beta,B,0002-0002,n/a,Not Available\n")
    raw = read_csv_inferred(spark, f"{scratch_dir}/jcr.csv")
    assert dict(raw.dtypes)["Rank"] == "int"
    std = J.standardize(raw).orderBy("rank").collect()
    assert (std[0].issn, std[0].total_citacoes, std[0].fator_impacto) == ("0001-0001", 120, 2.5)
    assert (std[1].total_citacoes, std[1].fator_impacto) == (None, None)


def test_csv_quote_all_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("a,b", 1), ('say "x"', 2)], "t string, n int")
    write_csv(df, f"{scratch_dir}/q", quote_all=True)
    text = spark.read.text(f"{scratch_dir}/q").collect()
    assert all(line.value.startswith('"') for line in text)
    back = spark.read.option("header", True).option("escape", "\\").csv(f"{scratch_dir}/q")
    assert sorted(r.t for r in back.collect()) == ["a,b", 'say "x"']


def test_normalize_nested_records(spark, scratch_dir):
    # Made-up order documents with a nested customer and line items.
    docs = [{"id": 1, "customer": {"name": "Ana", "address": {"city": "Rio"}},
             "items": [{"sku": "x", "tags": ["a", "b"]}, {"sku": "y", "tags": []}]},
            {"id": 2, "customer": {"name": "Bia", "address": {"city": None}}, "items": []}]
    with open(f"{scratch_dir}/docs.json", "w") as handle:
        handle.write("\n".join(json.dumps(d) for d in docs))
    tables = normalize_records(read_json_records(spark, f"{scratch_dir}/docs.json"), ["id"], "orders")
    assert set(tables) == {"orders", "orders__items", "orders__items__tags"}
    assert tables["orders"].columns == ["customer__address__city", "customer__name", "id"]
    items = sorted(tuple(r) for r in tables["orders__items"].collect())
    assert items == [(1, 0, "x"), (1, 1, "y")]
    tags = sorted(tuple(r) for r in tables["orders__items__tags"].collect())
    assert tags == [(1, 0, 0, "a"), (1, 0, 1, "b")]


def test_validate_load(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string")
    write_parquet(df.repartition(2), f"{scratch_dir}/d", compression="gzip")
    checks = {r.check_name: r for r in validate_load(
        spark, f"{scratch_dir}/d", expected_rows=3, key="k", sentinel="1",
        expected_columns=["k", "v"]).collect()}
    assert checks["row_count"].passed and checks["sentinel"].passed and checks["columns"].passed
    assert not checks["unique_keys"].passed and checks["overall"].observed == "fail"
    stats = file_stats(spark.read.parquet(f"{scratch_dir}/d")).collect()
    assert sum(r.rows for r in stats) == 3 and all(r.file_bytes > 0 for r in stats)
