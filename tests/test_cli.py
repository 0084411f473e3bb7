"""The command line lists and runs jobs."""

from __future__ import annotations

from lakeforge.__main__ import main
from lakeforge.jobs import JOBS


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_output(spark, sf001, scratch_dir):
    assert main(["run", "table-row-counts", sf001, "--output", f"{scratch_dir}/counts",
                 "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(f"{scratch_dir}/counts").collect()
    assert sorted(r.table_name for r in rows) == ["products", "purchases", "shoppers"]
