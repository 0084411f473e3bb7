"""Parquet sink: codecs, partitioning, replacement; Parquet reads with a glob."""

from __future__ import annotations

import glob

import pytest

from lakeforge.sinks.files import write_parquet
from lakeforge.sources.tables import read_parquet


@pytest.mark.parametrize("codec,suffix", [("gzip", ".gz.parquet"), ("snappy", ".snappy.parquet"),
                                          ("zstd", ".zstd.parquet")])
def test_codecs_and_replacement(spark, scratch_dir, codec, suffix):
    df = spark.createDataFrame([(1, "2026-07-01"), (2, "2026-07-02"), (3, "2026-07-02")],
                               "k int, dt string")
    write_parquet(df, f"{scratch_dir}/t", compression=codec, partition_by=["dt"])
    write_parquet(df, f"{scratch_dir}/t", compression=codec, partition_by=["dt"])
    files = glob.glob(f"{scratch_dir}/t/dt=*/*.parquet")
    assert files and all(f.endswith(suffix) for f in files)
    back = read_parquet(spark, f"{scratch_dir}/t")
    assert back.count() == 3
    assert back.where("dt = '2026-07-02'").count() == 2


def test_glob_reads_only_matching_files(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/g")
    with open(f"{scratch_dir}/g/readme.txt", "w") as handle:
        handle.write("not data")
    assert read_parquet(spark, f"{scratch_dir}/g", glob="*.parquet").count() == 5
