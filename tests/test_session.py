"""Session helpers: shared folder, per-run work folders and UTC time."""

from __future__ import annotations

from lakeforge.session import ensure_utc, new_work_dir, shared_dir


def test_work_dirs_are_new_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(base + "/lakeforge/job-") and b.startswith(base)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        ensure_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
