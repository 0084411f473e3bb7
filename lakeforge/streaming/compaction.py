"""Merging the many small files of micro-batch landing into few large ones.

Landing keeps one folder per day and batch. A merge writes each day's rows anew below a
folder of its own, ``<merged>/days/dt=<day>/merge=<id>``, and makes them current
with a single record in ``<merged>/log``, written last: it says up to which batch the
day is covered. :func:`read_merged` takes a day's rows from its latest recorded merge
and from the batches that landed after it, so a merge that fails midway changes nothing for
readers, and no row is lost or read twice. Files that a merge replaces are left to the
retention rules of the storage. A merge may not run while a batch is being landed.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.events import EVENT_FIELDS
from lakeforge.streaming.landing import LANDED_COLUMNS, LANDED_SCHEMA

LARGEST_FILE = 128 << 20
LOG_SCHEMA = "dt date, merge string, upto bigint, merged_at timestamp"
REPORT_SCHEMA = "dt date, eventos bigint, files_before bigint, files_after bigint, bytes_before bigint, bytes_after bigint"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows below ``path``, with the file that each is in."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:  # nothing was landed or merged yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, _file string, _bytes bigint")
    return rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))


def _current(spark: SparkSession, landing: str, merged: str) -> DataFrame:
    """Every landed row once; ``batch`` is null for those that come from a merge."""
    log = _stored(spark, f"{merged}/log", LOG_SCHEMA)
    latest = F.broadcast(log.groupBy("dt").agg(F.max_by("merge", "upto").alias("merge"), F.max("upto").alias("upto")))  # a row per day
    landed = _stored(spark, landing, f"{LANDED_SCHEMA}, batch bigint").join(latest.select("dt", "upto"), "dt", "left")
    old = _stored(spark, f"{merged}/days", f"{LANDED_SCHEMA}, merge string").join(latest.select("dt", "merge"), ["dt", "merge"], "left_semi")
    columns = [*LANDED_COLUMNS, "_file", "_bytes"]
    return (landed.where("upto is null or batch > upto").select(*columns, "batch")
            .unionByName(old.select(*columns, F.lit(None).cast("bigint").alias("batch"))))


def read_merged(spark: SparkSession, landing: str, merged: str) -> DataFrame:
    """Every landed event, redelivered copies included, read from the merged files where there are any."""
    return _current(spark, landing, merged).select(*LANDED_COLUMNS)


def _days(rows: DataFrame) -> dict:
    """Rows, files, bytes and latest batch of each day."""
    files = rows.groupBy("dt", "_file", "_bytes").agg(F.count(F.lit(1)).alias("rows"), F.max("batch").alias("batch"))
    days = files.groupBy("dt").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes"),
                                   F.max("batch").alias("batch"))
    return {day["dt"]: day for day in days.collect()}


def merge_landed(spark: SparkSession, landing: str, merged: str, *, largest_file: int = LARGEST_FILE) -> DataFrame:
    """Merge the files of every day that has new batches; (dt, eventos, files and bytes before and after) per day.

    A day gets one file per ``largest_file`` bytes that it had. Days without new batches, or with no more files than
    that, are left alone, so a second run rewrites nothing.
    """
    # Opening the small files costs more than their rows, so they are read once, to be counted and to be merged.
    rows = _current(spark, landing, merged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _merge(spark, rows, merged, largest_file)
    finally:
        rows.unpersist()


def _merge(spark: SparkSession, rows: DataFrame, merged: str, largest_file: int) -> DataFrame:
    before = _days(rows)
    files = {day: -(-x["bytes"] // largest_file) for day, x in before.items()}
    due = [(day, int(files[day]), x["batch"]) for day, x in before.items() if x["batch"] is not None and x["files"] > files[day]]
    after = dict(before)
    if due:
        merge = uuid.uuid4().hex
        plan = spark.createDataFrame(due, "dt date, files int, upto bigint")
        place = F.pmod(F.xxhash64(*EVENT_FIELDS), F.col("files"))
        (rows.join(F.broadcast(plan), "dt").repartition("dt", place).select(*LANDED_COLUMNS, F.lit(merge).alias("merge"))
         .write.mode("append").partitionBy("dt", "merge").parquet(f"{merged}/days"))
        written = _stored(spark, f"{merged}/days", f"{LANDED_SCHEMA}, merge string").where(F.col("merge") == merge)
        after |= _days(written.withColumn("batch", F.lit(None).cast("bigint")))
        changed = [day for day, _, _ in due if after[day]["rows"] != before[day]["rows"]]
        if changed:
            raise RuntimeError(f"rows landed while they were being merged: {changed}")
        (plan.select("dt", F.lit(merge).alias("merge"), "upto", F.current_timestamp().alias("merged_at"))
         .coalesce(1).write.mode("append").parquet(f"{merged}/log"))
    return spark.createDataFrame([(day, x["rows"], x["files"], after[day]["files"], x["bytes"], after[day]["bytes"]) for day, x in before.items()],
                                 REPORT_SCHEMA)
