"""Validating a loaded Parquet dataset: per-file rows and bytes, and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_stats(dataset: DataFrame) -> DataFrame:
    """Rows and bytes of each data file of a file-based DataFrame."""
    return (dataset.groupBy(F.col("_metadata.file_path").alias("file_path"),
                            F.col("_metadata.file_size").alias("file_bytes"))
            .agg(F.count(F.lit(1)).alias("rows")))


def validate_load(spark: SparkSession, path: str, *, expected_rows: int | None = None,
                  key: str | None = None, sentinel: str | None = None,
                  expected_columns: list[str] | None = None) -> DataFrame:
    """Checks of a written dataset as rows (check_name, observed, expected, passed).

    Checks: total rows against ``expected_rows``; keys unique and non-null;
    the ``sentinel`` key present; the column list. Figures come from one
    aggregation over the dataset; an ``overall`` row passes only if all do.
    """
    data = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).alias("rows")]
    if key:
        aggs += [F.count(key).alias("keys"), F.count_distinct(key).alias("distinct_keys")]
        if sentinel is not None:
            aggs.append(F.bool_or(F.col(key) == F.lit(sentinel)).alias("sentinel"))
    figures = data.agg(*aggs)

    def check(name: str, observed: F.Column, expected: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"), observed.cast("string").alias("observed"),
                        expected.cast("string").alias("expected"))

    checks = []
    if expected_rows is not None:
        checks.append(check("row_count", F.col("rows"), F.lit(expected_rows)))
    if key:
        checks.append(check("non_null_keys", F.col("keys"), F.col("rows")))
        checks.append(check("unique_keys", F.col("distinct_keys"), F.col("keys")))
        if sentinel is not None:
            checks.append(check("sentinel", F.when(F.coalesce("sentinel", F.lit(False)), "present")
                                .otherwise("absent"), F.lit("present")))
    if expected_columns is not None:
        checks.append(check("columns", F.lit(",".join(data.columns)),
                            F.lit(",".join(expected_columns))))
    rows = figures.select(F.inline(F.array(*checks))) if checks else None
    if rows is None:
        return spark.createDataFrame([], "check_name string, observed string, expected string, passed boolean")
    rows = rows.withColumn("passed", F.col("observed") == F.col("expected"))
    overall = rows.agg(F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("check_name"),
        F.when(F.col("passed"), "pass").otherwise("fail").alias("observed"),
        F.lit("pass").alias("expected"), "passed")
    return rows.unionByName(overall)
