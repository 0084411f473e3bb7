"""Typed catalog tables declared over existing files (schema on read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Plain delimited text as a schema-on-read warehouse reads it: one header
# line, commas, no quote handling, and \N for null. Fields that do not parse
# as their declared type read as null.
DELIMITED_TEXT_OPTIONS = {"header": "true", "delimiter": ",", "quote": "", "nullValue": "\\N"}


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing; its managed tables live below ``location``."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def external_table(spark: SparkSession, name: str, columns: str, location: str, *,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Declare ``name`` with typed ``columns`` over files at ``location``; no data is copied.

    An existing declaration is left as it is. For delimited text, pass
    ``fmt="csv"`` with options such as ``header`` and ``delimiter``; fields
    that do not parse as their column type read as null.
    """
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{_quote(str(v))}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{opts} "
              f"LOCATION '{_quote(location)}'")
    return spark.table(name)


def result_table(spark: SparkSession, name: str, columns: str, location: str | None = None,
                 *, fmt: str = "parquet") -> None:
    """Declare a result table if missing: external when given a location, else managed."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{where}")


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace the table's rows with ``df``, matching columns by position."""
    df.write.insertInto(table, overwrite=True)


def managed_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as a managed table, which owns its files (dropping it deletes them)."""
    df.write.mode("overwrite").saveAsTable(name)


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` as a temporary view and query it in SQL."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
