"""Loading tables into a Parquet lake: lineage, replace or append, load history.

Layout: ``<root>/<dataset>/<table>/`` holds each table's rows and
``<root>/<dataset>/_load_history/`` one record per completed load and table.
A history record is written only after its table's data is in place, so a
failed load leaves no record.

Two kinds of tables are read through that history, so that the record is also
what makes a load visible: tables whose groups are replaced one by one
(:func:`replace_groups`) and tables that grow by increments
(:func:`append_increment`). Each of their loads writes a folder ``_part=<id>`` of its own.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.lineage import row_id

HISTORY_TABLE = "_load_history"
HISTORY_COLUMNS = ["load_id", "table_name", "row_count", "status", "loaded_at"]
HISTORY_SCHEMA = ("load_id string, table_name string, row_count bigint, status string, "
                  "loaded_at timestamp, part string, bookmark bigint")


def table_location(root: str, dataset: str, table: str) -> str:
    """Folder of one loaded table: ``<root>/<dataset>/<table>``."""
    return f"{root.rstrip('/')}/{dataset}/{table}"


def add_lineage(df: DataFrame, load_id: str, key: Sequence[str] | None = None) -> DataFrame:
    """Append ``_load_id`` and, when a key is given, the deterministic ``_row_id``."""
    out = df.withColumn("_load_id", F.lit(load_id))
    if key:
        out = out.withColumn("_row_id", row_id(load_id, *key))
    return out


def write_table(df: DataFrame, root: str, dataset: str, table: str, *, mode: str,
                compression: str = "snappy") -> int:
    """Write ``df`` (mode ``overwrite`` replaces, ``append`` adds) and return the rows now stored."""
    path = table_location(root, dataset, table)
    df.write.mode(mode).option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def record_load(spark: SparkSession, root: str, dataset: str, load_id: str,
                counts: Iterable[tuple[str, int]]) -> None:
    """Append one completed-load record per (table, rows written)."""
    rows = [(load_id, t, int(n), "completed") for t, n in counts]
    if not rows:
        return
    record = (spark.createDataFrame(rows, "load_id string, table_name string, row_count bigint, "
                                          "status string")
              .withColumn("loaded_at", F.current_timestamp()))
    record.write.mode("append").parquet(table_location(root, dataset, HISTORY_TABLE))


def _history(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(table_location(root, dataset, HISTORY_TABLE))
    except AnalysisException as error:  # nothing was loaded yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HISTORY_SCHEMA)


def load_history(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Every recorded load, oldest first."""
    return _history(spark, root, dataset).select(*HISTORY_COLUMNS).orderBy("loaded_at", "table_name")


def _commit(records: DataFrame, root: str, dataset: str, load_id: str, part: str) -> None:
    """Record a load of (table_name, row_count, bookmark) rows in a single file, which makes its part visible at once."""
    record = records.select(F.lit(load_id).alias("load_id"), "table_name", F.col("row_count").cast("bigint"),
                            F.lit("completed").alias("status"), F.current_timestamp().alias("loaded_at"),
                            F.lit(part).alias("part"), F.col("bookmark").cast("bigint"))
    record.coalesce(1).write.mode("append").parquet(table_location(root, dataset, HISTORY_TABLE))


def replace_groups(rows: DataFrame, groups: DataFrame, key: str, root: str, dataset: str, table: str,
                   load_id: str) -> str:
    """Replace the rows of each of ``groups`` (one column, ``key``) by those in ``rows``, all at once.

    Groups without any row are emptied; groups that aren't listed keep what they have. The history gets one record per group, under
    the group's name, with its number of rows. Returns the folder that holds this load's rows.
    """
    spark, part = rows.sparkSession, uuid.uuid4().hex
    path = f"{table_location(root, dataset, table)}/_part={part}"
    rows.join(groups, key, "left_semi").select(*rows.columns).write.parquet(path)
    written = spark.read.schema(rows.schema).parquet(path).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    counts = groups.distinct().join(written, key, "left").select(
        F.col(key).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(None).alias("bookmark"))
    _commit(counts, root, dataset, load_id, part)
    return path


def read_groups(spark: SparkSession, schema: str, key: str, root: str, dataset: str, table: str) -> DataFrame:
    """The current rows of a table written by :func:`replace_groups`: those of each group's latest load."""
    latest = (_history(spark, root, dataset).groupBy(F.col("table_name").alias(key))
              .agg(F.max_by("part", F.struct("loaded_at", "part")).alias("_part")))
    stored = spark.read.schema(f"{schema}, _part string").parquet(table_location(root, dataset, table))
    return stored.join(latest, [key, "_part"], "left_semi").drop("_part")


def read_increments(spark: SparkSession, schema: str, root: str, dataset: str, table: str) -> DataFrame:
    """All rows of a table that grows by increments, without those of failed loads."""
    parts = _history(spark, root, dataset).where(F.col("table_name") == table).select(F.col("part").alias("_part"))
    if parts.isEmpty():
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, _part string").parquet(table_location(root, dataset, table))
    return stored.join(parts, "_part", "left_semi").drop("_part")


def append_increment(source: DataFrame, key: str, root: str, dataset: str, table: str, load_id: str) -> int:
    """Add the rows of ``source`` whose ``key`` lies above the bookmark, and return their number.

    The bookmark is the highest key loaded so far. It stands in the same history record that makes the new rows visible, so a load that fails
    changes neither. Rows that share a key are loaded once. Nothing that was loaded before is read or written again, and a load that
    finds nothing new leaves no record.
    """
    spark, part = source.sparkSession, uuid.uuid4().hex
    bookmark = _history(spark, root, dataset).where(F.col("table_name") == table).agg(F.max("bookmark")).first()[0]
    new = source.where(F.col(key).isNotNull() if bookmark is None else F.col(key) > bookmark)
    others = [c for c in source.columns if c != key]
    once = new.groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, *[F.col("row")[c].alias(c) for c in others])
    path = f"{table_location(root, dataset, table)}/_part={part}"
    add_lineage(once.select(*source.columns), load_id).write.parquet(path)
    added = spark.read.schema(source.schema).parquet(path).agg(F.count(F.lit(1)).alias("row_count"), F.max(key).alias("bookmark"))
    count = added.first()["row_count"]
    if count:
        _commit(added.withColumn("table_name", F.lit(table)), root, dataset, load_id, part)
    return count


def load_tables(tables: dict[str, DataFrame], root: str, dataset: str, load_id: str, *,
                keys: dict[str, Sequence[str]] | None = None,
                disposition: str = "replace") -> dict[str, int]:
    """Load each table with lineage; ``replace`` overwrites, ``append`` adds a copy.

    Returns rows now stored per table. The load is recorded in the history
    after all its tables are written.
    """
    mode = {"replace": "overwrite", "append": "append"}[disposition]
    written = {}
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        key = (keys or {}).get(name)
        before = 0
        if mode == "append":
            before = _stored_rows(spark, table_location(root, dataset, name))
        stored = write_table(add_lineage(df, load_id, key), root, dataset, name, mode=mode)
        written[name] = (stored, stored - before)
    if spark is not None:
        record_load(spark, root, dataset, load_id, [(t, n) for t, (_, n) in written.items()])
    return {t: stored for t, (stored, _) in written.items()}


def _stored_rows(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return 0
        raise


def pattern_regex(pattern: str) -> re.Pattern:
    """``table.column`` selection pattern where ``*`` matches any run of characters."""
    return re.compile("".join(".*" if ch == "*" else re.escape(ch) for ch in pattern))


def select_by_patterns(tables: dict[str, DataFrame],
                       patterns: Sequence[str]) -> dict[str, DataFrame]:
    """Only tables with a matching column, projected on their matching columns.

    Matching is case-sensitive on ``table.column``; column order is kept.
    """
    regexes = [pattern_regex(p) for p in patterns]
    chosen = {}
    for name, df in tables.items():
        cols = [c for c in df.columns if any(r.fullmatch(f"{name}.{c}") for r in regexes)]
        if cols:
            chosen[name] = df.select(*cols)
    return chosen
