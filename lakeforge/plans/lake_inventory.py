"""What the loads left in the lake: rows, columns, data files and bytes of every dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.loads import table_location
from lakeforge.operators.validation import file_stats
from lakeforge.plans import api, ingest
from lakeforge.session import new_work_dir

SHOWN_FILES = 1000  # printed one by one; the inventory's sums cover all


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, file_bytes, rows) of every Parquet data file below ``folder``, also of those without rows."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
              .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_bytes")))
    rows = file_stats(spark.read.parquet(folder)).select("file_path", "rows")
    return listed.join(rows, "file_path", "left").select("file_path", "file_bytes", F.coalesce("rows", F.lit(0)).alias("rows"))


def inventory(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """One row per dataset of ``folders`` (name to folder), as its files lie in storage.

    Printed are each data file's rows and bytes, and all columns; ``column_names`` leaves out those of lineage, which start with an underscore.
    """
    names, files = [], None
    for name, folder in folders.items():
        columns = spark.read.parquet(folder).columns
        print(f"{name}: {', '.join(columns)}")
        names.append((name, ",".join(sorted(c for c in columns if not c.startswith("_")))))
        found = data_files(spark, folder).withColumn("dataset", F.lit(name))
        files = found if files is None else files.unionByName(found)
    files = files.persist()
    files.orderBy("dataset", "file_path").show(SHOWN_FILES, truncate=False)
    sums = files.groupBy("dataset").agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("data_files"), F.sum("file_bytes").alias("total_bytes"))
    rows = spark.createDataFrame(names, "dataset string, column_names string").join(sums, "dataset", "left").select(
        "dataset", F.coalesce("row_count", F.lit(0)).alias("row_count"), "column_names",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("data_files", "total_bytes")]).collect()  # a row per dataset
    files.unpersist()
    return spark.createDataFrame(rows, "dataset string, row_count bigint, column_names string, data_files bigint, total_bytes bigint")


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales source and the API resources into an empty lake, and list what is there."""
    lake = new_work_dir(spark, "lake_inventory")
    tables = ingest.source_tables(spark, root)
    ingest.sql_source_to_lake_job(tables, lake, ingest.DATASET, "L1")
    api.load_responses(spark, root, lake)
    return inventory(spark, {name: table_location(lake, ingest.DATASET, name) for name in tables}
                     | {"api_records": table_location(lake, api.DATASET, "records")})
