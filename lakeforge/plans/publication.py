"""Publishing landed datasets and run evidence to the lake, and checking the copies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import manifests as M
from lakeforge.operators.quality import reconcile_keys
from lakeforge.session import ensure_utc, new_work_dir
from lakeforge.sinks.files import write_parquet
from lakeforge.sources.files import copy_files, file_manifest
from lakeforge.sources.tables import read_table

log = logging.getLogger(__name__)

INVENTORY, PUBLISHED = "file_inventory", "published_files"


def publish_dataset(spark: SparkSession, source: str, destination: str,
                    glob: str = "*.parquet") -> DataFrame:
    """Copy the rows of the data files matching ``glob`` to ``destination``, replacing it.

    Markers and other non-data files are left behind. Rows are rewritten, not
    bytes, so the copy is checked by rows and keys rather than by file hashes.
    """
    data = spark.read.option("pathGlobFilter", glob).parquet(source)
    data.write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination)


def verify_copy(source: DataFrame, copy: DataFrame, key: str) -> dict:
    """Row counts of both sides and keys present on only one side."""
    sides = {r["side"]: r["n"] for r in reconcile_keys(source, copy, [key])
             .groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    figures = {
        "source_rows": source.count(), "copy_rows": copy.count(),
        "missing_keys": sides.get("missing", 0), "extra_keys": sides.get("extra", 0),
    }
    figures["ok"] = (figures["source_rows"] == figures["copy_rows"]
                     and figures["missing_keys"] == 0 and figures["extra_keys"] == 0)
    return figures


def publish_dataset_copy(spark: SparkSession, root: str) -> DataFrame:
    """Land the sales as Parquet, publish its data files, verify and read the copy back."""
    ensure_utc(spark)
    work = new_work_dir(spark, "publish")
    sales = read_table(spark, root, "purchases")
    landing, serving = f"{work}/landing/vendas", f"{work}/serving/vendas"
    write_parquet(sales, landing)
    copy = publish_dataset(spark, landing, serving)
    figures = verify_copy(spark.read.parquet(landing), copy, "venda_id")
    log.info("publication check: %s", figures)
    if not figures["ok"]:
        raise RuntimeError(f"published copy differs from the source: {figures}")
    return copy


def publish_evidence_job(spark: SparkSession, source_root: str, serving_root: str,
                         prefix: str = "") -> DataFrame:
    """Copy a run's evidence files to the serving folder, hash the copies and
    compare them with the source files' hashes; returns the per-status summary.

    The copy is byte for byte, so equal hashes prove an intact transfer.
    """
    copied = copy_files(spark, source_root, serving_root).agg(
        F.count(F.lit(1)).alias("files"), F.sum("copied_bytes").alias("bytes")).first()
    log.info("copied %s files, %s bytes", copied["files"], copied["bytes"])
    source = file_manifest(spark, source_root)
    served = file_manifest(spark, serving_root).select(
        F.concat(F.lit(prefix), "rel_path").alias("object_key"), "size_bytes", "sha256")
    return M.publication_summary(M.compare_manifests(source, served, prefix))


def sync_evidence_job(spark: SparkSession, source_root: str, serving_root: str) -> DataFrame:
    """Bring the serving folder in line with a run's folder; returns path, action and the SHA-256 of each file served afterwards.

    Only files that are missing there ('copied') or whose bytes differ ('replaced') are copied; equal files are 'kept', and files that only the
    serving folder has stay as they are ('extra'). The copies are hashed, not the originals, and compared with the run's files.
    """
    def manifest(root: str, prefix: str) -> DataFrame:
        return file_manifest(spark, root).select("rel_path", F.col("sha256").alias(f"{prefix}_sha256"), "size_bytes", "modified_at")

    # Written down first: afterwards the folders no longer show what differed.
    plan_path = new_work_dir(spark, "evidence_sync")
    source, served = manifest(source_root, "source"), manifest(serving_root, "served").drop("size_bytes", "modified_at")
    action = (F.when(F.col("source_sha256").isNull(), "extra").when(F.col("served_sha256").isNull(), "copied")
              .when(F.col("source_sha256") == F.col("served_sha256"), "kept").otherwise("replaced"))
    write_parquet(source.join(served, "rel_path", "full_outer").withColumn("action", action), plan_path)
    plan = spark.read.parquet(plan_path)
    changed = copy_files(spark, source_root, serving_root, only=plan.where("action in ('copied', 'replaced')")).count()
    after = file_manifest(spark, serving_root).select("rel_path", "sha256")
    write_parquet(plan.join(after, "rel_path", "left"), f"{plan_path}-checked")
    checked = spark.read.parquet(f"{plan_path}-checked")
    wrong = checked.where("action != 'extra' and not (source_sha256 <=> sha256)").count()
    print(f"evidence sync: {changed} files copied, {'pass' if not wrong else f'fail: {wrong} files differ'}")
    return checked.select(F.col("rel_path").alias("path"), "action", "sha256")


def manifest_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every path of the inventory or the lake, classified by presence and hash."""
    compared = M.compare_manifests(read_table(spark, root, INVENTORY),
                                   read_table(spark, root, PUBLISHED))
    return compared.select("path", "status", "source_sha256", "published_sha256")


def evidence_publication_check(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per comparison status, with a pass or fail verdict."""
    return M.publication_summary(M.compare_manifests(read_table(spark, root, INVENTORY),
                                                     read_table(spark, root, PUBLISHED)))


# Expected-result SQL (DuckDB).
MANIFEST_COMPARISON_SQL = """
WITH s AS (SELECT replace(rel_path, '\\', '/') AS path, lower(sha256) AS h, size_bytes FROM file_inventory),
p AS (SELECT CASE WHEN starts_with(object_key, 'lake/evidencias/') THEN substr(object_key, 17) ELSE object_key END AS path,
             lower(sha256) AS h, size_bytes FROM published_files)
SELECT coalesce(s.path, p.path) AS path,
       CASE WHEN p.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'extra'
            WHEN s.h = p.h THEN 'match' ELSE 'hash_mismatch' END AS status,
       s.h AS source_sha256, p.h AS published_sha256
FROM s FULL OUTER JOIN p ON s.path = p.path
"""

EVIDENCE_PUBLICATION_CHECK_SQL = """
WITH s AS (SELECT replace(rel_path, '\\', '/') AS path, lower(sha256) AS h, size_bytes FROM file_inventory),
p AS (SELECT CASE WHEN starts_with(object_key, 'lake/evidencias/') THEN substr(object_key, 17) ELSE object_key END AS path,
             lower(sha256) AS h, size_bytes FROM published_files),
c AS (
  SELECT CASE WHEN p.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'extra'
              WHEN s.h = p.h THEN 'match' ELSE 'hash_mismatch' END AS status,
         CASE WHEN s.path IS NULL THEN p.size_bytes ELSE s.size_bytes END AS bytes
  FROM s FULL OUTER JOIN p ON s.path = p.path
), st AS (SELECT unnest(['match', 'hash_mismatch', 'missing', 'extra']) AS status)
SELECT st.status, CAST(COUNT(c.status) AS BIGINT) AS files,
       CAST(coalesce(SUM(c.bytes), 0) AS BIGINT) AS total_bytes,
       CASE WHEN (SELECT COUNT(*) FROM c WHERE status <> 'match') = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM st LEFT JOIN c ON c.status = st.status
GROUP BY st.status
"""

PUBLISH_DATASET_COPY_SQL = "SELECT * FROM purchases"
