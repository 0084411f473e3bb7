"""Comparing a source file inventory with the objects published to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = ("match", "hash_mismatch", "missing", "extra")


def source_paths(inventory: DataFrame) -> DataFrame:
    """Inventory rows keyed by their path with '/' separators; hashes in lower case."""
    return inventory.select(F.replace(F.col("rel_path"), F.lit("\\"), F.lit("/")).alias("path"),
                            F.lower("sha256").alias("source_sha256"),
                            F.col("size_bytes").alias("source_bytes"), F.lit(True).alias("_src"))


def published_paths(published: DataFrame, prefix: str) -> DataFrame:
    """Published objects keyed by their key without the serving prefix."""
    key = F.col("object_key")
    path = F.when(key.startswith(prefix), F.substring(key, len(prefix) + 1, 1 << 30)).otherwise(key)
    return published.select(path.alias("path"), F.lower("sha256").alias("published_sha256"),
                            F.col("size_bytes").alias("published_bytes"), F.lit(True).alias("_pub"))


def compare_manifests(inventory: DataFrame, published: DataFrame,
                      prefix: str = "lake/evidencias/") -> DataFrame:
    """One row per path on either side: match, hash_mismatch, missing or extra."""
    both = source_paths(inventory).join(published_paths(published, prefix), "path", "full_outer")
    status = (F.when(F.col("_pub").isNull(), "missing")
              .when(F.col("_src").isNull(), "extra")
              .when(F.col("source_sha256").eqNullSafe(F.col("published_sha256")), "match")
              .otherwise("hash_mismatch"))
    return both.select("path", status.alias("status"), "source_sha256", "published_sha256",
                       "source_bytes", "published_bytes")


def publication_summary(compared: DataFrame) -> DataFrame:
    """Files and bytes per status (all four always present) and one verdict.

    Bytes come from the source side, or the destination side for 'extra'.
    A single aggregation yields every figure; no join is needed.
    """
    size = F.when(F.col("status") == "extra", F.col("published_bytes")).otherwise(F.col("source_bytes"))
    aggs = []
    for s in STATUSES:
        hit = F.col("status") == s
        aggs += [F.count_if(hit).alias(f"{s}_files"),
                 F.coalesce(F.sum(F.when(hit, size)), F.lit(0)).alias(f"{s}_bytes")]
    totals = compared.agg(*aggs)
    ok = (F.col("hash_mismatch_files") + F.col("missing_files") + F.col("extra_files")) == 0
    verdict = F.when(ok, "pass").otherwise("fail")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(f"{s}_files").cast("bigint").alias("files"),
                 F.col(f"{s}_bytes").cast("bigint").alias("total_bytes"),
                 verdict.alias("verdict"))
        for s in STATUSES])))
