"""Inventories of files: listing a folder tree and hashing file contents on executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``,
which an inventory must include, so listing uses the filesystem API of
``pyarrow`` (local disks, HDFS and object stores). Executors list the
tree level by level and hash the files in fixed-size chunks, so no file is
ever held whole in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import shared_dir

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
CHUNK_BYTES = 1 << 20
LISTED_ROWS = 10_000  # entries passed on at a time


def _filesystem(root: str):
    from pyarrow import fs
    if root.startswith("file:/"):  # Spark names local folders with one slash or three
        root = "/" + root.removeprefix("file:").lstrip("/")
    filesystem, base = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    return filesystem, base.rstrip("/")


LEVEL_SCHEMA = "path string, is_folder boolean, size_bytes bigint, modified_at timestamp"


def _list_level(root: str):
    """List the direct entries of each folder in the batch (one folder level)."""
    def list_level(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        filesystem, _ = _filesystem(root)
        for batch in batches:
            rows = []
            for folder in batch["folder"]:
                # A folder that doesn't exist (yet) has no files.
                for info in filesystem.get_file_info(fs.FileSelector(folder, recursive=False, allow_not_found=True)):
                    is_folder = info.type == fs.FileType.Directory
                    if is_folder or info.type == fs.FileType.File:
                        rows.append((info.path, is_folder, 0 if is_folder else info.size,
                                     info.mtime))
                    if len(rows) == LISTED_ROWS:
                        yield _listing(rows)
                        rows = []
            yield _listing(rows)
    return list_level


def _listing(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["path", "is_folder", "size_bytes", "modified_at"])
    frame["size_bytes"] = frame["size_bytes"].astype("int64")
    frame["modified_at"] = pd.to_datetime(frame["modified_at"], utc=True)
    return frame


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file below ``root``: full ``path``, ``size_bytes``, ``modified_at``.

    The tree is listed breadth-first, one Spark job per folder level: the
    folders of a level are spread over tasks, each task lists its folders'
    direct entries, and the level's listing is checkpointed to the shared
    folder before its sub-folders become the next level. A folder with many
    sub-folders is thus split across tasks at every depth, and only counts
    ever reach the driver.
    """
    shared_dir(spark)
    _, base = _filesystem(root)
    slots = spark.sparkContext.defaultParallelism
    level = spark.createDataFrame([(base,)], "folder string")
    files = []
    while True:
        listed = (level.repartition(slots).mapInPandas(_list_level(root), LEVEL_SCHEMA)
                  .checkpoint(eager=True))
        files.append(listed.where(~F.col("is_folder")).drop("is_folder"))
        level = listed.where(F.col("is_folder")).select(F.col("path").alias("folder"))
        if level.isEmpty():
            break
    out = files[0]
    for more in files[1:]:
        out = out.unionByName(more)
    return out


def _hash(root: str):
    def hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, _ = _filesystem(root)
        for batch in batches:
            digests = []
            for path in batch["path"]:
                digest = hashlib.sha256()
                with filesystem.open_input_stream(path, compression=None) as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        digest.update(chunk)
                digests.append(digest.hexdigest())
            yield batch.assign(sha256=digests)
    return hash_files


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Relative path, name, extension, size, modification time and SHA-256 of every file.

    Hashing is spread over executors by a hash repartition of the paths.
    """
    _, base = _filesystem(root)
    listed = list_files(spark, root)
    hashed = (listed.repartition(spark.sparkContext.defaultParallelism, "path")
              .mapInPandas(_hash(root), LISTING_SCHEMA + ", sha256 string"))
    rel = F.substring(F.col("path"), len(base) + 2, 1 << 30)
    name = F.element_at(F.split(rel, "/"), -1)
    ext = F.when(name.contains("."), F.element_at(F.split(name, r"\."), -1)).otherwise(F.lit(""))
    return hashed.select(rel.alias("rel_path"), name.alias("file_name"), ext.alias("extension"),
                         "size_bytes", "modified_at", "sha256")


def _copier(source: str, target: str, base: str, target_base: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, _ = _filesystem(source)
        dst_fs, _ = _filesystem(target)
        for batch in batches:
            copied = []
            for path in batch["path"]:
                rel = path[len(base) + 1:]
                dest = f"{target_base}/{rel}"
                dst_fs.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                size = 0
                with src_fs.open_input_stream(path, compression=None) as reader, \
                        dst_fs.open_output_stream(dest, compression=None) as writer:
                    while chunk := reader.read(CHUNK_BYTES):
                        writer.write(chunk)
                        size += len(chunk)
                copied.append(size)
            yield batch.assign(copied_bytes=copied)
    return copy


def glob_regex(glob: str) -> str:
    """Java regular expression for a file-name glob (``*`` and ``?``)."""
    import re
    parts = {"*": "[^/]*", "?": "[^/]"}
    return "^" + "".join(parts.get(ch, re.escape(ch)) for ch in glob) + "$"


def copy_files(spark: SparkSession, source: str, target: str, *,
               glob: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """Copy every file below ``source`` (optionally matching ``glob`` by name, or listed in ``only`` by ``rel_path``) to
    the same relative path below ``target``, byte for byte, on executors.

    Returns one row per copied file: ``path`` (source), ``size_bytes``,
    ``copied_bytes``. Files are spread over tasks by a hash of their path and
    streamed in chunks.
    """
    _, base = _filesystem(source)
    _, target_base = _filesystem(target)
    if only is None:
        listed = list_files(spark, source)
    else:
        listed = only.select(F.concat(F.lit(f"{base}/"), "rel_path").alias("path"), "size_bytes", "modified_at")
    if glob:
        name = F.element_at(F.split("path", "/"), -1)
        listed = listed.where(name.rlike(glob_regex(glob)))
    return (listed.repartition(spark.sparkContext.defaultParallelism, "path")
            .mapInPandas(_copier(source, target, base, target_base),
                         LISTING_SCHEMA + ", copied_bytes long")
            .select("path", "size_bytes", "copied_bytes"))
