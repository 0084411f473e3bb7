"""File inventories, manifest comparison, publication summary and dataset publication."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from pathlib import Path

import pytest

from lakeforge.operators import manifests as M
from lakeforge.plans import publication
from lakeforge.sources.files import file_manifest
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

INV = "rel_path string, file_name string, extension string, size_bytes bigint, modified_at timestamp_ntz, sha256 string"
PUB = "object_key string, size_bytes bigint, sha256 string, published_at timestamp_ntz"
T = dt.datetime(2026, 7, 1)


def test_compare_and_summarise(spark):
    inv = spark.createDataFrame([("a\\x.txt", "x.txt", "txt", 3, T, "AB"),
                                 ("a\\y.txt", "y.txt", "txt", 5, T, "CD"),
                                 ("b\\z", "z", "", 7, T, "EF")], INV)
    pub = spark.createDataFrame([("lake/evidencias/a/x.txt", 3, "ab", T),
                                 ("lake/evidencias/a/y.txt", 5, "00", T),
                                 ("lake/evidencias/c/new.bin", 11, "ff", T)], PUB)
    got = {r.path: (r.status, r.source_sha256, r.published_sha256)
           for r in M.compare_manifests(inv, pub).collect()}
    assert got == {"a/x.txt": ("match", "ab", "ab"), "a/y.txt": ("hash_mismatch", "cd", "00"),
                   "b/z": ("missing", "ef", None), "c/new.bin": ("extra", None, "ff")}
    summary = {r.status: (r.files, r.total_bytes, r.verdict)
               for r in M.publication_summary(M.compare_manifests(inv, pub)).collect()}
    assert summary == {"match": (1, 3, "fail"), "hash_mismatch": (1, 5, "fail"),
                       "missing": (1, 7, "fail"), "extra": (1, 11, "fail")}
    clean = {r.status: (r.files, r.verdict) for r in
             M.publication_summary(M.compare_manifests(inv.limit(1), pub.limit(1))).collect()}
    assert clean == {"match": (1, "pass"), "hash_mismatch": (0, "pass"),
                     "missing": (0, "pass"), "extra": (0, "pass")}


def test_manifest_lists_every_file(spark, scratch_dir):
    files = {"a/b/data.csv": b"x,y\n1,2\n", "a/_hidden_marker": b"", ".dotfile": b"z",
             "top.tar.gz": b"\x00\x01" * 3000, "noext": b"plain", "a/c/empty.txt": b""}
    stamp = dt.datetime(2026, 7, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    for rel, content in files.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)
        ns = int(stamp.timestamp()) * 10**9 + stamp.microsecond * 1000
        os.utime(path, ns=(ns, ns))
    got = {r.rel_path: r for r in file_manifest(spark, scratch_dir).collect()}
    assert set(got) == set(files)
    for rel, content in files.items():
        row = got[rel]
        assert row.size_bytes == len(content)
        assert row.sha256 == hashlib.sha256(content).hexdigest()
        assert row.file_name == rel.split("/")[-1]
        assert row.modified_at == stamp.replace(tzinfo=None)
    assert got["top.tar.gz"].extension == "gz" and got["noext"].extension == ""
    assert got[".dotfile"].extension == "dotfile"


def test_publish_copies_only_data_files(spark, sf001, scratch_dir):
    src, dst = f"{scratch_dir}/landing", f"{scratch_dir}/serving"
    sales = spark.read.parquet(f"{sf001}/purchases.parquet")
    sales.write.parquet(src)
    with open(f"{src}/notes.txt", "w") as handle:
        handle.write("not data")
    copy = publication.publish_dataset(spark, src, dst)
    assert not os.path.exists(f"{dst}/notes.txt")
    assert publication.verify_copy(sales, copy, "venda_id")["ok"]
    again = publication.publish_dataset(spark, src, dst)
    assert again.count() == sales.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (publication.manifest_comparison, publication.MANIFEST_COMPARISON_SQL),
    (publication.evidence_publication_check, publication.EVIDENCE_PUBLICATION_CHECK_SQL),
    (publication.publish_dataset_copy, publication.PUBLISH_DATASET_COPY_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_publish_evidence_detects_damage(spark, scratch_dir):
    src, dst = f"{scratch_dir}/src", f"{scratch_dir}/dst"
    for rel, content in {"a/x.log": b"one", "a/b/y.json": b"{}", "z.txt": b""}.items():
        os.makedirs(os.path.dirname(f"{src}/{rel}"), exist_ok=True)
        with open(f"{src}/{rel}", "wb") as handle:
            handle.write(content)
    ok = {r.status: r.files for r in publication.publish_evidence_job(spark, src, dst).collect()}
    assert ok == {"match": 3, "hash_mismatch": 0, "missing": 0, "extra": 0}
    with open(f"{dst}/a/x.log", "wb") as handle:
        handle.write(b"two")
    src_manifest = publication.file_manifest(spark, src)
    dst_manifest = publication.file_manifest(spark, dst).select(
        "rel_path", "size_bytes", "sha256").withColumnRenamed("rel_path", "object_key")
    got = {r.path: r.status for r in M.compare_manifests(src_manifest, dst_manifest, "").collect()}
    assert got["a/x.log"] == "hash_mismatch" and got["z.txt"] == "match"


def test_copy_files_glob(spark, scratch_dir):
    from lakeforge.sources.files import copy_files
    os.makedirs(f"{scratch_dir}/s/d", exist_ok=True)
    for name in ("part-0.parquet", "_SUCCESS", "d/part-1.parquet", "notes.txt"):
        with open(f"{scratch_dir}/s/{name}", "wb") as handle:
            handle.write(name.encode())
    copied = sorted(r.path.rsplit("/", 1)[-1] for r in
                    copy_files(spark, f"{scratch_dir}/s", f"{scratch_dir}/t", glob="*.parquet").collect())
    assert copied == ["part-0.parquet", "part-1.parquet"]
    assert os.path.exists(f"{scratch_dir}/t/d/part-1.parquet") and not os.path.exists(f"{scratch_dir}/t/_SUCCESS")


def test_sync_copies_only_what_differs(spark, scratch_dir):
    run, lake = Path(scratch_dir, "run"), Path(scratch_dir, "lake")
    for root, files in ((run, {"a.txt": "one", "sub/b c.txt": "two", "sub/é.bin": ""}), (lake, {"a.txt": "one", "sub/b c.txt": "old", "left.txt": "x"})):
        for name, text in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_text(text)
    before = (lake / "a.txt").stat().st_mtime_ns
    sync = lambda: {r.path: (r.action, r.sha256) for r in publication.sync_evidence_job(spark, str(run), str(lake)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sync() == {"a.txt": ("kept", digest("one")), "sub/b c.txt": ("replaced", digest("two")), "sub/é.bin": ("copied", digest("")),
                      "left.txt": ("extra", digest("x"))}
    assert (lake / "a.txt").stat().st_mtime_ns == before and (lake / "sub/b c.txt").read_text() == "two"
    assert {a for a, _ in sync().values()} == {"kept", "extra"}
    assert {a for a, _ in {r.path: (r.action, 0) for r in publication.sync_evidence_job(spark, str(run), f"{scratch_dir}/new").collect()}.values()} == {"copied"}
