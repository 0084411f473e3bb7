"""Exact Jaccard join of documents on word shingles, through a token-group matrix.

Documents link when their shingle sets overlap by at least ``percent`` of their
union. Every link is found, without comparing all pairs:

1. Each distinct shingle set becomes one *class*, whatever number of documents
   share it. The shingles are dealt out by hash and counted; one that stands in
   a single class can't be in an overlap, so only its number is kept. A class
   with too few shared shingles links with nothing and leaves.
2. With rare shingles first, two sets that link share one of their first
   ``n - ceil(percent * n) + 1`` shingles (their *signature*).
3. Similar classes are put into groups: those whose signatures name the same
   leader. Leaders are the classes whose shingles are the most widespread: in a group of
   edited copies, the one closest to the original, with which most others link. Links with a
   few leaders each give first components, which join most copies.
4. The token-group matrix holds, per signature shingle, the groups that contain it,
   for shingles that stand in several components. The overlap of a class with the union of
   a group's shingles bounds its overlap with each member, so only the groups
   that reach the overlap needed for their smallest member are opened, and only the members
   whose own size still allows a link are compared.

Links inside one component are not listed, as they can't change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.text_batches import BASE, LOWER, mix, running_hash, slices, span_hash, take_runs, tidy, word_spans
from lakeforge.llm.work_tables import partitions, write_table

GROUP_MEMBERS = 64
LEADERS = 4
# One row carries the shingles of many documents: ids, numbers per id, and the values of all ids in turn.
PACKED = "part int, kind int, ids binary, counts binary, tokens binary, extra binary"
MEMBERS, SHINGLES = 0, 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingles per row, their hashes in ascending order within each row).

    A row with fewer than ``width`` words has one shingle, all its words; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets)
    hashes = span_hash(running_hash(data), starts, ends)
    joined = np.zeros(len(hashes), np.uint64)
    row_end = np.repeat(np.cumsum(words), words)
    factor = 1
    for k in range(width):
        inside = np.arange(k, len(hashes) + k) < row_end
        joined[inside] += hashes[k:][inside[:len(hashes) - k]] * np.uint64(factor)
        factor = factor * BASE % 2**64
    joined = mix(joined)
    first = np.cumsum(words) - words
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    values = take_runs(joined, first, counts)
    ends_of_rows = np.cumsum(counts)
    keep = np.ones(len(values), bool)
    for end, count in zip(ends_of_rows[counts > 1].tolist(), counts[counts > 1].tolist()):
        values[end - count:end].sort()
    keep[1:] = values[1:] != values[:-1]
    keep[(ends_of_rows - counts)[counts > 0]] = True
    totals = np.concatenate([[0], np.cumsum(keep)])
    return totals[ends_of_rows] - totals[ends_of_rows - counts], values[keep]


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    names = ["part", "kind", "ids", "counts", "tokens", "extra"]
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in column], kind)
                                       for column, kind in zip(columns, kinds)], names)


def _deal(parts: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, positions) for each part that occurs; positions keep their order."""
    order = np.argsort(parts, kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(n + 1))
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        yield part, order[bounds[part]:bounds[part + 1]]


def _scan(width: int, parts: int):
    """Documents to packed shingles by hash, and packed (row id, class, number of shingles) by class."""
    n = np.uint64(parts)

    def run(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, end, data, offsets in slices(batch.column("text")):
                counts, tokens = shingle_sets(data, offsets, width)
                ends = np.cumsum(counts)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(BASE)), dtype=np.uint64)])
                classes = mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
                classes[counts == 0] = 0
                out = [(part, MEMBERS, ids[first:end][at], counts[at].astype(np.int32), classes[at], None)
                       for part, at in _deal((classes % n).astype(np.int64), parts)]
                # Copies within the slice send their shingles once.
                _, once = np.unique(classes, return_index=True)
                once = once[counts[once] > 0]
                tokens = take_runs(tokens, (ends - counts)[once], counts[once])
                owner = np.repeat(np.arange(len(once)), counts[once])
                for part, at in _deal((tokens % n).astype(np.int64), parts):
                    held, number = np.unique(owner[at], return_counts=True)
                    out.append((part, SHINGLES, classes[once][held], number.astype(np.int32), tokens[at], None))
                yield _packed(out)

    return run


def _unpack(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    read = lambda k, kind: np.concatenate([np.frombuffer(r[k], kind) for r in rows] or [np.zeros(0, kind)])
    return read(0, np.uint64), read(1, np.int32).astype(np.int64), read(2, np.uint64), read(3, np.int32)


def _rows(batch: pa.RecordBatch, kind: int) -> list[tuple]:
    columns = [batch.column(k).to_pylist() for k in ("ids", "counts", "tokens", "extra")]
    return [(i, c, t, x or b"") for i, c, t, x, is_kind in zip(*columns, batch.column("kind").to_pylist()) if is_kind == kind]


def _count(parts: int):
    """Per part of the shingles: keep those of several classes, with the number of classes, dealt out by class."""
    n = np.uint64(parts)

    def run(batches):
        rows = []
        for batch in batches:
            rows += _rows(batch, SHINGLES)
            yield batch.filter(pa.compute.equal(batch.column("kind"), MEMBERS))
        classes, counts, tokens, _ = _unpack(rows)
        del rows
        # A class that came from several slices counts once.
        classes, once, which = np.unique(classes, return_index=True, return_inverse=True)
        starts = np.cumsum(counts) - counts
        del which
        tokens = take_runs(tokens, starts[once], counts[once])
        owner = np.repeat(np.arange(len(once), dtype=np.int32), counts[once])
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        new = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
        spread = np.diff(np.append(new, len(tokens)))
        spread = np.repeat(spread, spread)
        shared = spread > 1
        tokens, owner, spread = tokens[shared], owner[shared], spread[shared].astype(np.int32)
        order = np.argsort(owner, kind="stable")
        tokens, owner, spread = tokens[order], owner[order], spread[order]
        out = []
        for part, at in _deal((classes[owner] % n).astype(np.int64), parts):
            held, number = np.unique(owner[at], return_counts=True)
            out.append((part, SHINGLES, classes[held], number.astype(np.int32), tokens[at], spread[at]))
        yield _packed(out)

    return run


def _gather(percent: int):
    """Per part of the classes: the documents of each class, and the classes with enough shared shingles."""
    schema = pa.schema([("id", pa.int64()), ("class", pa.int64()), ("n", pa.int64()), ("need", pa.int64()),
                        ("typical", pa.float64()), ("tokens", pa.list_(pa.int64()))])

    def run(batches):
        members, shingles = [], []
        for batch in batches:
            members += _rows(batch, MEMBERS)
            shingles += _rows(batch, SHINGLES)
        ids, sizes, classes, _ = _unpack(members)
        none = pa.nulls(len(ids), pa.int64())
        yield pa.RecordBatch.from_arrays([ids.view(np.int64), classes.view(np.int64), sizes, none,
                                          *[pa.nulls(len(ids), schema.field(name).type) for name in ("typical", "tokens")]], schema=schema)
        size_of = dict(zip(classes.tolist(), sizes.tolist()))
        owners, counts, tokens, spread = _unpack(shingles)
        owner = np.repeat(owners, counts)
        order = np.lexsort((tokens, spread, owner))
        tokens, spread, owner = tokens[order], spread[order], owner[order]
        owners, starts, held = np.unique(owner, return_index=True, return_counts=True)
        sizes = np.array([size_of[c] for c in owners.tolist()], np.int64)
        # The mean logarithm of how many classes have a shingle.
        typical = np.bincount(np.repeat(np.arange(len(owners)), held), np.log(spread), len(owners)) / sizes
        need = -(-percent * sizes // 100)
        for at in np.array_split(np.flatnonzero(held >= need), 1 + len(owners) // 2000):
            bounds = np.concatenate([[0], np.cumsum(held[at])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, take_runs(tokens, starts[at], held[at]).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), owners[at].view(np.int64), sizes[at], need[at],
                                              typical[at], lists], schema=schema)

    return run


def _linked(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole shingle sets overlap enough."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.where("a != b").join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _links(classes: DataFrame, percent: int) -> DataFrame:
    """Links that connect every pair of linked classes, directly or through others."""
    # The overlap that two sets need grows with both sizes, and can't exceed the shared shingles of either.
    enough = lambda overlap, size_a, size_b: (100 + percent) * overlap >= percent * (F.col(size_a) + F.col(size_b))
    signature = classes.select("class", "typical", "n", F.size("tokens").alias("shared"), F.explode(F.slice("tokens", 1, F.size("tokens") - F.col("need") + 1)).alias("token"))
    # Classes are dealt into a few lots. A shingle names the most typical of its classes in each lot, and a class takes the most named of each.
    lot = F.pmod(F.xxhash64("class"), F.lit(LEADERS))
    first = [F.max_by("class", F.when(lot == k, F.struct("typical", "class"))) for k in range(LEADERS)]
    leaders = (signature.groupBy("token").agg(F.array(*first).alias("leaders"), F.count("*").alias("held")).where("held > 1")
               .select("token", F.posexplode("leaders").alias("lot", "leader")).where("leader is not null"))
    named = (signature.join(leaders, "token").groupBy("class", "lot", "leader").count()
             .groupBy("class", "lot").agg(F.max(F.struct("count", "leader")).alias("most")))
    named = write_table(named.select("class", "most.*"), "groups")
    grouped = named.groupBy("class").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    pairs = named.select(F.greatest("class", "leader").alias("a"), F.least("class", "leader").alias("b")).distinct()
    near = write_table(_linked(pairs, classes, percent), "links")

    component = connected_components(near).select(F.col("node").alias("class"), "component")
    chunks = F.ceil(F.col("members") / GROUP_MEMBERS)
    placed = (grouped.join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
              .join(grouped.groupBy("leader").agg(F.count("*").alias("members")), "leader")
              .withColumn("group", F.xxhash64("leader", F.pmod(F.xxhash64("class"), chunks)))
              .select("class", "component", "group"))
    placed = write_table(placed, "groups")

    # Only a shingle of several components can show a link that is still missing.
    matrix = signature.drop("typical").join(placed, "class")
    bridges = (matrix.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low != high").select("token"))
    matrix = write_table(matrix.join(bridges, "token"), "matrix")
    cells = matrix.groupBy("token", "group").agg(F.min("component").alias("low"), F.min("n").alias("least"), F.max("shared").alias("most"))
    asked = (matrix.drop("group").join(cells, "token").where("component > low").where(enough(F.least("shared", "most"), "n", "least"))
             .select("class", "component", "group").distinct())
    asked = write_table(asked, "asked")

    unions = (placed.join(asked.select("group").distinct(), "group", "left_semi").join(classes, "class")
              .select("group", F.explode("tokens").alias("token")).distinct()
              .groupBy("group").agg(F.collect_list("token").alias("union")))
    members = placed.join(classes, "class").select("group", F.col("component").alias("other"), F.col("class").alias("b"), F.col("n").alias("n_b"), F.size("tokens").alias("shared_b"))
    unions = unions.join(members.groupBy("group").agg(F.min("n_b").alias("least")), "group")
    opened = (asked.join(classes, "class").join(unions, "group")
              .select(F.col("class").alias("a"), "component", F.col("n").alias("n_a"), "need", "group", "least",
                      F.size(F.array_intersect("tokens", "union")).alias("bound"))
              .where((F.col("bound") >= F.col("need")) & enough(F.col("bound"), "n_a", "least")))
    pairs = opened.join(members, "group").where("component > other").where(enough(F.least("bound", "shared_b"), "n_a", "n_b")).select("a", "b")
    return near.union(_linked(pairs, classes, percent))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       width: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. ``n_shingles`` is the number of distinct runs of ``width``
    words; a shorter text has one shingle, all its words. ``component_id`` is the
    smallest id that links lead to, the row's own included.

    Null, empty and blank texts have no shingles and keep their own id. Repeated
    rows are linked copies. Rows without an id stay in the result with a null
    component and link with nothing. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    parts = partitions(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = rows.where("id is not null")
    scanned = known.mapInArrow(tidy(_scan(width, parts)), PACKED).repartitionById(parts, "part")
    counted = scanned.mapInArrow(tidy(_count(parts)), PACKED).repartitionById(parts, "part")
    sets = write_table(counted.mapInArrow(tidy(_gather(percent)), "id long, class long, n long, need long, typical double, tokens array<long>"), "shingles")
    members = sets.where("id is not null").select("id", "class", "n")
    classes = sets.where("id is null").select("class", "n", "need", "typical", "tokens")
    component = connected_components(_links(classes, percent)).select(F.col("node").alias("class"), "component")

    lone = members.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    placed = members.where("n > 0").join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    without_id = rows.where("id is null").mapInArrow(tidy(_sizes(width)), "id long, n long, component_id long")
    return (placed.join(least, "component").select("id", "n", "component_id").union(lone).union(without_id)
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"))


def _sizes(width: int):
    def run(batches):
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                none = pa.nulls(end - first, pa.int64())
                counts = shingle_sets(data, offsets, width)[0].astype(np.int64)
                yield pa.RecordBatch.from_arrays([none, pa.array(counts), none], ["id", "n", "component_id"])

    return run


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document with the smallest id of its group."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and every row without an id."""
    groups = jaccard_components(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
