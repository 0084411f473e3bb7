"""Removal of long passages that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Sorting the suffix at every byte would take many
times the corpus on disk, so the sort is induced from a sample of positions:

1. *Sample.* Of each window of ``length`` bytes, the position whose next
   ``SEED`` bytes have the smallest hash leads the window. Equal windows have equal
   leaders at equal places, and neighbouring windows mostly share a leader, so
   about one position in twenty is kept. A leader's tuple holds the name of its
   seed and the name of the whole stretch of the windows that it leads.
2. *Sort.* Spark deals the tuples out by seed and each part is sorted. Equal
   stretches settle all windows of the later documents at once. Tuples that
   share the seed only have a common prefix of unknown length and stay open.
3. *Induce.* The windows of the open leaders are named one by one, and the same
   sort settles them. Within a part, only the first document of a window
   goes on, so a passage in a third of all documents burdens no single task.

Names are 48-bit hashes inside a part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType

from lakeforge.llm.text_batches import mix, running_hash, slices, span_hash, take_runs, tidy
from lakeforge.llm.work_tables import partitions, write_table

SEED = 20
COVERED, OPEN = 1, 2
# A row carries many positions of many documents: per document its key, id, home part and number of positions.
FIELDS = {"keys": np.uint64, "ids": np.int64, "homes": np.int32, "counts": np.int32}
VALUES = {"first": np.uint8, "second": np.uint8, "low": np.uint16, "high": np.uint16, "size": np.uint8, "lead": np.uint8}
PACKED = "part int, kind int, " + ", ".join(f"{name} binary" for name in [*FIELDS, *VALUES])
PACKED_ARROW = pa.schema([("part", pa.int32()), ("kind", pa.int32()), *((name, pa.binary()) for name in [*FIELDS, *VALUES])])


def _short(names: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each name, as six bytes."""
    return np.ascontiguousarray(names).view(np.uint8).reshape(-1, 8)[:, 2:].reshape(-1)


def _long(names: np.ndarray) -> np.ndarray:
    out = np.zeros((len(names) // 6, 8), np.uint8)
    out[:, 2:] = names.reshape(-1, 6)
    return out.view(np.uint64).reshape(-1)


def _pack(kind: int, parts: np.ndarray, n: int, doc: np.ndarray, keys, ids, homes, first, second, start, size, lead) -> pa.RecordBatch:
    """One row per part for positions ``start`` of the documents ``doc``."""
    order = np.lexsort((doc, parts))
    bounds = np.searchsorted(parts[order], np.arange(n + 1))
    rows = []
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        at = order[bounds[part]:bounds[part + 1]]
        held, counts = np.unique(doc[at], return_counts=True)
        values = [x[at] if x is not None else None for x in (first, second, start, size, lead)]
        rows.append((part, kind, keys[held], ids[held], homes[held], counts.astype(np.int32),
                     *(_short(x) if x is not None else None for x in values[:2]),
                     (values[2] & 0xFFFF).astype(np.uint16), (values[2] >> 16).astype(np.uint16),
                     *(x.astype(np.uint8) if x is not None else None for x in values[3:])))
    columns = list(zip(*rows)) or [[]] * len(PACKED_ARROW)
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in column], field.type)
                                       for column, field in zip(columns, PACKED_ARROW)], schema=PACKED_ARROW)


class _Positions:
    """The packed rows of a part, as flat arrays with one entry per position, in the order of the documents' keys."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches, PACKED_ARROW) if batches else PACKED_ARROW.empty_table()
        read = lambda name, kind: np.frombuffer(b"".join(x or b"" for x in table.column(name).to_pylist()), kind)
        self.keys, self.ids, self.homes, counts = (read(name, kind) for name, kind in FIELDS.items())
        self.doc = np.repeat(np.arange(len(counts)), counts)
        values = {name: read(name, kind) for name, kind in VALUES.items()}
        self.first, self.second = _long(values["first"]), _long(values["second"])
        self.start = values["low"].astype(np.int64) | values["high"].astype(np.int64) << 16
        self.size, self.lead = values["size"], values["lead"]


def _row_keys(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Name of each document by id and text, so that rows with one id and different texts stay apart."""
    return mix(span_hash(sums, offsets[:-1], offsets[1:]) + mix(ids.view(np.uint64)))


def leaders(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, leader, first window, number of windows) for the windows of ``length`` bytes inside each row."""
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - SEED + 1)
    bits = np.uint64(int(len(data)).bit_length())
    least = (span_hash(sums, at, at + SEED) >> bits << bits) | at.astype(np.uint64)
    reach, span = 1, length - SEED + 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    leader = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    window = take_runs(np.arange(len(data)), offsets[:-1], sizes)
    row, leader = np.repeat(np.arange(len(sizes)), sizes), leader[window]
    if not len(window):
        return (np.zeros(0, np.int64),) * 4
    new = np.flatnonzero(np.concatenate([[True], (leader[1:] != leader[:-1]) | (row[1:] != row[:-1])]))
    return row[new], leader[new], window[new], np.diff(np.append(new, len(window)))


def _sample(length: int, parts: int):
    def run(batches):
        for batch in batches:
            all_ids, all_homes = batch.column("id").to_numpy(), batch.column("part").to_numpy()
            for begin, end, data, offsets in slices(batch.column("text")):
                ids, homes, sums = all_ids[begin:end], all_homes[begin:end], running_hash(data)
                row, leader, window, size = leaders(data, offsets, sums, length)
                seed = span_hash(sums, leader, leader + SEED)
                stretch = span_hash(sums, window, window + size + length - 1)
                keys, start = _row_keys(ids, data, offsets, sums), window - offsets[row]
                # The slice settles what it can: a stretch goes on for its first document only.
                _, which = np.unique(stretch, return_inverse=True)
                least = np.full(len(which) + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, which, ids[row])
                settled = ids[row] > least[which]
                yield _pack(COVERED, homes[row[settled]], parts, row[settled], keys, ids, homes, None, None,
                            start[settled], size[settled], None)
                go = ~settled
                yield _pack(OPEN, (seed[go] % np.uint64(parts)).astype(np.int64), parts, row[go], keys, ids, homes,
                            seed[go], stretch[go], start[go], size[go], (leader - window)[go])

    return run


def _split(batch: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    return batch.filter(pc.equal(batch.column("kind"), kind))


def _settle(parts: int):
    """Sort the tuples of a part: covered windows go home, and so do leaders that share only their seed."""

    def run(batches):
        own = []
        for batch in batches:
            yield _split(batch, COVERED)
            own.append(_split(batch, OPEN))
        x = _Positions(own)
        del own
        ids = x.ids[x.doc]
        order = np.lexsort((ids, x.second, x.first))
        first, second, sorted_ids = x.first[order], x.second[order], ids[order]
        x.first = x.second = ids = None  # a part's names take most of the task's memory
        if not len(order):
            return
        new_seed = np.concatenate([[True], first[1:] != first[:-1]])
        new_stretch = new_seed | np.concatenate([[True], second[1:] != second[:-1]])
        del first, second
        run_of = np.cumsum(new_stretch) - 1
        settled = sorted_ids > sorted_ids[new_stretch][run_of]
        seeds = np.flatnonzero(new_seed)
        sizes = np.diff(np.append(seeds, len(order)))
        several = np.repeat((np.add.reduceat(new_stretch.astype(np.int64), seeds) > 1)
                            & (np.minimum.reduceat(sorted_ids, seeds) != np.maximum.reduceat(sorted_ids, seeds)), sizes)
        for kind, chosen in ((COVERED, settled), (OPEN, several & ~settled)):
            at = np.sort(order[chosen])
            yield _pack(kind, x.homes[x.doc[at]], parts, x.doc[at], x.keys, x.ids, x.homes,
                        None, None, x.start[at], x.size[at], None)

    return run


def _texts_and_positions(batches) -> tuple[list[pa.RecordBatch], _Positions]:
    texts, positions = [], []
    for batch in batches:
        is_text = pc.is_null(batch.column("kind"))
        texts.append(batch.filter(is_text))
        positions.append(batch.filter(pc.invert(is_text)).select(PACKED_ARROW.names))
    return [b for b in texts if b.num_rows], _Positions(positions)


class _ByKey:
    """Positions of a part, found by the key of their document."""

    def __init__(self, x: _Positions):
        keys = x.keys[x.doc]
        order = np.argsort(keys, kind="stable")
        self.start, self.size = x.start[order], x.size[order].astype(np.int64)
        self.keys, self.first, self.counts = np.unique(keys[order], return_index=True, return_counts=True)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index in ``keys``, start, size) of every position of these documents."""
        if not len(self.keys):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        counts = np.where(self.keys[at] == keys, self.counts[at], 0)
        return (np.repeat(np.arange(len(keys)), counts), take_runs(self.start, self.first[at], counts),
                take_runs(self.size, self.first[at], counts))


def _induce(length: int, parts: int):
    """Name every window of the open leaders; the first document of each window in this part goes on."""

    def run(batches):
        texts, positions = _texts_and_positions(batches)
        wanted = _ByKey(positions)
        del positions
        found = []
        for batch in texts:
            row = batch.column("row")
            all_ids, all_homes = row.field("id").to_numpy(), batch.column("part").to_numpy()
            for begin, end, data, offsets in slices(row.field("text")):
                ids, sums = all_ids[begin:end], running_hash(data)
                keys = _row_keys(ids, data, offsets, sums)
                _, once = np.unique(keys, return_index=True)
                doc, start, size = wanted.of(keys[once])
                doc, start = np.repeat(once[doc], size), take_runs(np.arange(1 << 16), np.zeros(len(size), np.int64), size) + np.repeat(start, size)
                window = offsets[doc] + start
                found.append((keys[doc], ids[doc], all_homes[begin:end][doc], start.astype(np.int32), span_hash(sums, window, window + length)))
        if not found:
            return
        keys, ids, homes, start, names = (np.concatenate(x) for x in zip(*found))
        del found
        order = np.lexsort((ids, names))
        new = np.concatenate([[True], names[order][1:] != names[order][:-1]])[:len(order)]
        settled = np.zeros(len(order), bool)
        settled[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
        one = np.ones(len(order), np.uint8)
        for kind, chosen in ((COVERED, settled), (OPEN, ~settled)):
            at = np.flatnonzero(chosen)
            _, first, doc = np.unique(keys[at], return_index=True, return_inverse=True)
            to = homes[at] if kind == COVERED else (names[at] % np.uint64(parts)).astype(np.int64)
            yield _pack(kind, to, parts, doc, keys[at][first], ids[at][first], homes[at][first],
                        None if kind == COVERED else names[at], None, start[at].astype(np.int64), one[at], None)

    return run


def _settle_windows(parts: int):
    def run(batches):
        own = []
        for batch in batches:
            yield _split(batch, COVERED)
            own.append(_split(batch, OPEN))
        x = _Positions(own)
        del own
        ids = x.ids[x.doc]
        order = np.lexsort((ids, x.first))
        new = np.concatenate([[True], x.first[order][1:] != x.first[order][:-1]])[:len(order)]
        at = np.sort(order[ids[order] > ids[order][new][np.cumsum(new) - 1]])
        yield _pack(COVERED, x.homes[x.doc[at]], parts, x.doc[at], x.keys, x.ids, x.homes, None, None, x.start[at], x.size[at], None)

    return run


def _cut(length: int, schema: pa.Schema):
    """Take the covered bytes out of each text."""

    def run(batches):
        texts, positions = _texts_and_positions(batches)
        covered = _ByKey(positions)
        del positions
        for batch in texts:
            row = batch.column("row")
            all_ids = row.field("id").to_numpy()
            for begin, end, data, offsets in slices(row.field("text")):
                doc, start, size = covered.of(_row_keys(all_ids[begin:end], data, offsets, running_hash(data)))
                start = offsets[doc] + start
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size + length - 1, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:len(data)] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                begins[inner] = gone[inner]
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                removed, kept = total(gone), data[~gone]
                ends = np.cumsum(np.diff(offsets) - removed)
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - begin,
                                                        [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(kept)])
                yield pa.RecordBatch.from_arrays([row.slice(begin, end - begin).field("source"), np.diff(offsets), removed, total(begins),
                                                  kept.cast(pa.binary())], schema=schema)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 50) -> DataFrame:
    """Each row of ``docs`` in ``source``, with its text less the passages that documents with smaller ids hold.

    Columns: ``source`` (the whole row), ``n_bytes``, ``n_removed``, ``n_spans``
    (separate stretches taken out) and ``kept`` (the remaining UTF-8 bytes, joined; a cut
    may fall inside a character).

    Passages are judged on the given texts, not on what is left of them, and never
    run across documents. Repeats inside one document, and between rows with the same id, stay.
    Null and empty texts have no bytes. Rows without an id count as the last
    ones: they lose passages but take none from others.
    """
    spark = docs.sparkSession
    parts = partitions(spark)
    last = F.lit(2**63 - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("source"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    def dealt(columns: list[str], positions: DataFrame) -> DataFrame:
        texts = rows.select("part", F.struct(*columns).alias("row"))
        return texts.unionByName(positions, allowMissingColumns=True).repartitionById(parts, "part")

    sampled = rows.select("id", "part", "text").mapInArrow(tidy(_sample(length, parts)), PACKED).repartitionById(parts, "part")
    settled = write_table(sampled.mapInArrow(tidy(_settle(parts)), PACKED), "passages")
    windows = dealt(["id", "text"], settled.where(F.col("kind") == OPEN)).mapInArrow(tidy(_induce(length, parts)), PACKED)
    induced = write_table(windows.repartitionById(parts, "part").mapInArrow(tidy(_settle_windows(parts)), PACKED), "passages")

    covered = settled.where(F.col("kind") == COVERED).union(induced)
    schema = rows.select("source").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    schema = schema.add("kept", BinaryType())
    return dealt(["id", "text", "source"], covered).mapInArrow(tidy(_cut(length, to_arrow_schema(schema))), schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are gone: sizes and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("source.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``; characters that a cut splits go as well.

    Documents of which nothing is left go, unless they were empty before.
    """
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") == 0, F.col("source.text")).otherwise(_characters("kept"))
    return (cut.where("n_removed < n_bytes or n_bytes = 0").withColumn("text_left", text)
            .select(*[F.col("text_left").alias(c) if c == "text" else F.col("source")[c].alias(c) for c in docs.columns]))


@F.pandas_udf(StringType())
def _characters(kept: pd.Series) -> pd.Series:
    return kept.map(lambda x: x.decode("utf-8", "ignore"))
