"""Token ids of a corpus in compact files: word-aligned packing after Simple-8b.

Each 64-bit word holds a 4-bit selector and as many ids as fit the selector's
width. Ids are packed in blocks of ``BLOCK``; the word at which each block
starts is stored, so readers decode blocks independently and all words of one selector at
once. An id too wide for a word's 60 bits is an *escape*: the word points into a list of full values.

The files are Parquet, with one record per run of documents, in ascending order of id.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.text_batches import slices, take_runs, word_types
from lakeforge.llm.work_tables import partitions, write_table

BLOCK = 256
SLICE = 4 << 20  # the larger, the more words are looked up only once
# (ids per word, bits per id) of selectors 1 to 14; selector 0 marks an escape.
SELECTORS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped values) for unsigned 64-bit ids."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    # Bits that each id needs, and ids left in its block; small numbers, as they are read once per selector.
    needed = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    room = np.tile(np.arange(BLOCK, 0, -1, dtype=np.uint16), -(-n // BLOCK))[:n]
    choice, fitting = np.zeros(n, np.int8), np.zeros(n + 1, np.int32)
    for selector in range(len(SELECTORS), 0, -1):
        count, bits = SELECTORS[selector - 1]
        if count <= n:
            np.cumsum(needed <= bits, out=fitting[1:])
            most = n + 1 - count
            choice[:most][(fitting[count:] - fitting[:most] == count) & (room[:most] >= count)] = selector
    step = np.array([1] + [count for count, _ in SELECTORS])[choice]
    ends = np.minimum(n, np.arange(BLOCK, n + BLOCK, BLOCK))
    place, heads = np.arange(0, n, BLOCK), np.zeros(n, bool)
    while len(place):  # one word of every block at a time
        heads[place] = True
        place = place + step[place]
        inside = place < ends
        place, ends = place[inside], ends[inside]
    heads = np.flatnonzero(heads)
    chosen = choice[heads]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(SELECTORS, 1):
        mine = np.flatnonzero(chosen == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= ids[heads[mine] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(heads, np.arange(0, n, BLOCK)).astype(np.uint32), ids[heads[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of ``words``, which may start and end at any block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([1] + [count for count, _ in SELECTORS])[selector]
    ends = np.cumsum(counts)
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    first = ends - counts
    for k, (count, bits) in enumerate(SELECTORS, 1):
        mine = np.flatnonzero(selector == k)
        for j in range(count if len(mine) else 0):
            ids[first[mine] + j] = words[mine] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    mine = selector == 0
    ids[first[mine]] = escapes[words[mine].astype(np.int64)]
    return ids


def unpack_block(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, block: int) -> np.ndarray:
    """The ids of one block, without decoding the others."""
    end = blocks[block + 1] if block + 1 < len(blocks) else len(words)
    return unpack(words[blocks[block]:end], escapes)


class WordEncoder:
    """Byte-level BPE of whole texts that runs the tokenizer once for each distinct word.

    The tokenizer never joins bytes across a blank that a visible character
    follows, so a text's ids are those of its words in turn.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for piece, number in vocabulary.items():
            self.width[number] = len(piece)  # one character stands for one byte
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.first, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _learn(self, words: list[bytes]) -> None:
        joined = [w for w in words if w[:1] == b" "]
        alone = [w for w in words if w[:1] != b" "]
        ids, counts = [], []
        for k in range(0, len(joined), 4096):
            some = joined[k:k + 4096]
            found = self._plain([b"".join(some)])[0]
            ends = np.searchsorted(np.cumsum(self.width[found]), np.cumsum([len(w) for w in some])) + 1
            ids.append(found)
            counts.append(np.diff(ends, prepend=0))
        found = self._plain(alone)
        ids += found
        counts.append(np.array([len(x) for x in found], np.int64))
        counts = np.concatenate(counts)
        start = len(self.ids)
        self.known.update(zip(joined + alone, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, *ids])
        self.first = np.concatenate([self.first, start + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in turn, ids per row)."""
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            rows = self._plain([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
            return np.concatenate(rows), np.array([len(x) for x in rows], np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        visible = ((data > 0x20) & (data < 0x7F)) | (data == 0xC3)
        begins = np.zeros(len(data) + 1, bool)
        begins[:-2] = (data[:-1] == 0x20) & visible[1:]
        begins[offsets] = True
        begins = np.flatnonzero(begins[:-1])
        index, words = word_types(data, begins, np.append(begins[1:], len(data)))
        if len(self.known) > self.keep:
            self._forget()
        word = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(word < 0)
        if len(new):
            unseen = [words[k] for k in new.tolist()]
            self._learn(unseen)
            word[new] = np.fromiter(map(self.known.__getitem__, unseen), np.int64, len(new))
        word = word[index]
        counts = self.counts[word]
        totals = np.concatenate([[0], np.cumsum(counts)])
        return take_runs(self.ids, self.first[word], counts), np.diff(totals[np.searchsorted(begins, offsets)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


RECORD = "part int, before long, doc_ids array<long>, counts array<int>, words binary, blocks binary, escapes binary"


def _encode(path: str, end_id: int):
    def run(batches):
        encoder, part, before = word_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text"), SLICE):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                words, blocks, escapes = pack(ids)
                row = [[part], [before], [batch.column("id").slice(first, end - first)], [counts + 1],
                       [words.tobytes()], [blocks.tobytes()], [escapes.tobytes()]]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
                row[2], row[3] = [row[2][0].to_pylist()], [row[3][0].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)],
                                                 ["part", "before", "doc_ids", "counts", "words", "blocks", "escapes"])
                before += len(ids)

    return run


def encode_corpus(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                  end_id: int = 0) -> DataFrame:
    """Records of packed token ids for every row of ``docs``, in ascending order of id; write them as Parquet.

    ``end_id`` closes each document; a null or empty text has only that. Rows without an id come
    first. Rows that share an id follow each other in the order of their texts. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = partitions(docs.sparkSession)
    return rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text").mapInArrow(_encode(tokenizer_path, end_id), RECORD)


def _digest(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint64)).astype("<u4")
            counts = np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                                              pa.array(row["before"] + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                                             ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_positions(records: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files: where its ids stand and their checksum."""
    last = F.struct("before", F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("n"))
    sizes = records.groupBy("part").agg(F.max(last).alias("last")).select("part", (F.col("last.before") + F.col("last.n")).alias("n"))
    # One row per file, so a single task can add them up.
    files = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    rows = records.mapInArrow(_digest, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(files), "part").select("doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the corpus into token files, and list from them where each document's ids stand."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_positions(write_table(encode_corpus(docs, path), "tokens"))
