"""Fill-in-the-middle training texts, cut and reordered on compressed frames.

A text is stored as independent Zstandard frames of about ``FRAME_BYTES``, with the number of units and characters before each. A
unit is a run of ASCII letters or any other single character. To cut a text at a unit, only the frame that holds the place is
unpacked; all other frames go into the output as they are, in their new order. An output's frames, one after the
other, are an ordinary Zstandard stream of the whole output text.

Frames are stored once; every epoch can draw new cuts from them with another seed.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.text_batches import slices
from lakeforge.llm.work_tables import write_table

FRAME_BYTES = 1 << 16
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
# Parts in the order in which each form lists them, each behind its mark.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
STORED = "doc_id long, n long, marked boolean, frames array<binary>, units array<long>, chars array<long>"
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"

LETTER = np.zeros(256, bool)
LETTER[ord("A"):ord("Z") + 1] = LETTER[ord("a"):ord("z") + 1] = True


def unit_starts(data: np.ndarray, borders: np.ndarray | None = None) -> np.ndarray:
    """Which bytes of UTF-8 text begin a unit; a text that starts at one of ``borders`` begins anew there."""
    letter = LETTER[data]
    after_letter = np.zeros(len(data), bool)
    after_letter[1:] = letter[:-1]
    if borders is not None:
        after_letter[borders[borders < len(data)]] = False
    return np.where(letter, ~after_letter, (data & 0xC0) != 0x80)


def _store(batches):
    pack = zstandard.ZstdCompressor()
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            heads = (data & 0xC0) != 0x80
            # Long texts are cut every FRAME_BYTES, back at the last character that starts before.
            counts = -(-np.diff(offsets) // FRAME_BYTES)
            ends = np.cumsum(counts)
            begins = np.repeat(offsets[:-1], counts) + FRAME_BYTES * (np.arange(counts.sum()) - np.repeat(ends - counts, counts))
            for _ in range(3):
                begins = begins - ~heads[begins]
            stops = np.append(begins[1:], len(data))
            units, chars = (np.concatenate([[0], np.cumsum(x)]) for x in (unit_starts(data, offsets), heads))
            row = np.repeat(offsets[:-1], counts)
            raw = data.tobytes()
            frames = pa.array([pack.compress(raw[a:b]) for a, b in zip(begins.tolist(), stops.tolist())], pa.binary())
            lists = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, end - first), pa.array(np.diff(units[offsets])), batch.column("marked").slice(first, end - first),
                 *(pa.ListArray.from_arrays(lists, x) for x in (frames, pa.array(units[begins] - units[row]), pa.array(chars[begins] - chars[row])))],
                ["doc_id", "n", "marked", "frames", "units", "chars"])


def store_frames(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text of ``docs`` as compressed frames with running counts; write the result once and cut it as often as needed.

    ``marked`` tells whether the text holds one of the marks itself. Null and empty texts have no frames. Repeated rows stay, as do
    rows without an id; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    marked = F.coalesce(text.contains(MARKS["prefix"]) | text.contains(MARKS["suffix"]) | text.contains(MARKS["middle"]), F.lit(False))
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), marked.alias("marked")).mapInArrow(_store, STORED)


class StoredText:
    """One text's frames and the counts before each."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int], n: int):
        self.frames, self.units, self.chars, self.n = frames, units, chars, n
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def place(self, unit: int) -> tuple[int, int]:
        """(frame, byte in it) at which a unit starts."""
        if unit == self.n:
            return len(self.frames), 0
        k = bisect_right(self.units, unit) - 1
        if k not in self.opened:
            data = np.frombuffer(zstandard.decompress(self.frames[k]), np.uint8)
            starts = np.flatnonzero(unit_starts(data))
            held = (self.units[k + 1] if k + 1 < len(self.units) else self.n) - self.units[k]
            self.opened[k] = data, starts[len(starts) - held:]  # a run of letters may go on from the frame before
        return k, int(self.opened[k][1][unit - self.units[k]])

    def chars_before(self, place: tuple[int, int], total: int) -> int:
        frame, byte = place
        if frame == len(self.frames):
            return total
        return self.chars[frame] + (int(((self.opened[frame][0][:byte] & 0xC0) != 0x80).sum()) if byte else 0)

    def between(self, start: tuple[int, int], end: tuple[int, int], pack: zstandard.ZstdCompressor) -> list[bytes]:
        """Frames of the text between two places; only cut frames are packed anew."""
        (a, from_byte), (b, to_byte) = start, end
        if a == b:
            return [pack.compress(self.opened[a][0][from_byte:to_byte].tobytes())] if to_byte > from_byte else []
        head = [pack.compress(self.opened[a][0][from_byte:].tobytes())] if from_byte else [self.frames[a]]
        tail = [pack.compress(self.opened[b][0][:to_byte].tobytes())] if to_byte else []
        return head + self.frames[a + 1:b] + tail


def _reorder(batches):
    pack = zstandard.ZstdCompressor()
    marks = {part: pack.compress(mark.encode()) for part, mark in MARKS.items()}
    for batch in batches:
        rows, waiting = [], 0
        for row in range(batch.num_rows):
            doc_id, n, form, low, high, frames, units, chars = (column[row].as_py() for column in batch.columns)
            counts = (None, None)
            if form != "plain":
                text = StoredText(frames, units, chars, n)
                cuts = [(0, 0), text.place(low), text.place(high), (len(frames), 0)]
                total = chars[-1] + int(((np.frombuffer(zstandard.decompress(frames[-1]), np.uint8) & 0xC0) != 0x80).sum()) if high == n else 0
                before = [text.chars_before(cut, total) for cut in cuts[1:3]]
                counts = before[0], before[1] - before[0]
                parts = {part: text.between(a, b, pack) for part, a, b in zip(("prefix", "middle", "suffix"), cuts, cuts[1:])}
                frames = [frame for part in FORMS[form] for frame in (marks[part], *parts[part])]
            rows.append((doc_id, n, form, *counts, frames))
            waiting += sum(map(len, frames))
            if waiting > 4 << 20 or row == batch.num_rows - 1:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])
                rows, waiting = [], 0


def _draws(seed: int) -> list[Column]:
    """Four even 32-bit numbers, fixed by seed and document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(stored: DataFrame, *, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Cut stored texts in three at two drawn units and put the middle last, as frames of the new text.

    ``percent`` of the texts are reordered, ``suffix_first_percent`` of those in the form ``spm`` (suffix, prefix, middle), the others in
    the form ``psm``. The rest stay ``plain``, as do empty texts and texts that hold a mark. Draws depend only on seed and id, so a document is cut
    alike on every run, and rows that share an id draw the same numbers.
    """
    first, second, keep, order = _draws(seed)
    cuts = [first % (F.col("n") + 1), second % (F.col("n") + 1)]
    form = (F.when((F.col("n") == 0) | F.col("marked") | (keep % 100 >= percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    return stored.select("doc_id", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"),
                         "frames", "units", "chars").mapInArrow(_reorder, OUTPUT)


def read_range(frames: list[bytes], start: int, end: int) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end`` of the framed text, one frame at a time; frames outside stay packed."""
    before = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if before < end and before + size > start:
            yield zstandard.decompress(frame)[max(0, start - before):end - before]
        before += size


def original_text(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text before it was reordered, in pieces, rebuilt from an output and its form alone."""
    size = sum(zstandard.frame_content_size(frame) for frame in frames)
    if form == "plain":
        yield from read_range(frames, 0, size)
        return
    marks, found, tail, at = [MARKS[part].encode() for part in FORMS[form]], [], b"", 0
    for data in read_range(frames, 0, size):
        data, at = tail + data, at - len(tail)
        while len(found) < len(marks) and (place := data.find(marks[len(found)])) >= 0:
            found.append(at + place)
            data, at = data[place + 3:], at + place + 3
        tail, at = data[-2:], at + len(data)  # a mark may go on in the next frame
    ends = [*found[1:], size]
    parts = dict(zip(FORMS[form], zip(found, ends)))
    for part in ("prefix", "middle", "suffix"):
        yield from read_range(frames, parts[part][0] + 3, parts[part][1])


def _digests(batches):
    def digest(pieces: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    for batch in batches:
        frames = [[f.as_py() for f in row] for row in batch.column("frames")]
        forms = batch.column("form").to_pylist()
        output = [digest(map(zstandard.decompress, row)) for row in frames]
        restored = [digest(original_text(row, form)) for row, form in zip(frames, forms)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(output, pa.string()), pa.array(restored, pa.string())],
                                         [*batch.schema.names[:5], "output_sha256", "restored_sha256"])


def output_digests(filled: DataFrame) -> DataFrame:
    """Each output's SHA-256, and that of the text rebuilt from it, in place of its frames."""
    schema = filled.drop("frames").schema.add("output_sha256", "string").add("restored_sha256", "string")
    return filled.mapInArrow(_digests, schema)


def middle_filling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents as frames, cut them for filling in the middle, and fingerprint the outputs."""
    stored = write_table(store_frames(spark.read.parquet(f"{sf_dir}/documents.parquet")), "frames")
    return output_digests(fill_in_middle(stored))
