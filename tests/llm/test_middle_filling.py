"""Reordered texts against a plain version on whole strings, with small frames; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import zstandard

from lakeforge.llm import middle_filling as M

SCHEMA = "doc_id long, text string, n long, frames int, id string"


def plain_version(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = np.random.default_rng(0)
    signs = ["a", "bc", "Z", " ", "\n", "é", "日", "𝄞", "<", ">", "P", "S>", "<M", "9"]
    rows = [(k, "".join(draw.choice(signs, draw.integers(1, 200)))) for k in range(300)]
    return rows + [(300, None), (301, ""), (302, "x" * 5000), (303, "a<P>b"), (304, "日" * 700), (305, "same"), (305, "same"), (None, "no id at all")]


def test_outputs_equal_a_plain_version(spark, texts, monkeypatch):
    monkeypatch.setattr(M, "FRAME_BYTES", 16)
    frame = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in texts], SCHEMA)
    filled = M.fill_in_middle(M.store_frames(frame))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = sorted(map(str, (tuple(r) for r in M.output_digests(filled).collect())))
    expected = []
    for doc_id, text in texts:
        *head, output = plain_version(doc_id, text)
        expected.append(str((doc_id, *head, sha(output), sha(text or ""))))
    assert got == sorted(expected)
    for row in filled.where("doc_id < 20").collect():  # all frames in a row are one stream
        stream = b"".join(row.frames)
        assert zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read().decode() == plain_version(row.doc_id, dict(texts)[row.doc_id])[-1]


def test_only_cut_frames_are_unpacked():
    pack = zstandard.ZstdCompressor()
    parts = ["one two ", "three fo", "ur five ", "six"]
    text = M.StoredText([pack.compress(p.encode()) for p in parts], [0, 4, 7, 10], [0, 8, 16, 24], 11)
    assert text.place(7) == (2, 2)  # the blank after "four", which began in the frame before
    assert list(text.opened) == [2]
    assert b"".join(map(zstandard.decompress, text.between((0, 0), (2, 2), pack))) == b"one two three four"
    assert text.between((0, 0), (2, 2), pack)[:2] == text.frames[:2]


def test_no_documents(spark):
    assert M.output_digests(M.fill_in_middle(M.store_frames(spark.createDataFrame([], SCHEMA)))).count() == 0
