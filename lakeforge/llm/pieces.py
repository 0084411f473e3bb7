"""Pieces of a fixed public vocabulary, found at every place of many words at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from lakeforge.llm.text_batches import running_hash, span_hash

TABLE_BITS = 20


class PieceTable:
    """Finds which byte strings of a vocabulary stand at given spans, through a few direct-address tables."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        names = span_hash(running_hash(data), np.concatenate([[0], ends[:-1]]), ends)
        self.names = np.append(names, np.uint64(0))
        self.lengths = sorted({len(p) for p in pieces})
        self.tables, left = [], np.arange(len(pieces))
        while len(left):
            table = np.full(1 << TABLE_BITS, len(pieces), np.int32)
            slot = self._slot(names[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(names: np.ndarray, table: int) -> np.ndarray:
        return (names >> np.uint64(7 * table) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)

    def find(self, names: np.ndarray) -> np.ndarray:
        """Index of the piece with each name, or -1."""
        none = len(self.names) - 1
        found = self.tables[0][self._slot(names, 0)] if self.tables else np.full(len(names), none, np.int32)
        # A free place in one table means that no later table holds the name.
        wrong = np.flatnonzero((self.names[found] != names) & (found != none))
        for k, table in enumerate(self.tables[1:], 1):
            found[wrong] = table[self._slot(names[wrong], k)]
            wrong = wrong[(self.names[found[wrong]] != names[wrong]) & (found[wrong] != none)]
        found[wrong] = none
        found[found == none] = -1
        return found


class Vocabulary:
    """The pieces of a SentencePiece model as bytes; a blank stands for its word mark."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.texts, scores = [], [], []
        self.byte_ids = np.zeros(256, np.int64)
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                text = piece.replace("▁", " ").encode()
                if b" " not in text[1:]:  # words are split before each blank
                    self.ids.append(number)
                    self.texts.append(text)
                    scores.append(model.get_score(number))
        self.size = model.get_piece_size()
        self.ids, self.scores = np.array(self.ids), np.array(scores)
        self.table = PieceTable(self.texts)
        # The bytes behind each id, one after the other.
        behind = [b""] * self.size
        for number, text in zip(self.ids.tolist(), self.texts):
            behind[number] = text
        for byte, number in enumerate(self.byte_ids.tolist()):
            behind[number] = bytes([byte])
        self.text = np.frombuffer(b"".join(behind), np.uint8)
        self.lengths = np.array([len(t) for t in behind], np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def joints(voc: Vocabulary, run: np.ndarray, apart: int) -> np.ndarray:
    """Places in a long run, after its first character, that no piece and no character spans, at most one in each ``apart`` bytes.

    Every segmentation of the run has a border at each of them.
    """
    sums, spans = running_hash(run), np.zeros(len(run) + 1, np.int32)
    for length in voc.table.lengths:
        if 1 < length <= len(run):
            start = np.arange(len(run) + 1 - length)
            start = start[voc.table.find(span_hash(sums, start, start + length)) >= 0]
            spans[start + 1] += 1
            spans[start + length] -= 1
    free = (np.cumsum(spans)[:-1] == 0) & ((run & 0xC0) != 0x80)
    free[0] = False
    free = np.flatnonzero(free)
    return free[np.unique(free // apart, return_index=True)[1]]
