"""Text probabilities by partial matching of byte contexts.

A text is read as its words, each closed by a separator, and one end mark. The
next byte is predicted from the longest context known: all bytes since the word
began (a trie over the training words, up to ``DEPTH`` bytes deep). A byte that
never followed this context is reached by an *escape* to the last two
bytes, whose predictions leave out the bytes that the longer context knows. How likely an escape is
depends on how often a context was seen and with how many different bytes; it is
estimated by leaving out each training byte in turn.

Texts keep to a language and its habits, so the first bytes of a word also depend on those of
the word before it. Both are grouped, and the ratio of the groups' probability after
each other to that alone adjusts the word's.

The trie grows with the corpus, so it stays dealt out by the first bytes of the
words: each part scores its own words, and the scores travel to the documents' words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.text_batches import LOWER, mix, running_hash, slices, span_hash, take_runs, word_spans, word_types
from lakeforge.llm.work_tables import partitions, write_table

DEPTH, SHALLOW = 24, 3  # contexts of fewer than SHALLOW bytes cross the parts and are counted as a whole
SPACE, END = 0x20, 0x0A
SLICE = 8 << 20
FREQUENT = 2000  # words that make up at least 1/FREQUENT of all tokens, so there are no more than that
# Classes of context bytes: 0 start, 1 other ASCII, letters, bytes from 128 on.
CLASS_OF = np.ones(256, np.int64)
CLASS_OF[ord("a"):ord("z") + 1] = np.arange(2, 28)
CLASS_OF[128:] = np.arange(28, 156)
CLASSES = 156
STYLES = 1024  # groups of words by their first bytes
GROUPS = 1 << 16  # four-byte contexts share this many groups, so their table has a fixed limit
LEVELS = 12  # context sizes are grouped by powers of two, numbers of different bytes up to this


def symbols(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols of all words in turn, first symbol, number): the bytes and a closing blank, or just the end mark."""
    end = bytes([END])
    closed = [w if w == end else w + b" " for w in words]
    lengths = np.array([len(w) for w in closed], np.int64)
    return np.frombuffer(b"".join(closed), np.uint8), np.cumsum(lengths) - lengths, lengths


def heads(words: list[bytes]) -> np.ndarray:
    """The first SHALLOW symbols of each word, as one number."""
    data, first, lengths = symbols(words)
    out = np.zeros(len(words), np.int64)
    for k in range(SHALLOW):
        held = np.flatnonzero(lengths > k)
        out[held] |= data[first[held] + k].astype(np.int64) << 8 * k
    return out


def styles(head: np.ndarray) -> np.ndarray:
    return (mix(head.astype(np.uint64)) % np.uint64(STYLES)).astype(np.int64)


END_STYLE = int(styles(np.array([END]))[0])


def transitions(index: np.ndarray, counts: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Style before each token times STYLES plus its own, row after row with the end marks; ``words`` has the end mark last."""
    ends = np.cumsum(counts + 1)
    tokens = np.full(ends[-1] + 1, END_STYLE)
    inner = np.ones(ends[-1], bool)
    inner[ends - 1] = False
    tokens[1:][inner] = styles(heads(words))[index]
    return tokens[:-1] * STYLES + tokens[1:]


def context_codes(data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Code of (class of the byte before last, class of the last byte, byte) at each symbol."""
    place = np.arange(len(data)) - np.repeat(first, lengths)
    kinds = CLASS_OF[data]
    one, two = np.roll(kinds, 1), np.roll(kinds, 2)
    one[place < 1], two[place < 2] = 0, 0
    return (two * CLASSES + one) * 256 + data


def group_codes(data: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Code of (group of the four bytes before, byte) at each symbol."""
    place = np.arange(len(data)) - np.repeat(first, lengths)
    context = np.zeros(len(data), np.uint64)
    for back in range(1, 5):
        byte = np.roll(data, back).astype(np.uint64) + np.uint64(1)
        byte[place < back] = 0
        context = context * np.uint64(257) + byte
    return (mix(context) % np.uint64(GROUPS)).astype(np.int64) << 8 | data


class Trie:
    """The words' contexts from depth ``low`` to ``high``, walked level by level over the sorted words."""

    def __init__(self, words: list[bytes], counts: np.ndarray, low: int, high: int):
        self.data, self.first, self.lengths = symbols(words)
        grid = np.zeros((len(words), DEPTH), np.uint8)
        held = np.minimum(self.lengths, DEPTH)
        grid[np.repeat(np.arange(len(words)), held), take_runs(np.arange(DEPTH), np.zeros(len(words), np.int64), held)] = take_runs(self.data, self.first, held)
        keys = grid.view(">u8").astype(np.uint64)
        self.order = np.lexsort(keys.T[::-1])
        self.grid, self.counts, self.low, self.high = grid[self.order], counts[self.order].astype(float), low, high

    def levels(self):
        """Per depth: rows still open, their contexts and continuations, and for each continuation its context, uses and place in the data."""
        new = np.zeros(len(self.grid), bool)
        new[:1] = True
        lengths, first = self.lengths[self.order], self.first[self.order]
        for depth in range(self.high):
            context = np.cumsum(new) - 1
            new[1:] |= self.grid[1:, depth] != self.grid[:-1, depth]
            rows = np.flatnonzero(lengths > depth)
            if depth < self.low or not len(rows):
                continue
            follow = np.cumsum(new)[rows] - 1
            begins = np.flatnonzero(np.concatenate([[True], follow[1:] != follow[:-1]]))
            follow = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(rows))))
            parent = context[rows][begins]
            _, parent = np.unique(parent, return_inverse=True)
            uses = np.add.reduceat(self.counts[rows], begins)
            yield rows, follow, parent, uses, first[rows][begins] + depth

    def escapes(self) -> tuple[np.ndarray, np.ndarray]:
        """(new bytes, bytes) that follow contexts of each size, if each training byte is left out in turn."""
        fresh, total = np.zeros(LEVELS * 64), np.zeros(LEVELS * 64)
        for _, _, parent, uses, _ in self.levels():
            size, kinds = np.bincount(parent, uses), np.bincount(parent, uses > 0)
            once = np.bincount(parent, uses == 1)
            at = np.flatnonzero(size > 1)
            size, kinds, once = size[at], kinds[at], once[at]
            fresh += np.bincount(_bucket(size - 1, kinds - 1), once, len(fresh))
            total += np.bincount(_bucket(size - 1, kinds - 1), once, len(total)) + np.bincount(_bucket(size - 1, kinds), size - once, len(total))
        return fresh, total

    def scores(self, escape: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Log10 probability of each word's symbols at these depths, in the order the words were given.

        ``lower`` has the shorter contexts' probability of each symbol in the data.
        """
        out = np.zeros(len(self.grid))
        for rows, follow, parent, uses, places in self.levels():
            plain = lower[places]
            size, kinds = np.bincount(parent, uses), np.bincount(parent, uses > 0)
            known = np.bincount(parent, plain * (uses > 0))
            chance = escape[_bucket(size, kinds)]
            value = np.where(uses > 0, (1 - chance[parent]) * uses / np.maximum(size, 1)[parent],
                             chance[parent] * plain / np.maximum(1 - known, 1e-9)[parent])
            value = np.where(size[parent] == 0, plain, value)
            out[rows] += np.log10(value)[follow]
        back = np.empty(len(out))
        back[self.order] = out
        return back


def _bucket(size: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return (np.minimum(np.log2(np.maximum(size, 1)).astype(np.int64), 63) * LEVELS + np.minimum(kinds, LEVELS - 1).astype(np.int64))


def _strings(data: bytes, lengths: bytes) -> list[bytes]:
    ends = np.concatenate([[0], np.cumsum(np.frombuffer(lengths, np.int32).astype(np.int64))])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).to_pylist()


def _joined(words: list[bytes]) -> tuple[bytes, bytes]:
    return b"".join(words), np.array([len(w) for w in words], np.int32).tobytes()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(word of each token, distinct words, tokens per row) without the end marks."""
    starts, ends, counts = word_spans(data, offsets)
    index, words = word_types(data, starts, ends)
    return index, words, counts


# A row without words has the part's share of the counts of styles after each other.
WORDS = "part int, words binary, lengths binary, counts binary"
WORD_KINDS, WORD_NAMES = [pa.int32(), pa.binary(), pa.binary(), pa.binary()], ["part", "words", "lengths", "counts"]


def _count_words(parts: int):
    def run(batches):
        pairs = np.zeros(STYLES**2, np.int64)
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column("text"), SLICE):
                index, words, counts = _words(LOWER[data], offsets)
                uses = np.bincount(index, np.repeat(learn[first:end], counts), len(words)).astype(np.int64)
                words.append(bytes([END]))
                uses = np.append(uses, learn[first:end].sum())
                pairs += np.bincount(transitions(index, counts, words)[np.repeat(learn[first:end], counts + 1)], minlength=STYLES**2)
                to = (mix(heads(words).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                bounds = np.searchsorted(to[order], np.arange(parts + 1))
                rows = [(k, *_joined([words[i] for i in order[a:b].tolist()]), uses[order[a:b]].tobytes())
                        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
                yield _table(rows, WORD_KINDS, WORD_NAMES)
        yield _table([(k, None, None, x.tobytes()) for k, x in enumerate(np.array_split(pairs, parts))], WORD_KINDS, WORD_NAMES)

    return run


def _table(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(x), kind) for x, kind in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names)


def _merge_words(batches):
    """All words of a part in one row, with their uses in the training texts."""
    totals: dict[bytes, int] = {}
    part, pairs = None, 0
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            if row["words"] is None:
                pairs = pairs + np.frombuffer(row["counts"], np.int64)
                continue
            for word, uses in zip(_strings(row["words"], row["lengths"]), np.frombuffer(row["counts"], np.int64).tolist()):
                totals[word] = totals.get(word, 0) + uses
    if part is not None:
        yield _table([(part, None, None, pairs.tobytes())], WORD_KINDS, WORD_NAMES)
    if totals:
        yield _table([(part, *_joined(list(totals)), np.array(list(totals.values()), np.int64).tobytes())], WORD_KINDS, WORD_NAMES)


CONTEXT, GROUP, HEAD, FRESH, SEEN, TOKENS, TYPES = range(7)


def _statistics(batches):
    """Counts that all parts share, as (kind, code, value): their number doesn't grow with the corpus without bound."""
    for batch in batches:
        for row in batch.to_pylist():
            words, counts = _strings(row["words"], row["lengths"]), np.frombuffer(row["counts"], np.int64)
            trie = Trie(words, counts, SHALLOW, DEPTH)
            tables = []
            for kind, codes in ((CONTEXT, context_codes), (GROUP, group_codes)):
                codes, which = np.unique(codes(trie.data, trie.first, trie.lengths), return_inverse=True)
                uses = np.bincount(which, np.repeat(counts, trie.lengths))
                tables.append((kind, codes[uses > 0], uses[uses > 0]))
            head, which = np.unique(heads(words), return_inverse=True)
            fresh, seen = trie.escapes()
            found = [*tables, (HEAD, head, np.bincount(which, counts)), (FRESH, np.flatnonzero(seen), fresh[seen > 0]),
                     (SEEN, np.flatnonzero(seen), seen[seen > 0]), (TOKENS, [0], [counts.sum()]), (TYPES, [0], [(counts > 0).sum()])]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.full(len(c), k, np.int32) for k, c, _ in found])),
                                              pa.array(np.concatenate([np.asarray(c, np.int64) for _, c, _ in found])),
                                              pa.array(np.concatenate([np.asarray(v, float) for _, _, v in found]))], ["kind", "code", "value"])


def _lower_orders(codes: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Probability of each byte after the classes of the two bytes before it, blended with shorter contexts."""
    pairs = np.zeros(CLASSES * CLASSES * 256, np.float32)
    pairs[codes] = uses
    pairs = pairs.reshape(CLASSES, CLASSES, 256)
    single = pairs.sum(0, dtype=float)
    lone = single.sum(0)
    lone = (lone + 0.1) / (lone.sum() + 25.6)
    single = (single + 4 * lone) / (single.sum(1, keepdims=True) + 4)
    totals = pairs.sum(2, keepdims=True) + 4
    return ((pairs + 4 * single.astype(np.float32)) / totals).reshape(-1)


class ByteModel:
    """What all parts share: lower orders, escape chances, scores of the words' first bytes, and totals."""

    def __init__(self, found, pairs: np.ndarray):
        pick = lambda kind: (found["code"][found["kind"] == kind].to_numpy(), found["value"][found["kind"] == kind].to_numpy())
        self.tokens, self.types = (int(pick(kind)[1].sum()) for kind in (TOKENS, TYPES))
        self.pairs = _lower_orders(*pick(CONTEXT))
        codes, uses = pick(GROUP)
        order = np.argsort(codes)
        self.codes, self.uses = codes[order], uses[order].astype(np.float32)
        self.totals, self.kinds = np.bincount(codes >> 8, uses, GROUPS), np.bincount(codes >> 8, minlength=GROUPS)
        codes, uses = pick(HEAD)
        order = np.argsort(codes)
        self.heads = codes[order]
        texts = [int(c).to_bytes(SHALLOW, "little").rstrip(b"\0") for c in self.heads]
        # A head that ends in a blank is a whole word; the trie closes words itself, at a depth that is not read here.
        shallow = Trie([t[:-1] if t[-1:] == b" " else t for t in texts], uses[order], 0, SHALLOW)
        fresh, seen = np.zeros(LEVELS * 64), np.zeros(LEVELS * 64)
        for total, kind in ((fresh, FRESH), (seen, SEEN)):
            at, value = pick(kind)
            total[at] = value
        more, all_ = shallow.escapes()
        self.escape = np.clip((fresh + more + 0.5) / (seen + all_ + 1), 1e-6, 0.95)
        self.head_scores = shallow.scores(self.escape, self.lower(shallow))
        # Heads never seen share what the others leave.
        chance = np.bincount(styles(self.heads), 10**self.head_scores, STYLES)
        chance += max(1e-9, 1 - chance.sum()) / STYLES
        pairs = pairs.reshape(STYLES, STYLES)
        weight = (pairs > 0).sum(1, keepdims=True) + 1.0
        self.style_scores = np.log10((pairs / chance + weight) / (pairs.sum(1, keepdims=True) + weight)).astype(np.float32).reshape(-1)

    def lower(self, trie: Trie) -> np.ndarray:
        """Probability of each symbol of the words after the last four bytes, blended with that after the last two."""
        plain = self.pairs[context_codes(trie.data, trie.first, trie.lengths)].astype(float)
        if not len(self.codes):
            return plain
        codes = group_codes(trie.data, trie.first, trie.lengths)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        uses, group = np.where(self.codes[at] == codes, self.uses[at], 0), codes >> 8
        weight = self.kinds[group] + 0.5
        return (uses + weight * plain) / (self.totals[group] + weight)

    def scores(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word; ``words`` are all those with the same first bytes."""
        trie = Trie(words, counts, SHALLOW, DEPTH)
        lower = self.lower(trie)
        out = self.head_scores[np.searchsorted(self.heads, heads(words))] + trie.scores(self.escape, lower)
        for k in np.flatnonzero(trie.lengths > DEPTH).tolist():  # beyond the trie, the last bytes decide
            out[k] += np.log10(lower[trie.first[k] + DEPTH:trie.first[k] + trie.lengths[k]]).sum()
        return out


# Scores of words by name, and documents' words by name, dealt out alike; then sums by document.
PACKED = "part int, kind int, ids binary, counts binary, names binary, uses binary, score binary, known binary"
KINDS = [pa.int32(), pa.int32()] + [pa.binary()] * 6
NAMES = ["part", "kind", "ids", "counts", "names", "uses", "score", "known"]
SCORES, USES, SUMS, COMMON = range(4)
NO_ID = -2**63


def _names(words: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    return span_hash(running_hash(data), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def _score_words(model: ByteModel, parts: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _strings(row["words"], row["lengths"]), np.frombuffer(row["counts"], np.int64)
                names, score = _names(words), model.scores(words, counts)
                common = counts * FREQUENT >= max(1, model.tokens)
                to = np.where(common, parts, (names % np.uint64(parts)).astype(np.int64))
                rows = []
                for part in np.unique(to).tolist():
                    at = to == part
                    rows.append((part, COMMON if part == parts else SCORES, None, None, names[at].tobytes(), None, score[at].tobytes(), counts[at].tobytes()))
                yield _table(rows, KINDS, NAMES)

    return run


def _sums(part_of: np.ndarray, ids: np.ndarray, tokens, score, base, known, doc_ids=None) -> pa.RecordBatch:
    rows = []
    for part in np.unique(part_of).tolist():
        at = np.flatnonzero(part_of == part)
        rows.append((part, SUMS, ids[at].tobytes(), tokens[at].astype(np.int64).tobytes(),
                     None if doc_ids is None else doc_ids[at].tobytes(), base[at].tobytes(), score[at].tobytes(), known[at].astype(np.int64).tobytes()))
    return _table(rows, KINDS, NAMES)


def _look_up(names: np.ndarray, score: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(found, score, training uses) of each name asked for in the sorted ``names``."""
    at = np.minimum(np.searchsorted(names, asked), max(0, len(names) - 1))
    found = names[at] == asked if len(names) else np.zeros(len(asked), bool)
    return found, np.where(found, score[at], 0.0) if len(names) else np.zeros(len(asked)), np.where(found, counts[at], 0) if len(names) else np.zeros(len(asked), np.int64)


def _use_words(common: tuple[np.ndarray, np.ndarray, np.ndarray], style_scores: np.ndarray, parts: int):
    """Sum up the frequent words of each document at once; the others go where their scores are."""

    def run(batches):
        end_name = _names([bytes([END])])
        for batch in batches:
            all_ids, doc_ids = batch.column("row").to_numpy(), pc.fill_null(batch.column("id"), NO_ID).to_numpy()
            for first, end, data, offsets in slices(batch.column("text"), SLICE):
                ids, n = all_ids[first:end], end - first
                index, words, counts = _words(LOWER[data], offsets)
                row = np.repeat(np.arange(n), counts)
                names = np.append(_names(words), end_name) if words else end_name
                ends = np.cumsum(counts + 1)
                style = np.add.reduceat(style_scores[transitions(index, counts, [*words, bytes([END])])].astype(float), ends - counts - 1)
                index, row = np.append(index, np.full(n, len(words))), np.append(row, np.arange(n))
                found, score, uses = _look_up(*common, names)
                here = found[index]
                add = lambda values: np.bincount(row[here], values[index[here]], n)
                yield _sums((mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64), ids, counts + 1, style + add(score), add(np.log10(uses + 0.1)),
                            add(uses > 0), doc_ids[first:end])
                index, row = index[~here], row[~here]
                pairs, uses = np.unique(index * np.int64(n) + row, return_counts=True)
                index, row = pairs // n, pairs % n
                to = (names[index] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                bounds = np.searchsorted(to[order], np.arange(parts + 1))
                rows = []
                for part, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    if a < b:  # in order of word, so a name is sent once with the number of its documents
                        at = order[a:b]
                        held, times = np.unique(index[at], return_counts=True)
                        rows.append((part, USES, ids.tobytes() if n < 1 << 16 and len(at) > n else ids[row[at]].tobytes(), times.astype(np.int32).tobytes(),
                                     names[held].tobytes(), uses[at].astype(np.int32).tobytes(),
                                     row[at].astype(np.uint16).tobytes() if n < 1 << 16 and len(at) > n else None, None))
                yield _table(rows, KINDS, NAMES)

    return run


def _score_uses(parts: int):
    def run(batches):
        scores, uses = [], []
        for batch in batches:
            yield batch.filter(pc.equal(batch.column("kind"), SUMS))
            scores += batch.filter(pc.equal(batch.column("kind"), SCORES)).to_pylist()
            uses += batch.filter(pc.equal(batch.column("kind"), USES)).to_pylist()
        join = lambda key, kind: np.concatenate([np.frombuffer(r[key], kind) for r in scores] or [np.zeros(0, kind)])
        names, score, counts = join("names", np.uint64), join("score", float), join("known", np.int64)
        order = np.argsort(names)
        names, score, counts = names[order], score[order], counts[order]
        found = []
        for row in uses:
            _, value, trained = _look_up(names, score, counts, np.frombuffer(row["names"], np.uint64))
            times, number = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["uses"], np.int32)
            ids = np.frombuffer(row["ids"], np.int64)
            if row["score"] is not None:
                ids = ids[np.frombuffer(row["score"], np.uint16)]
            docs, at = np.unique(ids, return_inverse=True)
            add = lambda values: np.bincount(at, np.repeat(values, times) * number, len(docs))
            found.append((docs, add(value), add(np.log10(trained + 0.1)), add(trained > 0)))
        if found:
            docs, score, base, known = (np.concatenate(x) for x in zip(*found))
            yield _sums((mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64), docs, np.zeros(len(docs)), score, base, known)

    return run


def _add_up(batches):
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        join = lambda key, kind: np.concatenate([np.frombuffer(r[key], kind) for r in rows])
        ids, at = np.unique(join("ids", np.int64), return_inverse=True)
        sums = [np.bincount(at, join(key, kind), len(ids)) for key, kind in (("counts", np.int64), ("known", np.int64), ("uses", float), ("score", float))]
        named = [r for r in rows if r["names"] is not None]
        doc_ids = np.zeros(len(ids), np.int64)
        doc_ids[np.searchsorted(ids, np.concatenate([np.frombuffer(r["ids"], np.int64) for r in named]))] = np.concatenate(
            [np.frombuffer(r["names"], np.int64) for r in named])
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == NO_ID), *(pa.array(x.astype(np.int64)) for x in sums[:2]),
                                          *map(pa.array, sums[2:])], ["id", "n_tokens", "n_known", "base", "score"])


def text_scores(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Learns from the rows where ``learn_col`` is true. Words are runs of characters other than ASCII white space,
    with A-Z in lower case; ``n_tokens`` counts them and the end mark. ``score`` is the log10 probability
    of the text; ``base_score`` that of single words with 0.1 added to each count, for comparison. ``n_known`` counts the tokens seen
    in training. A null or empty text has only the end mark. Repeated rows and rows without an id are scored like others.
    """
    spark = docs.sparkSession
    parts = partitions(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn_col, F.lit(False)).alias("learn"))
    words = write_table(rows.select("text", "learn").mapInArrow(_count_words(parts), WORDS).repartitionById(parts, "part")
                        .mapInArrow(_merge_words, WORDS), "words")
    pairs = words.where("words is null").orderBy("part").collect()
    words = words.where("words is not null")
    found = (words.mapInArrow(_statistics, "kind int, code long, value double").groupBy("kind", "code").agg(F.sum("value").alias("value")).toPandas())
    if not len(found):
        return rows.selectExpr(f"id as `{id_col}`", "0L as n_tokens", "0L as n_known", "0L as train_tokens", "0D as base_score", "0D as score")
    model = ByteModel(found, np.concatenate([np.frombuffer(r["counts"], np.int64) for r in pairs]))
    scored = write_table(words.mapInArrow(_score_words(model, parts), PACKED), "words")
    common = [(np.frombuffer(r["names"], np.uint64), np.frombuffer(r["score"], float), np.frombuffer(r["known"], np.int64))
              for r in scored.where(F.col("kind") == COMMON).collect()]
    common = tuple(np.concatenate(x) for x in zip(*common)) if common else (np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64))
    order = np.argsort(common[0])
    common = tuple(x[order] for x in common)

    # A number of its own keeps rows with one id apart.
    uses = rows.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(_use_words(common, model.style_scores, parts), PACKED)
    sums = (uses.union(scored.where(F.col("kind") == SCORES)).repartitionById(parts, "part").mapInArrow(_score_uses(parts), PACKED)
            .repartitionById(parts, "part").mapInArrow(_add_up, "id long, n_tokens long, n_known long, base double, score double"))
    smooth = float(np.log10(model.tokens + 0.1 * (model.types + 1)))
    return (sums.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * F.lit(smooth)).alias("base_score"), "score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document under a model of nine tenths of them; the others are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return text_scores(docs, "learn").withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
