"""Several distinct segmentations of each text into pieces, drawn without replacement.

A text's lattice has an edge for every vocabulary piece at every place. A
segmentation's probability is the product of its pieces' shares at their places.
Adding Gumbel noise to the log probabilities and taking the ``k`` best draws ``k``
different ones. The search is best-first: a tree of decisions whose branches
carry the perturbed value of the best segmentation below them. The best branch is followed to its
end, the branches that it leaves get their values under that bound, and the next best is taken.

The noise is a function of the row's key and the place in the text, so a row gives the same samples wherever it is computed.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.pieces import Vocabulary, joints, vocabulary
from lakeforge.llm.text_batches import BASE, mix, running_hash, slices, span_hash, take_runs, tidy, word_types

STRETCH = 48  # longer runs without a blank are cut where no piece can span the place, at most once in so many bytes
BYTE_WEIGHT = 1e-7
SMALLEST, LARGEST = 2.0**-300, 2.0**300  # sums beyond these get a power of two of their own
SLICE = 1 << 18  # a slice's lattice takes some hundred times the room of its text


def _uniform(keys: np.ndarray, at: np.ndarray, draw: int) -> np.ndarray:
    """Even numbers strictly between 0 and 1, fixed by key, place and draw."""
    bits = mix(keys ^ mix(at.astype(np.uint64) * np.uint64(BASE) + np.uint64(draw)))
    return ((bits >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


class Lattice:
    """Edges of the distinct stretches of a slice, with the probability of each edge among those of its place."""

    def __init__(self, voc: Vocabulary, words: list[bytes], alpha: float):
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(lengths) - lengths
        left = np.repeat(first + lengths, lengths) - np.arange(len(data))
        sums, edges = running_hash(data), []
        # The vocabulary lists its pieces by rank; shares fall with rank as word frequencies do.
        weight = (10.0 - voc.scores) ** -alpha
        weight /= weight.sum()
        char = np.flatnonzero((data & 0xC0) != 0x80)
        known = voc.table.find(span_hash(sums, char, np.append(char[1:], len(data)))) >= 0
        at = np.flatnonzero(~np.repeat(known, np.diff(np.append(char, len(data)))))
        # Long pieces first: they tend to be the likelier ones, and draws try the edges of a place in turn.
        for length in reversed(voc.table.lengths):
            start = np.flatnonzero(left >= length)
            if len(start):
                piece = voc.table.find(span_hash(sums, start, start + length))
                held = np.flatnonzero(piece >= 0)
                start, piece = start[held].astype(np.int32), piece[held]
                edges.append((start, np.full(len(start), length, np.int32), voc.ids[piece].astype(np.int32), weight[piece]))
        edges.append((at.astype(np.int32), np.ones(len(at), np.int32), voc.byte_ids[data[at]].astype(np.int32), np.full(len(at), BYTE_WEIGHT)))
        place, size, ids, weights = (np.concatenate(x) for x in zip(*edges))
        del edges, sums
        # Nodes: one per byte and one at the end of each word. Their sums are filled from the words' ends backwards.
        node = place + np.repeat(np.arange(len(words), dtype=np.int32), lengths)[place]
        ends = first + lengths + np.arange(len(words))
        sums, powers = self._sums(len(data) + len(words), ends, node, size, weights, left[place])
        share = weights * sums[node + size] / np.where(sums[node] > 0, sums[node], 1)
        if powers is not None:
            share = np.ldexp(share, powers[node + size] - powers[node])
        order = np.argsort(node, kind="stable")
        order = order[share[order] > 0]
        self.share, self.size, self.ids = share[order], size[order], ids[order]
        self.begin = np.searchsorted(node[order], np.arange(len(sums) + 1))
        total = np.concatenate([[0], np.cumsum(self.share)])
        self.reach = total[1:] - np.repeat(total[self.begin[:-1]], np.diff(self.begin))
        self.node, self.end = first + np.arange(len(words)), ends

    @staticmethod
    def _sums(nodes: int, ends: np.ndarray, node: np.ndarray, size: np.ndarray, weights: np.ndarray,
              remaining: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Probability of all ways from each node to its word's end, as numbers and, where words are long, powers of two."""
        sums, powers = np.zeros(nodes), None
        sums[ends] = 1
        longest = int(remaining.max(initial=0))
        remaining = remaining.astype(np.uint16 if longest < 1 << 16 else np.int64)
        order = np.argsort(remaining, kind="stable")
        at, to, value = node[order], (node + size)[order], weights[order]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(remaining))])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if a == b:
                continue
            here = at[a:b]
            if powers is None:
                np.add.at(sums, here, value[a:b] * sums[to[a:b]])
            else:
                powers[here] = powers[here + 1]
                np.add.at(sums, here, np.ldexp(value[a:b] * sums[to[a:b]], powers[to[a:b]] - powers[here]))
            found = sums[here]
            if found.min() < SMALLEST or found.max() > LARGEST:
                powers = np.zeros(nodes, np.int32) if powers is None else powers
                found, shift = np.frexp(found)
                sums[here] = found
                powers[here] += shift
        return sums, powers

    def draw(self, word: np.ndarray, node: np.ndarray, keys: np.ndarray, place: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(which stretch, place, edge) of one segmentation of each stretch from ``node`` on, in order."""
        which, found = np.arange(len(word)), []
        end = self.end[word]
        while True:
            open_still = node < end[which]
            which, node, place = which[open_still], node[open_still], place[open_still]
            if not len(which):
                break
            edge, last = self.begin[node].copy(), self.begin[node + 1] - 1
            u = _uniform(keys[which], place, number)
            wrong = np.flatnonzero((self.reach[edge] < u) & (edge < last))
            while len(wrong):
                edge[wrong] += 1
                wrong = wrong[(self.reach[edge[wrong]] < u[wrong]) & (edge[wrong] < last[wrong])]
            found.append((which, place, edge))
            node, place = node + self.size[edge], place + self.size[edge]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        which, place, edge = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(which, kind="stable")
        return which[order], place[order], edge[order]


def _below(log_mass: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise with location ``log_mass``, given that it is below ``bound``."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.log(np.exp(-bound) - np.log(u) * np.exp(-log_mass))


class _Path:
    """One segmentation of every text of a slice: steps in order of text and place, and the value of what each step left."""

    def __init__(self, lattice, texts, row, place, edge, bound, keys, number, first_new):
        self.row, self.place, self.edge = row, place, edge
        self.begin = np.searchsorted(row, np.arange(texts + 1))
        share = np.minimum(lattice.share[edge], 1.0)
        logs = np.log(share)
        total = np.concatenate([[0.0], np.cumsum(logs)])
        self.before = total[:-1] - np.repeat(total[self.begin[:-1]], np.diff(self.begin))
        self.log_prob = total[self.begin[1:]] - total[self.begin[:-1]]
        self.mass = 1 - share
        with np.errstate(divide="ignore"):
            self.value = _below(self.before + np.log(np.where(self.mass > 1e-12, self.mass, 0)), bound[row], _uniform(keys[row], place, number + 1000))
        # What earlier paths share stays with them.
        self.value[np.arange(len(row)) - self.begin[row] < first_new[row]] = -np.inf
        self.used = [edge]


def sample_segmentations(voc: Vocabulary, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, k: int, alpha: float):
    """For each draw: (texts that have it, pieces per text, piece ids, log probability, perturbed value), and the value next in line."""
    texts = len(offsets) - 1
    filled = np.flatnonzero(np.diff(offsets) > 0)
    data = np.insert(data, offsets[filled], 0x20)  # the mark before the first word
    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    blank = np.flatnonzero(data == 0x20)
    ends = np.append(blank[1:], len(data))
    long = np.flatnonzero(ends - blank > STRETCH)
    begins = blank
    if len(long):
        begins = np.sort(np.concatenate([blank, *(joints(voc, data[a:b], STRETCH) + a for a, b in zip(blank[long].tolist(), ends[long].tolist()))]))
    word, words = word_types(data, begins, np.append(begins[1:], len(data)))
    lattice = Lattice(voc, words, alpha)
    row = np.searchsorted(offsets, begins, "right") - 1
    # Places are counted from the start of the text, so that neighbours in a batch make no difference.
    start = begins - offsets[row]
    which, place, edge = lattice.draw(word, lattice.node[word], keys[row], start, 0)
    best = -np.log(-np.log(_uniform(keys, np.zeros(texts, np.int64), 999)))
    paths = [_Path(lattice, texts, row[which], place, edge, best, keys, 0, np.zeros(texts, np.int64))]
    out = [(np.arange(texts), paths[0], best)]
    for number in range(1, k + 1):
        # The branch with the highest value of each text.
        value, source, step = np.full(texts, -np.inf), np.zeros(texts, np.int64), np.zeros(texts, np.int64)
        for p, path in enumerate(paths):
            held = np.flatnonzero(np.diff(path.begin) > 0)
            if not len(held):
                continue
            top = np.maximum.reduceat(path.value, path.begin[held])
            hits = np.flatnonzero(path.value == np.repeat(top, np.diff(path.begin)[held]))
            at = hits[np.searchsorted(hits, path.begin[held])]
            better = path.value[at] > value[held]
            value[held[better]], source[held[better]], step[held[better]] = path.value[at[better]], p, at[better]
        live = np.flatnonzero(np.isfinite(value))
        if number == k or not len(live):
            return out, value, lattice, data, offsets
        rows, places, edges, new, bound = [], [], [], np.zeros(texts, np.int64), value
        for p, path in enumerate(paths):
            mine = live[source[live] == p]
            if not len(mine):
                continue
            at = step[mine]
            # Another edge of the same place, other than those already taken from this branch.
            taken = np.stack([used[at] for used in path.used])
            node = np.searchsorted(lattice.begin, path.edge[at], "right") - 1
            degree = int((lattice.begin[node + 1] - lattice.begin[node]).max())
            options = np.minimum(lattice.begin[node][:, None] + np.arange(degree), len(lattice.share) - 1)
            share = np.where(lattice.begin[node][:, None] + np.arange(degree) < lattice.begin[node + 1][:, None], lattice.share[options], 0)
            share[(options[None] == taken[:, :, None]).any(0)] = 0
            reach = np.cumsum(share, axis=1)
            pick = (reach < (_uniform(keys[mine], path.place[at], number) * reach[:, -1])[:, None]).sum(1)
            chosen = options[np.arange(len(at)), np.minimum(pick, degree - 1)]
            used = np.full(len(path.edge), -1)
            used[at] = chosen
            path.used.append(used)
            path.mass[at] = np.maximum(path.mass[at] - lattice.share[chosen], 0)
            with np.errstate(divide="ignore"):
                path.value[at] = _below(path.before[at] + np.log(np.where(path.mass[at] > 1e-12, path.mass[at], 0)), value[mine],
                                        _uniform(keys[mine], path.place[at], number + 2000))
            head = at - path.begin[mine]
            new[mine] = head + 1
            kept = take_runs(np.arange(len(path.row)), path.begin[mine], head)
            rows += [path.row[kept], mine]
            places += [path.place[kept], path.place[at]]
            edges += [path.edge[kept], chosen]
            # The rest of this stretch, then all stretches after it, are drawn anew.
            resume = path.place[at] + lattice.size[chosen]
            current = np.searchsorted(begins, offsets[mine] + path.place[at], "right") - 1
            final = np.searchsorted(begins, offsets[mine + 1])
            stretch = take_runs(np.arange(len(begins)), current, final - current)
            node_at, start_at = lattice.node[word[stretch]].copy(), start[stretch].copy()
            heads = np.cumsum(final - current) - (final - current)
            node_at[heads] += resume - start[current]
            start_at[heads] = resume
            which, place, edge = lattice.draw(word[stretch], node_at, keys[row[stretch]], start_at, number)
            rows.append(row[stretch][which])
            places.append(place)
            edges.append(edge)
        rows, places, edges = (np.concatenate(x) for x in (rows, places, edges))
        order = np.argsort(rows, kind="stable")  # places already ascend within each text
        paths.append(_Path(lattice, texts, rows[order], places[order], edges[order], bound, keys, number, new))
        out.append((live, paths[-1], value))


def decode(voc: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, each with its leading mark, bytes per text) behind the ids of each text in turn."""
    lengths = voc.lengths[ids]
    sizes = np.concatenate([[0], np.cumsum(lengths)])
    ends = np.cumsum(counts)
    return take_runs(voc.text, voc.first[ids], lengths), sizes[ends] - sizes[ends - counts]


def _encode(path: str, k: int, alpha: float, seed: int):
    def run(batches):
        voc = vocabulary(path)
        for batch in batches:
            all_keys = mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            for first, end, data, offsets in slices(batch.column("text"), SLICE):
                drawn, following, lattice, whole, bounds = sample_segmentations(voc, data, offsets, all_keys[first:end], k, alpha)
                for number, (texts, steps, value) in enumerate(drawn, 1):
                    ids, counts = lattice.ids[steps.edge].astype(np.int32), np.diff(steps.begin)[texts]
                    text, sizes = decode(voc, ids, np.diff(steps.begin))
                    expected = take_runs(whole, bounds[texts], np.diff(bounds)[texts])
                    if len(text) != len(expected) or not np.array_equal(text, expected):
                        raise ValueError("a segmentation doesn't give its text back")
                    # Chance that the text's sample holds this segmentation, given the first value left out.
                    chance = -np.expm1(-np.exp(np.minimum(steps.log_prob[texts] - following[texts], 50)))
                    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").slice(first, end - first).take(pa.array(texts)), pa.array(np.full(len(texts), number, np.int32)), lists,
                        pa.array(steps.log_prob[texts]), pa.array(chance)], ["doc_id", "sample", "ids", "log_prob", "inclusion"])

    return run


def encode_samples(docs: DataFrame, vocabulary_path: str, *, k: int = 2, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """(doc_id, sample, ids, log_prob, inclusion): up to ``k`` distinct segmentations of each text of ``docs``.

    Sample 1 follows the model's own distribution; the next ones are drawn from what is left. A larger ``alpha``
    favours common pieces more. ``inclusion`` is the probability that a sample of this size holds the
    segmentation. Every one decodes to the exact text, behind one leading mark. Texts with fewer segmentations give fewer rows; null
    and empty texts give one without pieces. Rows that share id and text get equal samples; rows without an id are encoded too.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id"))
    return rows.mapInArrow(tidy(_encode(vocabulary_path, k, alpha, seed)), "doc_id long, sample int, ids array<int>, log_prob double, inclusion double")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Two segmentations of each text with the vocabulary in TOKENIZER_DIR."""
    return encode_samples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct segmentations of every document into vocabulary pieces."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
