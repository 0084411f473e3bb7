"""Language identification with piece probabilities, summed over all segmentations of each word.

The pieces are those of a fixed public vocabulary, and every single byte. Each
language has a probability for each piece. A word's probability in a language is the
sum, over every way to cut it into pieces, of the product of their
probabilities; a forward pass over the word gives it. Learning runs the same pass forward and
backward over the training texts and re-estimates the probabilities from the expected counts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.pieces import joints, vocabulary
from lakeforge.llm.text_batches import LOWER, running_hash, slices, span_hash, word_spans, word_types

WORD_BYTES = 48  # longer words are cut where no piece spans the place; learning cuts what is still longer
LEARN_BYTES = 8 << 20
# Scaled by this per byte, the probabilities of long words stay within the range of floats.
SCALE = 64.0


class Words:
    """Distinct words, each with a leading blank, and the pieces that start at each of their bytes."""

    def __init__(self, path: str, words: list[bytes]):
        self.vocabulary = vocabulary(path)
        self.order = np.argsort([-len(w) for w in words], kind="stable")
        text = b"".join(b" " + words[k] for k in self.order.tolist())
        self.lengths = np.array([len(words[k]) + 1 for k in self.order.tolist()], np.int64)
        self.data = np.frombuffer(text, np.uint8)
        self.first = np.cumsum(self.lengths) - self.lengths
        left = np.repeat(self.first + self.lengths, self.lengths) - np.arange(len(self.data))
        sums = running_hash(self.data)
        self.spans = []  # (length, piece at each byte, or the number of pieces where none fits)
        none = len(self.vocabulary.ids)
        for length in self.vocabulary.table.lengths:
            at = np.flatnonzero(left >= length)
            if len(at):
                piece = np.full(len(self.data), none, np.int32)
                found = self.vocabulary.table.find(span_hash(sums, at, at + length))
                piece[at] = np.where(found < 0, none, found)
                self.spans.append((length, piece))

    def _steps(self):
        """(end position, words that long, length, pieces that end there) in order of position."""
        longest = int(self.lengths[0]) if len(self.lengths) else 0
        reach = np.searchsorted(-self.lengths, -np.arange(longest + 1), "right")
        for end in range(1, longest + 1):
            first = self.first[:reach[end]]
            yield end, len(first), [(length, piece[first + end - length]) for length, piece in self.spans if length <= end], self.data[first + end - 1]

    def forward(self, weights: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """Scaled probability of each prefix: (positions, words, languages)."""
        longest = int(self.lengths[0]) if len(self.lengths) else 0
        alpha = np.zeros((longest + 1, len(self.lengths), weights.shape[1]))
        alpha[0] = 1
        for end, n, spans, last in self._steps():
            alpha[end, :n] = alpha[end - 1, :n] * bytes_[last]
            for length, piece in spans:
                alpha[end, :n] += alpha[end - length, :n] * weights[piece]
        return alpha

    def log_probability(self, weights: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language, in the order the words were given.

        Only the positions that a piece can reach back to are kept. Words whose values leave the middle range of floats are scaled back to 1.
        """
        room = max((length for length, _ in self.spans), default=1) + 1
        alpha = np.zeros((room, len(self.lengths), weights.shape[1]))
        alpha[0] = 1
        scale = np.zeros(alpha.shape[1:]) - np.log(SCALE) * self.lengths[:, None]
        out = np.empty(scale.shape)
        for end, n, spans, last in self._steps():
            value = alpha[(end - 1) % room, :n] * bytes_[last]
            for length, piece in spans:
                value += alpha[(end - length) % room, :n] * weights[piece]
            alpha[end % room, :n] = value
            if end % 8 == 0 and (value.min() < 1e-100 or value.max() > 1e100):
                scale[:n] += np.log(value)
                alpha[:, :n] /= value
                value = alpha[end % room, :n]
            done = np.searchsorted(-self.lengths, -end)  # words of this length end here
            out[self.order[done:n]] = np.log(value[done:]) + scale[done:n]
        return out

    def expected(self, weights: np.ndarray, bytes_: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected uses of each piece and byte in words that occur ``counts`` times, under one set of weights."""
        alpha = self.forward(weights, bytes_)[:, :, 0]
        beta = np.zeros_like(alpha)
        at = np.arange(len(self.lengths))
        beta[self.lengths, at] = counts[self.order] / alpha[self.lengths, at]
        uses, byte_uses = np.zeros(len(weights)), np.zeros(256)
        for end, n, spans, last in reversed(list(self._steps())):
            flow = beta[end, :n] * bytes_[last, 0]
            byte_uses += np.bincount(last, flow * alpha[end - 1, :n], 256)
            beta[end - 1, :n] += flow
            for length, piece in spans:
                flow = beta[end, :n] * weights[piece, 0]
                uses += np.bincount(piece, flow * alpha[end - length, :n], len(uses))
                beta[end - length, :n] += flow
        return uses, byte_uses


def _cut_long(path: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word) with long words cut where every segmentation has a border, and stretches over ``longest`` cut anywhere."""
    first = [starts]
    for k in np.flatnonzero(ends - starts > WORD_BYTES).tolist():
        first.append(starts[k] + joints(vocabulary(path), data[starts[k]:ends[k]], WORD_BYTES))
    begins = np.sort(np.concatenate(first))
    word = np.searchsorted(starts, begins, "right") - 1
    stops = np.minimum(np.append(begins[1:], len(data)), ends[word])
    if longest and len(begins):
        counts = -(-(stops - begins) // longest)
        part = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begins, stops, word = np.repeat(begins, counts) + longest * part, np.repeat(stops, counts), np.repeat(word, counts)
        stops = np.minimum(begins + longest, stops)
    return begins, stops, word


def _equal_weights(path: str) -> tuple[np.ndarray, np.ndarray]:
    pieces = len(vocabulary(path).ids)
    lengths = np.array([len(t) for t in vocabulary(path).texts] + [0])
    weights = SCALE ** lengths / (2 * pieces)
    weights[-1] = 0
    return weights[:, None], np.full((256, 1), SCALE / 512)


def _learn(path: str):
    def run(batches):
        weights, bytes_ = _equal_weights(path)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names, of_row = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for first, end, data, offsets in slices(batch.column("text"), LEARN_BYTES):
                data = LOWER[data]
                starts, ends, counts = word_spans(data, offsets)
                row = np.repeat(of_row[first:end], counts)
                starts, ends, word = _cut_long(path, data, starts, ends, 2 * WORD_BYTES)
                index, words = word_types(data, starts, ends)
                if not words:
                    continue
                for number in np.unique(row[word]).tolist():
                    uses = np.bincount(index[row[word] == number], minlength=len(words))
                    held = np.flatnonzero(uses)
                    found = Words(path, [words[k] for k in held.tolist()]).expected(weights, bytes_, uses[held].astype(float))
                    totals[names[number]] = totals.get(names[number], 0) + np.concatenate(found)
        for name, uses in totals.items():
            at = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(uses[at])],
                                             ["lang", "piece", "uses"])

    return run


def learn_languages(docs: DataFrame, vocabulary_path: str, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, scaled piece probabilities, scaled byte probabilities) from all labelled rows.

    The model has one row per piece of the vocabulary and one column per language, whatever the size of ``docs``.
    Rows without text or language are left out.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    found = (rows.mapInArrow(_learn(vocabulary_path), "lang string, piece int, uses double")
             .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
    names = sorted(found["lang"].unique())
    pieces = len(vocabulary(vocabulary_path).ids) + 1
    uses = np.full((pieces + 256, len(names)), 0.1)
    uses[found["piece"], np.searchsorted(names, found["lang"])] += found["uses"]
    lengths = np.array([len(t) for t in vocabulary(vocabulary_path).texts] + [0] + [1] * 256)
    weights = uses / uses.sum(0) * (SCALE ** lengths)[:, None]
    weights[pieces - 1] = 0
    return names, weights[:pieces], weights[pieces:]


class _Scores:
    """Log probabilities of words, kept for those already seen."""

    def __init__(self, path: str, weights: np.ndarray, bytes_: np.ndarray):
        self.path, self.weights, self.bytes = path, weights, bytes_
        self.known: dict[bytes, int] = {}
        self.values = np.zeros((0, weights.shape[1]))

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > 1_000_000:
            self.known, self.values = {}, self.values[:0]
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.values = np.concatenate([self.values, Words(self.path, new).log_probability(self.weights, self.bytes)])
        return self.values[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]


def _predict(path: str, model):
    names, weights, bytes_ = model

    def run(batches):
        scores = _Scores(path, weights, bytes_)
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, counts = word_spans(data, offsets)
                starts, ends, _ = _cut_long(path, data, starts, ends)
                index, words = word_types(data, starts, ends)
                total = np.zeros((end - first, max(1, len(names))))
                if len(starts) and names:
                    # Added up for each text on its own, so its neighbours make no difference.
                    values, row = scores.of(words)[index], np.searchsorted(offsets, starts, "right") - 1
                    for k in range(len(names)):
                        total[:, k] = np.bincount(row, values[:, k], end - first)
                best = total.argmax(1)
                share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                known = letters[first:end] & bool(names)
                yield pa.RecordBatch.from_arrays([
                    batch.column("source").slice(first, end - first),
                    pa.array([names[b] if k else "und" for b, k in zip(best.tolist(), known.tolist())], pa.string()),
                    pa.array(np.where(known, share, 0.0))], ["source", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` in ``source``, with ``lang_pred`` and ``score``, the language's share of probability.

    Languages are held equally likely beforehand. Null texts and texts without a letter give ``und`` and 0, as does a
    model without languages. Rows may repeat; other columns are carried along unread.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("source"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("source").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(vocabulary_path, model), schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them; the others are held out."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.where("not held_out"), path)
    return identify_languages(docs.drop("lang"), model, path).select("source.doc_id", "source.held_out", "lang_pred", "score")
