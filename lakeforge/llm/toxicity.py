"""Toxicity of documents whose writers may have disguised words.

Disguised words (look-alike symbols, stretched letters, letters set apart) are seen as the
output of a noisy channel. Each forms a lattice of letters it may stand for,
and a Viterbi search under a character model of the corpus picks the likeliest.
The restored words are then scored with weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.text_batches import LOWER, slices, tidy, word_spans, word_types
from lakeforge.llm.work_tables import write_table

# Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e"}
# Costs, as negative natural logs, of the ways in which the channel changes a letter.
# Leaving out a symbol that may be a letter costs more, or short words would always win.
SWAP_COST, DROP_COST, LETTER_DROP_COST, REPEAT_COST = 1.0, 2.0, 8.0, 0.5
DISGUISED = re.compile(r"[\d@$!|+€]|([^\W\d_])\1|[^\W\d_][*._\-]+[^\W\d_]")
NUMBER = re.compile(r"[(+$€-]?\d+([.,:/-]\d+)*[%€$)]?[.,;:!?]*")  # digits alone are a number, not a word
LOOKALIKE = re.compile(r"[\d@$!|+€]")
LONGEST, CUT_SLACK = 30, 6.0  # letters of a word set apart; how much less likely than the best a cut may be
KNOWN_WORDS = 250_000  # restored words that a task keeps at hand
APART = 3  # so many single characters in a row may be words set apart; shorter words have no weight
# Bytes that begin a letter, a digit or a symbol read as a letter; other punctuation may stick to a letter set apart.
SIGNS = np.array([chr(b).isalnum() or chr(b) in "@$" for b in range(128)] + [b >= 0xC0 for b in range(128, 256)])
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Character classes: 0 edge of a word, 1 any other ASCII character, a-z, then the bytes from 128 on.
CLASS_OF = np.ones(256, np.int64)
CLASS_OF[ord("a"):ord("z") + 1] = np.arange(2, 28)
CLASS_OF[128:] = np.arange(28, 156)
CLASSES = 156


def _count_characters(batches):
    totals = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            data = LOWER[data]
            starts, ends, _ = word_spans(data, offsets)
            codes = np.zeros(len(data) + 2, np.int64)
            codes[2:] = CLASS_OF[data]
            inside = np.zeros(len(data) + 1, np.int64)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            codes[2:][np.cumsum(inside[:-1]) == 0] = 0
            totals += np.bincount((codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:], minlength=CLASSES**3)
    at = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["code", "uses"])


def learn_characters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Cost of each character after the two before it, from all texts; the table has a fixed size."""
    found = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(tidy(_count_characters), "code long, uses long")
             .groupBy("code").agg(F.sum("uses").alias("uses")).toPandas())
    counts = np.zeros(CLASSES**3)
    counts[found["code"]] = found["uses"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    pairs = (counts.sum(0) + 0.1) / (counts.sum((0, 1))[None] * 0 + counts.sum((0, 2))[:, None] + 0.1 * CLASSES)
    return -np.log((counts + 5 * pairs) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore(word: str, costs: np.ndarray, whole: bool = False) -> str:
    """The likeliest letters behind ``word``: a Viterbi search whose states are the last two classes.

    With ``whole``, nothing that may be a letter is left out, as in words with true double letters.
    """
    paths = {(0, 0, ""): (0.0, "")}  # (class before last, last class, last letter) to (cost, letters)
    for sign in word:
        options = [(sign, 0.0)] if sign.isalpha() else [(x, SWAP_COST) for x in LOOKALIKES.get(sign, "")]
        drop = LETTER_DROP_COST if options else DROP_COST
        following: dict = {}
        for (a, b, last), (cost, letters) in paths.items():
            steps = [] if (whole and options) or (sign.isalpha() and sign != last) else [(a, b, last, cost + (REPEAT_COST if sign == last else drop), letters)]
            for letter, price in options:
                x, y, total = a, b, cost + price
                for byte in letter.encode("utf-8", "ignore"):
                    z = int(CLASS_OF[byte])
                    total += costs.item(x, y, z)
                    x, y = y, z
                steps.append((x, y, letter, total, letters + letter))
            for x, y, letter, total, text in steps:
                if (x, y, letter) not in following or total < following[x, y, letter][0]:
                    following[x, y, letter] = (total, text)
        paths = following
    return min((cost + costs.item(a, b, 0), text) for (a, b, _), (cost, text) in paths.items())[1]


def cut_words(letters: str, costs: np.ndarray) -> list[str]:
    """Words of all cuts of ``letters`` that are nearly as likely as the best one."""
    size = len(letters)
    codes = [[int(CLASS_OF[byte]) for byte in x.encode("utf-8", "ignore")] for x in letters]
    before, after, words = [0.0] + [math.inf] * size, [math.inf] * size + [0.0], []
    for low in range(size):
        a, b, total = 0, 0, 0.0
        for high in range(low + 1, min(size, low + LONGEST) + 1):
            for z in codes[high - 1]:
                total += costs.item(a, b, z)
                a, b = b, z
            price = total + costs.item(a, b, 0)
            words.append((low, high, price))
            before[high] = min(before[high], before[low] + price)
    for low, high, price in reversed(words):
        after[low] = min(after[low], price + after[high])
    return list(dict.fromkeys(letters[low:high] for low, high, price in words if before[low] + price + after[high] <= before[size] + CUT_SLACK))


def features(word: str) -> list[str]:
    """What the classifier knows a word by: the word itself, and its beginnings, as endings vary."""
    return [word, *(f"{word[:k]}*" for k in (5, 6, 7) if len(word) >= k)] if len(word) > 2 else []


class Restorer:
    """Words of texts in plain form; each distinct word is restored once."""

    def __init__(self, costs: np.ndarray, value):
        self.costs, self.value, self.known = costs, value, {}

    def _readings(self, text: str) -> list[str]:
        """All readings count, as an odd word may be just that."""
        found = [EDGES.sub("", text)]
        if DISGUISED.search(text) and not NUMBER.fullmatch(text):
            found.append(restore(text, self.costs))
            if LOOKALIKE.search(text):
                found.append(restore(text, self.costs, whole=True))
        return found

    def _of(self, word: bytes):
        return self.value(self._readings(word.decode("utf-8", "ignore").lower()))

    def _apart(self, letters: bytes):
        """Value of letters set apart, which may be one word or several."""
        found = self._readings(letters.decode("utf-8", "ignore").lower())
        return self.value([*found, *(w for text in dict.fromkeys(found) for w in cut_words(text, self.costs))])

    def rows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list]:
        """(first word of each row, value of each word in turn); letters set apart are also read together."""
        starts, ends, _ = word_spans(data, offsets)
        single = np.zeros(len(starts) + 2, np.int64)
        signs = np.concatenate([[0], np.cumsum(SIGNS[data])])
        single[1:-1] = (ends - starts == 1) | (ends - starts <= 3) & (signs[ends] - signs[starts] == 1) & (data[starts] < 0xE0)
        edges = np.unique(np.searchsorted(starts, offsets))
        begins, stops = np.flatnonzero(np.diff(single) == 1), np.flatnonzero(np.diff(single) == -1)
        data, starts, ends = data.copy(), starts.copy(), ends.copy()
        joined = {}
        for a, b in zip(begins[stops - begins >= APART].tolist(), stops[stops - begins >= APART].tolist()):
            cuts = [a, *edges[(edges > a) & (edges < b)].tolist(), b]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high - low >= APART:
                    joined[low] = data[starts[low:high]].tobytes()
        index, words = word_types(data, starts, ends)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        for word in words:
            if word not in self.known:
                self.known[word] = self._of(word)
        values = [self.known[w] for w in words]
        return index, values, {at: self._apart(word) for at, word in joined.items()}, np.searchsorted(starts, offsets)


def _count_features(costs: np.ndarray):
    def run(batches):
        restorer = Restorer(costs, lambda words: {f for w in words for f in features(w)})
        totals = [Counter() for _ in range(4)]  # by half of the sample and label
        for batch in batches:
            kinds = batch.column("kind").to_pylist()
            for first, end, data, offsets in slices(batch.column("text")):
                index, values, joined, rows = restorer.rows(LOWER[data], offsets)
                for k, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                    found = set().union(*(values[x] for x in np.unique(index[a:b]).tolist()), *(v for at, v in joined.items() if a <= at < b))
                    totals[kinds[first + k]].update(found)
        names = list(set().union(*totals))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([t[n] for n in names], pa.int64()) for t in totals)],
                                         ["feature", "n00", "n01", "n10", "n11"])

    return run


def _weigh(costs: np.ndarray, weights: dict[str, float]):
    """Per document: the strongest weight of a word, the sum of the next two of other words, and the row itself."""

    def run(batches):
        restorer = Restorer(costs, lambda words: max((weights.get(f, 0.0) for w in words for f in features(w)), default=0.0))
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                index, values, joined, rows = restorer.rows(LOWER[data], offsets)
                # A word counts once for each document, however often it stands there.
                values, at = np.array(values + [0.0]), np.array([k for k, value in joined.items() if value > 0], np.int64)
                held = np.flatnonzero(values[index] > 0)
                row = np.searchsorted(rows, np.concatenate([held, at]), "right") - 1
                weight = np.concatenate([values[index[held]], [joined[k] for k in at.tolist()]])
                name = np.concatenate([index[held], -1 - np.arange(len(at))])
                order = np.lexsort((name, -weight, row))
                row, weight, name = row[order], weight[order], name[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (name[1:] != name[:-1])
                row, weight = row[new], weight[new]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                top, more = (np.bincount(row[chosen], weight[chosen], end - first).astype(float) for chosen in (place == 0, (place == 1) | (place == 2)))
                yield pa.RecordBatch.from_arrays([batch.column("source").slice(first, end - first), pa.array(top), pa.array(more)],
                                                 ["source", "top", "more"])

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, lightly pulled towards zero; none but the first is negative, so more evidence never lowers a score."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = np.array([0.0, 0.05, 2.0][:len(beta)])  # where one word is enough, others are not needed
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-6), x.T @ (y - p) - pull * beta)
        beta += np.clip(step, -2, 2)
    if (beta[1:] < 0).any():  # fit again without what would count against toxicity
        held = np.append(True, beta[1:] >= 0)
        beta = np.zeros(len(beta))
        beta[held] = _logistic(x[:, held][:, 1:], y)
    return beta


class ToxicityModel:
    """Costs of characters, weights of words and the coefficients that turn them into a score."""

    def __init__(self, costs, weights, beta):
        self.costs, self.weights, self.beta = costs, weights, beta


def _weighed(docs: DataFrame, costs: np.ndarray, weights: dict[str, float], text_col: str) -> DataFrame:
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("source"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(tidy(_weigh(costs, weights)), rows.select("source").schema.add("top", "double").add("more", "double"))


def _word_weights(counts: DataFrame, sizes: dict[tuple[int, int], int], halves: tuple[int, ...]) -> dict[str, float]:
    """Log of how much likelier a toxic document holds each word, less for rare words."""
    clean, toxic = (sum(sizes.get((half, label), 0) for half in halves) for label in (0, 1))
    if not clean or not toxic:
        return {}
    held = [sum((F.col(f"n{half}{label}") for half in halves), F.lit(0)) for label in (0, 1)]
    odds = F.log((held[1] / F.lit(toxic) + F.lit(0.5 / toxic)) / (held[0] / F.lit(clean) + F.lit(1.5 / toxic)))
    found = (counts.where(held[1] >= 2).select("feature", odds.alias("weight")).where("weight > 0.3").collect())
    return {r["feature"]: r["weight"] for r in found}


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = 16_000) -> ToxicityModel:
    """Learn from all texts of ``docs`` (doc_id, text), and the ``labels`` (doc_id, label 0 or 1) of some.

    The character model counts every text. The classifier is fitted on at most ``sample``
    labelled rows, chosen by a hash of their id, which also bounds the words that get a weight. The
    score's coefficients come from each half of the sample under the weights of the other half. Rows without text or label
    are left out; without labels of both kinds, every document scores one half.
    """
    costs = learn_characters(docs)
    draw = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(draw).limit(sample))
    # The sample's limit also bounds what is broadcast.
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("half", F.pmod(draw, F.lit(2))))
    rows = write_table(rows, "labelled")
    sizes = {(r["half"], r["label"]): r["count"] for r in rows.groupBy("half", "label").count().collect()}
    columns = ["n00", "n01", "n10", "n11"]
    counts = write_table(rows.select("text", (2 * F.col("half") + F.col("label")).cast("int").alias("kind"))
                         .mapInArrow(tidy(_count_features(costs)), "feature string, " + ", ".join(f"{c} long" for c in columns))
                         .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).where("n01 + n11 >= 2"), "word-counts")
    tried = []
    for half in (0, 1):
        weights = _word_weights(counts, sizes, (1 - half,))
        tried.append(_weighed(rows.where(F.col("half") == half), costs, weights, "text").select("source.label", "top", "more"))
    tried = tried[0].union(tried[1]).toPandas()
    if tried["label"].nunique() < 2:
        return ToxicityModel(costs, {}, np.zeros(3))
    return ToxicityModel(costs, _word_weights(counts, sizes, (0, 1)), _logistic(tried[["top", "more"]].to_numpy(), tried["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Each row of ``docs`` in ``source``, with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null, empty and blank texts get the score of a text without any toxic word. Repeated rows score alike; columns
    other than the text are carried along unread.
    """
    a, b, c = (float(x) for x in model.beta)
    score = 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("top") + F.lit(c) * F.col("more"))))
    return (_weighed(docs, model.costs, model.weights, text_col).withColumn("score", score)
            .select("source", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def _model(docs: DataFrame, spark: SparkSession, sf_dir: str) -> ToxicityModel:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    known = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 != 1, F.lit(False))
    return learn_toxicity(docs, labels.where(known))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them; the others are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("source.doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_toxicity(docs, _model(docs, spark, sf_dir)).select("source.doc_id", held_out.alias("held_out"), "score", "predicted")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the rows that score as toxic."""
    return score_toxicity(docs, _model(docs, spark, sf_dir)).where("predicted = 0").select("source.*")
