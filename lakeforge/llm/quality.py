"""Quality of documents by how well a model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney bigram model. Spark counts the
word pairs of all trusted texts; the discounts follow from the counts of counts.
The model grows with the trusted texts, so it stays a table dealt out by hash, and
the documents' words and pairs travel to it. Two helpers of fixed size spare most of them the way:
the values of the most frequent keys, and a filter that tells which keys the model lacks.
What travels would take more disk than the documents, so pairs and documents are treated in ``TURNS`` turns.
A document is kept if its perplexity is within the range of trusted documents of its language.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from lakeforge.llm.text_batches import LOWER, mix, running_hash, slices, span_hash, word_spans
from lakeforge.llm.work_tables import partitions, temporary_table, write_in_turn

START = np.uint64(1)
SLICE = 4 << 20
TURNS = 4  # so many parts of the pairs, and of the documents, are on their way one after the other
FREQUENT = 1 << 19  # at most so many keys have values that every task knows
FILTER_BITS = 1 << 27  # a fuller filter only lets more unknown keys through, which add nothing


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name of the word before, name of the word, words per row)."""
    data = LOWER[data]
    starts, ends, counts = word_spans(data, offsets)
    names = span_hash(running_hash(data), starts, ends)
    before = np.roll(names, 1)
    before[(np.cumsum(counts) - counts)[counts > 0]] = START
    return before, names, counts


def _keys(kind: int, names: np.ndarray) -> np.ndarray:
    return mix(names + np.uint64(kind))


NO_KEYS, NO_VALUES = np.zeros(1, np.uint64), np.zeros(1)
# What a key stands for: a word, a word and the context it gives to the next one, or a context alone.
WORD, BOTH, CONTEXT = 1, 2, 3


def _pair_keys(before: np.ndarray, names: np.ndarray) -> np.ndarray:
    return mix(before + mix(names))


def _count_pairs(batches):
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text"), SLICE):
            before, names, _ = _pairs(data, offsets)
            _, first, uses = np.unique(_pair_keys(before, names), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(names[first].view(np.int64)), pa.array(uses)], ["before", "word", "uses"])


def _name_keys(batches):
    for batch in batches:
        kind, before, word = (batch.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("kind", "before", "word"))
        keys = np.where(kind == 0, _pair_keys(before, word), mix(word + kind))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("value").cast(pa.float32()), batch.column("uses")], ["key", "value", "uses"])


def learn_pairs(docs: DataFrame, trusted: DataFrame) -> tuple[DataFrame, float] | None:
    """(values, base) from all texts of the ``trusted`` ids; None without any word.

    A word that was never seen has the log probability ``base``. Each row of ``values`` (key, value, uses) is what a
    known word, context or pair adds to it, so a text's log probability is a sum over keys that are looked up one by one.
    """
    rows = docs.where("text is not null").join(trusted.select("doc_id").distinct(), "doc_id").select("text")
    count = lambda texts: texts.mapInArrow(_count_pairs, "before long, word long, uses long").groupBy("before", "word").agg(F.sum("uses").alias("uses"))
    with ExitStack() as stack:
        with temporary_table(rows, "trusted-texts") as texts:
            counts = stack.enter_context(temporary_table(count(texts), "pairs"))
        return _values_of(counts)


def _values_of(counts: DataFrame) -> tuple[DataFrame, float] | None:
    some = counts.agg(*[F.count(F.when(F.col("uses") == k, 1)) for k in (1, 2, 3, 4)], F.count("*"), F.count_distinct("word")).first()
    pairs, words = some[4], some[5]
    if not pairs:
        return None
    some = [max(1, n) for n in some[:4]]
    y = some[0] / (some[0] + 2 * some[1])
    discount = F.lit(None)
    for k in (3, 2, 1):
        held = float(np.clip(k - (k + 1) * y * some[k] / some[k - 1], 0.05 * k, 0.95 * k))
        discount = F.lit(held) if k == 3 else F.when(F.col("uses") == k, held).otherwise(discount)
    # Shorter order: in how many contexts a word stands, with 0.75 of each left for words never seen.
    unseen = 0.75 / pairs
    contexts = counts.groupBy("before").agg(F.sum("uses").alias("total"), (F.sum(discount) / F.sum("uses")).alias("back_off"))
    alone = counts.groupBy("word").agg(((F.count("*") - 0.75) / pairs + unseen).alias("alone"), F.sum("uses").alias("times"))
    names = (alone.select("word", "alone", "times", F.lit(None).cast("double").alias("back_off"), F.lit(None).cast("long").alias("total"))
             .union(contexts.select("before", F.lit(None).cast("double"), F.lit(None).cast("long"), "back_off", "total"))
             .groupBy("word").agg(*[F.max(c).alias(c) for c in ("alone", "times", "back_off", "total")]))
    with temporary_table(names, "words") as known:
        values = [_pair_values(counts, known, discount, turn) for turn in range(TURNS)] + [_word_values(known, unseen)]
        return write_in_turn([x.mapInArrow(_name_keys, "key long, value float, uses long") for x in values], "pair-values"), float(np.log(unseen))


def _pair_values(counts: DataFrame, known: DataFrame, discount: F.Column, turn: int) -> DataFrame:
    """What the pairs of one turn add to the shorter order."""
    chosen = lambda word: F.pmod(F.hash(word), F.lit(TURNS)) == turn
    share = (F.col("uses") - discount) / F.col("total") / F.col("back_off")
    shares = (counts.where(chosen("before")).join(known.where(chosen("word")).select(F.col("word").alias("before"), "total", "back_off"), "before")
              .select("before", "word", "uses", share.alias("share")))
    return (shares.join(known.select("word", "alone"), "word")
            .select(F.lit(0).alias("kind"), "before", "word", F.log1p(F.col("share") / F.col("alone")).alias("value"), "uses"))


def _word_values(known: DataFrame, unseen: float) -> DataFrame:
    """What words add by themselves and as contexts."""
    value, back = F.coalesce(F.log(F.col("alone") / unseen), F.lit(0.0)), F.coalesce(F.log("back_off"), F.lit(0.0))
    single = known.select(F.explode(F.array(
        F.struct(F.lit(WORD).alias("kind"), value.alias("value")),
        F.struct(F.lit(BOTH).alias("kind"), (value + back).alias("value")),
        F.struct(F.lit(CONTEXT).alias("kind"), back.alias("value")))).alias("x"), "word", F.greatest("times", "total").alias("uses"))
    single = single.where((F.col("x.kind") != CONTEXT) | (F.col("word") == int(START)))  # only a text's start is a context alone
    return single.select("x.kind", F.lit(0).cast("long").alias("before"), "word", "x.value", "uses")


def _known_keys(values: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(most frequent keys in order, their values, filter of all keys as bytes); all three of fixed size."""
    # Steps of use, eight to each doubling: from the highest down, as many as fit.
    step = F.floor(F.log2("uses") * 8)
    least, room = float("inf"), FREQUENT
    for row in sorted(values.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    top = values.where(step >= F.lit(least)).select("key", "value").toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1  # buckets and places count from 1
    bits = values.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    with temporary_table(bits, "known-keys") as table:
        for row in table.toLocalIterator():
            known[(row["bucket"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return keys[order], top["value"].to_numpy()[order], known


# A slice of texts is known by a number and has a home part, where what its rows add up to is collected.
PLACE = [StructField("part", IntegerType()), StructField("home", IntegerType()), StructField("slice", LongType())]
PACKED = [*PLACE, *(StructField(name, BinaryType()) for name in ("keys", "times", "rows", "numbers"))]
FOUND = [*PLACE[1:], StructField("numbers", BinaryType()), StructField("logs", BinaryType())]


def _short(keys: np.ndarray, parts: int) -> bytes:
    """What tells keys apart within their part: six bytes each."""
    return (keys // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _whole(data: bytes) -> np.ndarray:
    """The numbers that ``_short`` wrote."""
    keys = np.zeros((len(data) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return keys.view(np.uint64).ravel()


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(order by part and key, first place of each part)."""
    to = (keys % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((keys, to))
    return order, np.searchsorted(to[order], np.arange(parts + 1))


def _deal_values(parts: int, like: pa.Schema):
    def run(batches):
        for batch in batches:
            keys, value = batch.column("key").to_numpy().view(np.uint64), batch.column("value").to_numpy()
            order, bounds = _dealt(keys, parts)
            yield pa.RecordBatch.from_pylist([{"part": k, "keys": _short(keys[order[a:b]], parts), "numbers": value[order[a:b]].tobytes()}
                           for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b], schema=like)

    return run


def _deal_texts(parts: int, like: pa.Schema, helpers: Broadcast | None):
    """Each key of a slice once per part, with the rows that hold it; and the slice's rows themselves.

    Frequent keys are added up here, and keys that the model lacks are left out, as they add nothing.
    """

    def run(batches):
        frequent, added, known = helpers.value if helpers else (NO_KEYS, NO_VALUES, np.zeros(FILTER_BITS // 8, np.uint8))
        if not len(frequent):  # a single key that adds nothing
            frequent, added = NO_KEYS, NO_VALUES
        task, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text"), SLICE):
                before, names, counts = _pairs(data, offsets)
                source, place = batch.slice(first, end - first), {"home": (task + done) % parts, "slice": task << 32 | done}
                done += 1
                row, last = np.repeat(np.arange(end - first), counts), np.zeros(len(names), bool)
                last[np.cumsum(counts)[counts > 0] - 1] = True
                begins = np.flatnonzero(counts)
                keys = np.concatenate([_pair_keys(before, names), np.where(last, _keys(WORD, names), _keys(BOTH, names)),
                                       np.repeat(_keys(CONTEXT, np.array([START])), len(begins))])
                rows = np.concatenate([row, row, begins]).astype(np.uint32)
                bit = keys % np.uint64(FILTER_BITS)
                held = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                keys, rows = keys[held], rows[held]
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                here = frequent[at] == keys
                logs = np.bincount(rows[here], added[at[here]], end - first)
                keys, rows = keys[~here], rows[~here]
                order, bounds = _dealt(keys, parts)
                out = []
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if a < b:
                        held, times = np.unique(keys[order[a:b]], return_counts=True)
                        used, at = np.unique(rows[order[a:b]], return_inverse=True)
                        out.append(place | {"part": k, "keys": _short(held, parts), "times": times.astype(np.uint32).tobytes(),
                                    "rows": at.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32).tobytes(), "numbers": used.tobytes()})
                out += [place | {"part": place["home"], "row": i, "n_words": int(n), "doc_id": d, "lang": x, "log": float(v)}
                        for i, (n, v, d, x) in enumerate(zip(counts, logs, source.column("doc_id").to_pylist(), source.column("lang").to_pylist()))]
                yield pa.RecordBatch.from_pylist(out, schema=like)

    return run


def _look_up(like: pa.Schema):
    """Per slice: what this part's keys add to its rows, packed; the rows themselves pass."""

    def run(batches):
        values, asked = [], []
        for batch in batches:
            rows = batch.filter(pc.is_valid(batch.column("row")))
            yield pa.RecordBatch.from_arrays([rows.column(f.name) if f.name in rows.schema.names else pa.nulls(len(rows), f.type) for f in like], schema=like)
            for x in batch.filter(pc.is_null(batch.column("row"))).select([f.name for f in PACKED]).to_pylist():
                (values if x["times"] is None else asked).append(x)
        keys = _whole(b"".join(x["keys"] for x in values))
        value = np.frombuffer(b"".join(x["numbers"] for x in values), np.float32).astype(float)
        order = np.argsort(keys)
        keys, value = keys[order], value[order]
        for x in asked if len(keys) else []:
            held, times = _whole(x["keys"]), np.frombuffer(x["times"], np.uint32)
            rows = np.frombuffer(x["rows"], np.uint16 if len(x["rows"]) == 2 * times.sum() else np.uint32)
            at = np.minimum(np.searchsorted(keys, held), len(keys) - 1)
            sums = np.bincount(rows, np.repeat(np.where(keys[at] == held, value[at], 0.0), times), len(x["numbers"]) // 4)
            yield pa.RecordBatch.from_pylist([{"home": x["home"], "slice": x["slice"], "numbers": x["numbers"], "logs": sums.tobytes()}], schema=like)

    return run


def _add_up(like: pa.Schema):
    """The rows of a home part, with what all parts found for them."""

    def run(batches):
        rows, found = [], defaultdict(list)
        for batch in batches:
            is_row = pc.is_valid(batch.column("row"))
            rows.append(batch.filter(is_row).select(["slice", "row", *like.names]))
            for x in batch.filter(pc.invert(is_row)).select(["slice", "numbers", "logs"]).to_pylist():
                found[x["slice"]].append((np.frombuffer(x["numbers"], np.uint32), np.frombuffer(x["logs"])))
        sums = {k: np.bincount(*(np.concatenate(x) for x in zip(*parts))) for k, parts in found.items()}
        for batch in rows:
            of, row, log = (batch.column(c).to_numpy() for c in ("slice", "row", "log"))
            log = log.copy()
            for k in np.unique(of).tolist():
                at = np.flatnonzero((of == k) & (row < len(sums.get(k, ()))))
                if len(at):
                    log[at] += sums[k][row[at]]
            yield pa.RecordBatch.from_arrays([pa.array(log) if name == "log" else batch.column(name) for name in like.names], schema=like)

    return run


def with_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, n_words, perplexity) per row of ``docs``; the perplexity is null without words or trusted text.

    ``docs`` is read once to learn and once per turn, so it must give the same rows each time.
    """
    spark = docs.sparkSession
    model = learn_pairs(docs.select("doc_id", "text"), trusted)
    parts = partitions(spark)
    rows = docs.select("doc_id", "lang", F.col("text").cast("string").alias("text"))
    scored = StructType([StructField("n_words", LongType()), *rows.select("doc_id", "lang").schema, StructField("log", DoubleType())])
    row = [StructField("row", IntegerType()), *scored]
    packed, found = StructType([*PACKED, *row]), StructType([*FOUND, *row])
    helpers = spark.sparkContext.broadcast(_known_keys(model[0])) if model else None
    value = F.exp(-(F.col("log") / F.col("n_words") + F.lit(model[1]))) if model else F.lit(None).cast("double")

    def score(some: DataFrame) -> DataFrame:
        dealt = some.mapInArrow(_deal_texts(parts, to_arrow_schema(packed), helpers), packed)
        if model:
            dealt = dealt.union(model[0].mapInArrow(_deal_values(parts, to_arrow_schema(packed)), packed))
        sums = dealt.repartitionById(parts, "part").mapInArrow(_look_up(to_arrow_schema(found)), found)
        return (sums.repartitionById(parts, "home").mapInArrow(_add_up(to_arrow_schema(scored)), scored)
                .select("doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, value).alias("perplexity")))

    return write_in_turn([score(rows.where(F.pmod(F.hash("doc_id"), F.lit(TURNS)) == turn)) for turn in range(TURNS)], "perplexity")


def classify_quality(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.995) -> DataFrame:
    """(doc_id, n_words, perplexity, limit, keep) for every row of ``docs`` (doc_id, text, lang).

    ``trusted`` names trusted documents (doc_id). ``limit`` is the ``quantile`` of the perplexity of
    a language's trusted documents; languages without any take that of all trusted documents. A document above its limit
    isn't kept, nor is one without words. Without trusted text everything with words is kept.
    Rows may repeat, and null languages form a group of their own.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct()
    # Half of the trusted documents teach the model and the others set the limits, as known texts look better than new ones.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    scored = with_perplexity(docs, chosen.where(half == 0))
    known = scored.join(chosen.where(half == 1), "doc_id").where("perplexity is not null")
    # Percentiles of the logarithm come from a mergeable summary, so no group has to meet in one task.
    limits = known.rollup("lang").agg(F.exp(F.percentile_approx(F.log("perplexity"), quantile, 10_000)).alias("limit"), F.grouping("lang").alias("overall")).collect()
    limit = F.lit(next((r["limit"] for r in limits if r["overall"] and r["limit"] is not None), float("inf")))
    for row in (r for r in limits if not r["overall"]):
        limit = F.when(F.col("lang").eqNullSafe(F.lit(row["lang"]).cast("string")), F.lit(row["limit"])).otherwise(limit)
    return scored.select("doc_id", "n_words", "perplexity", limit.alias("limit"),
                         ((F.col("n_words") > 0) & F.coalesce(F.col("perplexity") <= limit, F.lit(True))).alias("keep"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document reads like the trusted ones of its language, those labelled as good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where("quality = 1"))
