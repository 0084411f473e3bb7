"""Each operator on small rows made up for the tests, against brute force, exact round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeforge.llm import (byte_model, decontamination, jaccard_join, language_id, metric_search, quality, repeated_passages,
                           sampled_pieces, token_files, toxicity)
from lakeforge.llm.pieces import vocabulary

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, lang string, id long, part int"


def prose(seed: int, words: int, stock: str = "alpha beta gamma delta omega sigma kappa lambda") -> str:
    """Invented text."""
    draw = np.random.default_rng(seed)
    return " ".join(f"{draw.choice(stock.split())}{draw.integers(60)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Odd rows: null and empty texts, copies, near copies, a repeated row, a null id, a long text and clashing column names."""
    long, shared = prose(1, 4000), prose(2, 40)
    near = prose(3, 80)
    rows = [(1, prose(4, 60)), (2, None), (3, ""), (4, " \t\n"), (5, near), (6, near.upper()), (7, near + " end"), (8, "few words"), (9, "Few  words"),
            (10, long), (11, shared + " " + prose(5, 30)), (12, prose(6, 30) + " " + shared), (12, prose(6, 30) + " " + shared), (None, shared),
            (14, "é" * 120), (15, "ü" + "é" * 120), (16, "ab" * 200), (17, "x" + "ab" * 90 + "y"), (18, "a b  c　 d <|end|>  ")]
    return [(i, t, "s", "en", 7, 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_jaccard_groups_equal_brute_force(docs, texts):
    rows = {i: t for i, t, *_ in texts if i is not None}
    sets = {}
    for i, text in rows.items():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard_join.jaccard_components(docs).collect()
    assert len(got) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), group[i]) for i in sets}
    assert [(r.n_shingles > 0, r.component_id) for r in got if r.doc_id is None] == [(True, None)]


def test_repeated_passages_equal_brute_force(docs, texts):
    last = 2**63
    rows = [(last if i is None else i, (t or "").encode()) for i, t, *_ in texts]
    first = {}
    for i, b in sorted(rows):
        for q in range(len(b) - 49):
            first.setdefault(b[q:q + 50], i)
    expected = []
    for i, b in rows:
        gone = bytearray(len(b))
        for q in range(len(b) - 49):
            if first[b[q:q + 50]] < i:
                gone[q:q + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((-1 if i == last else i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(docs).collect()
    assert sorted((-1 if r.source.doc_id is None else r.source.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                  for r in got) == sorted(expected)
    assert repeated_passages.without_repeats(docs).columns == docs.columns


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer, start, expected = Tokenizer.from_file(BYTES), 0, []
    for i, text in sorted(((i, t or "") for i, t, *_ in texts), key=lambda x: (x[0] is not None, x[0] or 0)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_files.token_positions(token_files.encode_corpus(docs, BYTES)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_packing_of_any_ids():
    draw = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 5000):
        ids = draw.integers(0, 2**63, n, dtype=np.uint64) >> draw.integers(0, 63, n).astype(np.uint64)
        words, blocks, escapes = token_files.pack(ids)
        assert np.array_equal(token_files.unpack(words, escapes), ids)
        for k in range(len(blocks)):
            assert np.array_equal(token_files.unpack_block(words, blocks, escapes, k), ids[256 * k:256 * k + 256])


def test_benchmark_items_are_found(spark, docs, texts):
    near = texts[4][1]
    items = spark.createDataFrame([(1, near), (2, " ".join(near.split()[:40] + ["other"] * 3)), (3, prose(99, 30)), (4, None), (5, "two words"), (None, near)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(d, i) for d in (5, 6, 7) for i in (1, 2)}


def test_short_benchmark_items_are_found(spark):
    rows = [(1, "the Capital of  France is known"), (2, "capital France of the"), (3, "of France"), (4, "france"), (5, None)]
    items = [(1, "capital of france"), (2, "of france"), (3, "France"), (4, ""), (5, "the capital of france is")]
    found = decontamination.contained_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 3), (3, 2), (3, 3), (4, 3)}


def test_top_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-40, 40, (700, 6))
    vectors[100:400] = vectors[100]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (None, [1] * 6), (900, None), (901, [None] * 6)], "vec_id long, v array<long>")
    got = metric_search.top_inner_products(frame, frame.where("vec_id % 20 = 0"), 20).collect()
    expected = []
    for q in range(0, 700, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:20]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert metric_search.top_inner_products(frame.limit(0), frame.limit(0)).count() == 0


def test_text_scores(docs, texts):
    got = byte_model.text_scores(docs.withColumn("learn", F.col("doc_id") % 2 == 0), "learn").collect()
    tokens = lambda t: words_of(t) + ["\n"]
    known = Counter(w for i, t, *_ in texts if i is not None and i % 2 == 0 for w in tokens(t))
    total = sum(known.values())
    base = lambda t: sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in tokens(t))
    key = lambda r: (r[0] is not None, r[0] or 0)
    expected = sorted(((i, len(tokens(t)), sum(known[w] > 0 for w in tokens(t)), total, base(t)) for i, t, *_ in texts), key=key)
    for row, wanted in zip(sorted(got, key=key), expected, strict=True):
        assert tuple(row)[:4] == wanted[:4] and row.base_score == pytest.approx(wanted[4])
        assert row.score < 0


def test_next_byte_probabilities_sum_to_one(spark):
    """A context's continuations, seen or not, share the whole probability."""
    words, counts = [b"tree", b"trees", b"trap", b"tro"], np.array([5, 2, 1, 0])
    trie = byte_model.Trie([b"tre" + bytes([b]) for b in range(33, 256)] + words[:1], np.array([0] * 223 + [5]), 3, 4)
    lower = np.full(len(trie.data), 1 / 223)
    scores = trie.scores(np.full(byte_model.LEVELS * 64, 0.2), lower)
    assert sum(10 ** s for s in scores[:-1]) == pytest.approx(1)
    assert len(words) == len(counts)


def test_languages(spark, docs):
    stock = {"en": "the of and with house river stone", "de": "der und mit nicht haus fluss stein", "fr": "le et avec dans maison fleuve pierre"}
    rows = spark.createDataFrame([(k, prose(k, 30, s), lang) for k in range(30) for lang, s in stock.items()], "doc_id long, text string, lang string")
    model = language_id.learn_languages(rows.where("doc_id < 20"), PIECES)
    held = language_id.identify_languages(rows.where("doc_id >= 20"), model, PIECES).collect()
    assert all(r.lang_pred == r.source.lang and 0 <= r.score <= 1 for r in held)
    odd = {r.source.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model, PIECES).collect()}
    assert odd[2] == odd[3] == odd[4] == "und" and odd[5] != "und"
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.learn_languages(rows.limit(0), PIECES), PIECES).collect()} == {"und"}


def test_toxicity_of_disguised_words(spark, docs):
    # Texts and insults made up for the test.
    plain = "we walk along the river and look at idle boats under a quiet sky"
    rows = [(k, prose(k, 20, plain) + (" you idiot" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(labelled, labelled)
    cases = spark.createDataFrame([(1, plain + " 1d10t"), (2, plain + " i d i o t"), (3, plain + " idiooooot"), (4, plain), (5, None), (6, "")], "doc_id long, text string")
    got = {r.source.doc_id: r for r in toxicity.score_toxicity(cases, model).collect()}
    assert [got[k].predicted for k in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labelled.limit(0))).where("score != 0.5").count() == 0


def test_toxicity_of_thoroughly_disguised_words(spark):
    # Texts and insults made up for the test.
    plain = "we walk along the river and look at idle boats under a quiet sky in class 55 or 1700 as this is it"
    rude = ["idiot", "shit", "ass"]
    rows = [(k, re.sub("[0-9]+", "", prose(k, 30, plain)) + (f" you {rude[k // 4 % 3]}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(labelled, labelled)
    insults = ["1d107", "!d!07", "iiddiioott", "you are an i d i o t.", "y o u i d i o t", "5h17", "$h!7", "a55", "a$$", "a s s"]
    cases = spark.createDataFrame([(f"{plain} {x}",) for x in [*insults, "", "b o a t", "455", "look!"]], "text string")
    got = {r.source.text.removeprefix(plain).strip(): r.predicted for r in toxicity.score_toxicity(cases, model).collect()}
    assert got == dict.fromkeys(insults, 1) | {"": 0, "b o a t": 0, "455": 0, "look!": 0}


def test_quality_keeps_trusted_prose(spark, docs):
    rows = spark.createDataFrame([(k, prose(k, 60) if k < 300 else prose(k, 60, "zx qj vw kk"), "en") for k in range(330)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.keep for r in quality.classify_quality(rows, rows.where("doc_id < 200")).collect()}
    assert sum(got[k] for k in range(200, 300)) >= 95 and not any(got[k] for k in range(300, 330))
    odd = quality.classify_quality(docs, docs.where("doc_id = 5")).collect()
    assert len(odd) == docs.count() and not any(r.keep for r in odd if r.n_words == 0)


def test_quality_answers_a_slice_of_texts_with_one_row_per_part():
    row = StructField("row", IntegerType())
    keys = np.arange(300, dtype=np.uint64)
    value = {"part": 0, "keys": quality._short(keys, 1), "numbers": np.full(300, 0.5, np.float32).tobytes()}
    asked = {"part": 0, "home": 2, "slice": 7, "keys": quality._short(keys, 1), "times": np.ones(300, np.uint32).tobytes(),
             "rows": np.repeat(np.arange(100, dtype=np.uint16), 3).tobytes(), "numbers": np.arange(100, dtype=np.uint32).tobytes()}
    batch = pa.RecordBatch.from_pylist([asked, value], schema=to_arrow_schema(StructType([*quality.PACKED, row])))
    got = [x for b in quality._look_up(to_arrow_schema(StructType([*quality.FOUND, row])))([batch]) for x in b.to_pylist()]
    assert len(got) == 1 and (got[0]["home"], got[0]["slice"]) == (2, 7)
    assert np.frombuffer(got[0]["logs"]).tolist() == [1.5] * 100


def test_quality_limit_of_languages_without_trusted_text(spark):
    """A small language with odd trusted texts doesn't loosen the limit of others."""
    odd = "zx qj vw kk"
    rows = [(k, prose(k, 60), "en") for k in range(400)] + [(k, prose(k, 60, odd), "small") for k in range(400, 410)]
    rows += [(500, prose(500, 60), "new"), (501, prose(501, 60, "yy rr pp"), "new")]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.classify_quality(rows, rows.where("doc_id < 410"), quantile=0.9).collect()}
    assert got[400].limit > 2 * got[500].limit
    assert got[500].limit == pytest.approx(got[0].limit, rel=0.2)


def test_quality_counts_all_trusted_text(spark):
    """Perplexities equal those of a bigram model in plain Python, counted from more than 4,000 texts."""
    texts = [prose(k, 6) for k in range(5000)] + ["alpha1 unheard", "unheard", ""]
    rows = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.with_perplexity(rows, rows.where("doc_id < 4500")).collect()}
    pairs_of = lambda t: list(zip(["", *t.split()], t.split()))
    uses = Counter(p for t in texts[:4500] for p in pairs_of(t))
    some = [sum(n == k for n in uses.values()) for k in range(5)]
    y = some[1] / (some[1] + 2 * some[2])
    held = {k: min(0.95 * k, max(0.05 * k, k - (k + 1) * y * some[k + 1] / some[k])) for k in (1, 2, 3)}
    total, left, spread = Counter(), Counter(), Counter(w for _, w in uses)
    for (b, _), n in uses.items():
        total[b] += n
        left[b] += held[min(n, 3)]

    def chance(b, w):
        alone = (max(0, spread[w] - 0.75) + 0.75) / len(uses)
        n = uses[b, w]
        return (n - held[min(n, 3)] if n else 0) / max(1, total[b]) + (left[b] / total[b] if total[b] else 1) * alone

    for k in [*range(0, 5000, 97), 5000, 5001]:
        found = pairs_of(texts[k])
        assert got[k].n_words == len(found)
        assert got[k].perplexity == pytest.approx(math.exp(-sum(math.log(chance(*p)) for p in found) / len(found)))
    assert len(got) == len(texts) and got[5002].perplexity is None


def test_samples_are_distinct_and_decode(docs, texts):
    got = sampled_pieces.encode_samples(docs, PIECES, k=3).collect()
    voc = vocabulary(PIECES)
    whole = {(i, " " + t if t else "") for i, t, *_ in texts}
    for row in got:
        text = sampled_pieces.decode(voc, np.array(row.ids, np.int64), np.array([len(row.ids)]))[0].tobytes().decode()
        assert (row.doc_id, text) in whole and 0 <= row.inclusion <= 1
    of = [tuple(r.ids) for r in got if r.doc_id == 5]
    assert len(of) == 3 == len(set(of))


def test_samples_follow_the_model():
    """Pairs drawn without replacement occur as often as the probabilities say."""
    voc, n, text = vocabulary(PIECES), 20_000, np.frombuffer(b"the cat", np.uint8)
    drawn, *_ = sampled_pieces.sample_segmentations(voc, np.tile(text, n), np.arange(n + 1) * len(text), sampled_pieces.mix(np.arange(n, dtype=np.uint64)), 2, 1.0)
    first, second = (np.round(path.log_prob, 9) for _, path, _ in drawn)
    for (a, b), times in Counter(zip(first.tolist(), second.tolist())).most_common(3):
        assert times / n == pytest.approx(math.exp(a) * math.exp(b) / (1 - math.exp(a)), abs=0.015)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard_join.jaccard_components(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert token_files.token_positions(token_files.encode_corpus(none, BYTES)).count() == 0
    assert byte_model.text_scores(none.withColumn("learn", F.lit(True)), "learn").count() == 0
    assert sampled_pieces.encode_samples(none, PIECES).count() == 0
    assert decontamination.contained_items(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


ODD_RUNS = ["ሀ" * 15, "ሀለሐመ" * 300, "𒀀𒀁" * 40, "a" * 5000, "漢字仮名交じり文" * 60, "abc" * 700 + " end"]


def test_long_runs_of_unknown_letters_have_segmentations(spark):
    rows = spark.createDataFrame(list(enumerate([*ODD_RUNS, "ordinary words after them"])), "doc_id long, text string")
    voc = vocabulary(PIECES)
    got = sampled_pieces.encode_samples(rows, PIECES, k=2).collect()
    texts = [*ODD_RUNS, "ordinary words after them"]
    assert {r.doc_id for r in got} == set(range(len(texts)))
    for row in got:
        assert math.isfinite(row.log_prob)
        assert sampled_pieces.decode(voc, np.array(row.ids, np.int64), np.array([len(row.ids)]))[0].tobytes().decode() == " " + texts[row.doc_id]


def test_word_probabilities_sum_all_segmentations():
    """The forward sum equals one over plain recursion, also for words beyond the range of floats."""
    voc, draw = vocabulary(PIECES), np.random.default_rng(0)
    weights = draw.random((len(voc.ids) + 1, 2)) * 1e-4
    bytes_ = draw.random((256, 2)) * 1e-5
    weights[-1] = 0
    shares = {t: weights[k] for k, t in enumerate(voc.texts)}

    def plain(word: bytes) -> np.ndarray:
        sums = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            ways = [sums[end - 1] + np.log(bytes_[word[end - 1]])]
            ways += [sums[end - n] + np.log(shares[word[end - n:end]]) for n in range(1, end + 1) if n <= 40 and word[end - n:end] in shares]
            sums.append(np.logaddexp.reduce(ways))
        return sums[-1]

    words = [b"house", "straße".encode(), b"a" * 900, "ሀለ".encode() * 90, b"x"]
    lengths = np.array([len(t) for t in voc.texts] + [0])
    got = language_id.Words(PIECES, words).log_probability(weights * (language_id.SCALE ** lengths)[:, None], bytes_ * language_id.SCALE)
    assert got == pytest.approx(np.array([plain(b" " + w) for w in words]))


def test_languages_of_texts_after_odd_ones(spark):
    stock = {"en": "the of and with house river stone", "fr": "le et avec dans maison fleuve pierre"}
    rows = spark.createDataFrame([(k, prose(k, 30, s), lang) for k in range(20) for lang, s in stock.items()], "doc_id long, text string, lang string")
    names, weights, bytes_ = language_id.learn_languages(rows, PIECES)
    texts = [*ODD_RUNS, "le fleuve et la maison dans la pierre"]
    cases = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    # Bytes that a much larger corpus would hardly ever have left over.
    got = {r.source.doc_id: r for r in language_id.identify_languages(cases, (names, weights, bytes_ * 1e-9), PIECES).collect()}
    assert got[len(ODD_RUNS)].lang_pred == "fr" and all(0 <= r.score <= 1 for r in got.values())


def test_more_text_never_lowers_toxicity(spark):
    # Texts and insults made up for the test.
    rude = ["idiot", "moron", "shit", "arschloch"]
    rows = [(k, prose(k, 20) + (f" you {rude[k // 4 % 4]} and {rude[k // 16 % 4]}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(labelled, labelled)
    base = "look at that idiot by the river"
    texts = [base, " ".join([base] * 50), base + " " + prose(9, 5000), base + " moron", base + " moron shit"]
    scored = {r.source.text: r.score for r in toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    scores = [scored[t] for t in texts]
    assert scores[1] == scores[0] and scores[2] >= scores[0] and scores[0] <= scores[3] <= scores[4]
