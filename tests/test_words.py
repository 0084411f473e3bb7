"""Tokenizers, word counts, top words, corpus totals, the text sinks and the sketch."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import words as W
from lakeforge.plans import words
from lakeforge.sinks.files import read_counts_text, write_counts_text
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

LINES = ["It's red, RED", "", "red\tcafé 42", "  \x0bvt\x0b  ", "a\fb\rc\nd", " nbsp x"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def counts_of(df):
    return {r.word: r["count"] for r in df.collect()}


def test_whitespace_tokens(lines):
    got = counts_of(W.word_counts(lines, "whitespace"))
    want = Counter(t for v in LINES for t in re.findall(r"[^ \t\n\r\f]+", v))
    assert got == dict(want)
    assert got["It's"] == 1 and got["red,"] == 1 and got["\x0bvt\x0b"] == 1
    assert " nbsp" in got


def test_letter_tokens(lines):
    got = counts_of(W.word_counts(lines, "letters"))
    assert got["red"] == 3 and got["it"] == 1 and got["s"] == 1 and got["caf"] == 1
    assert all(re.fullmatch("[a-z]+", w) for w in got)


def test_letter_counts_ignore_case(spark, lines):
    upper = lines.select(F.upper("value").alias("value"))
    assert counts_of(W.word_counts(lines, "letters")) == counts_of(W.word_counts(upper, "letters"))


def test_corpus_totals_laws(spark, lines):
    totals = {r.tokenizer: r for r in W.corpus_totals(lines).collect()}
    for name in ("whitespace", "letters"):
        counts = W.word_counts(lines, name).collect()
        assert totals[name].lines == len(LINES)
        assert totals[name].tokens == sum(r["count"] for r in counts)
        assert totals[name].distinct_tokens == len(counts)


def test_top_words_order_and_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 5), ("z", 5), ("c", 1)],
                                   "word string, count bigint")
    assert [r.word for r in W.top_words(counts, 3).collect()] == ["z", "é", "a"]
    numbered = [tuple(r) for r in W.numbered_top_words(counts, 2).collect()]
    assert numbered == [(1, "z", 5), (2, "é", 5)]


def test_text_sinks_round_trip(spark, lines, scratch_dir):
    counts = W.word_counts(lines, "whitespace")
    write_counts_text(counts, f"{scratch_dir}/tab", style="tab", order=[F.asc("word")])
    back = read_counts_text(spark, f"{scratch_dir}/tab", style="tab")
    assert counts_of(back) == counts_of(counts)
    text = [r.value for r in spark.read.text(f"{scratch_dir}/tab").collect()]
    keys = [t.rsplit("\t", 1)[0].encode() for t in text]
    assert keys == sorted(keys)
    letters = W.word_counts(lines, "letters")
    write_counts_text(letters, f"{scratch_dir}/tuple", style="tuple",
                      order=[F.desc("count"), F.asc("word")])
    first = spark.read.text(f"{scratch_dir}/tuple").first().value
    assert first == "('red', 3)"
    write_counts_text(letters, f"{scratch_dir}/tuple", style="tuple", order=[F.desc("count")])
    assert counts_of(read_counts_text(spark, f"{scratch_dir}/tuple", style="tuple")) == counts_of(letters)


def test_empty_corpus_has_totals(spark):
    rows = W.corpus_totals(spark.createDataFrame([], "value string")).collect()
    assert sorted(tuple(r) for r in rows) == [("letters", 0, 0, 0), ("whitespace", 0, 0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words_guarantee(spark, scale):
    lines = spark.read.parquet(f"{data_root(scale)}/text_lines.parquet")
    exact = W.word_counts(lines, "whitespace").orderBy(F.desc("count"), "word").collect()
    total = sum(r["count"] for r in exact)
    e = 0.001 * total
    t20 = exact[19]["count"]
    true = {r.word: r["count"] for r in exact}
    got = W.approx_top_words(lines, 20, 0.001).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.estimated_count - true[r.word]) <= e
        assert true[r.word] >= t20 - 2 * e
    returned = {r.word for r in got}
    assert all(r.word in returned for r in exact if r["count"] > t20 + 2 * e)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (words.word_count_raw, words.WORD_COUNT_RAW_SQL),
    (words.word_count_normalized, words.WORD_COUNT_NORMALIZED_SQL),
    (words.top_words_raw, words.TOP_WORDS_RAW_SQL),
    (words.top_words_normalized, words.TOP_WORDS_NORMALIZED_SQL),
    (words.corpus_totals, words.CORPUS_TOTALS_SQL),
    (words.raw_word_count_report, words.WORD_COUNT_RAW_SQL),
    (words.normalized_word_count_report, words.WORD_COUNT_NORMALIZED_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_normalized_job_reports(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("value")
    report = words.normalized_word_count_job(lines, f"{scratch_dir}/out")
    assert report.figures["lines"] == lines.count()
    assert [p for p, _, _ in report.figures["top"]] == list(range(1, 11))
    assert report.figures["words"] == sum(r["count"] for r in report.counts.collect())
