"""Word frequencies over the lines of text files.

Two tokenizers are offered: ``whitespace`` keeps case and punctuation and
splits only at space, tab, line feed, carriage return and form feed;
``letters`` lower-cases each line and keeps runs of a-z. The jobs write the
counts as text (``word<TAB>n`` by word bytes, or ``('word', n)`` by count).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import words as W
from lakeforge.operators.partitioning import spread
from lakeforge.session import new_work_dir
from lakeforge.sinks.files import read_counts_text, write_counts_text
from lakeforge.sources.tables import read_table

LINES = "text_lines"


@dataclass
class WordCountReport:
    """What a word-count job wrote and reported."""
    output_path: str
    counts: DataFrame
    figures: dict = field(default_factory=dict)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, LINES).select("value"))


def raw_word_count_job(lines: DataFrame, output_path: str) -> WordCountReport:
    """Whitespace-token counts written as word<TAB>count lines in word byte order.

    The counts are returned as computed, not read back: readers of text drop a U+FEFF at the start of a file.
    """
    counts = W.word_counts(lines, "whitespace")
    write_counts_text(counts, output_path, style="tab", order=[F.asc("word")])
    return WordCountReport(output_path, counts)


def normalized_word_count_job(lines: DataFrame, output_path: str,
                              top_k: int = 10) -> WordCountReport:
    """Letter-token counts written as ('word', count) lines by count descending.

    Reports total lines, total words, distinct words and the numbered top words,
    computed from the written output so the text is tokenized once.
    """
    counts = W.word_counts(lines, "letters")
    write_counts_text(counts, output_path, style="tuple",
                      order=[F.desc("count"), F.asc("word")])
    written = read_counts_text(lines.sparkSession, output_path, style="tuple")
    totals = written.agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct"))
    figures = totals.first().asDict()
    figures["lines"] = lines.count()
    figures["top"] = [tuple(r) for r in W.numbered_top_words(written, top_k).collect()]
    print(f"lines: {figures['lines']}  words: {figures['words']}  distinct: {figures['distinct']}")
    for pos, word, n in figures["top"]:
        print(f"{pos}. {word}: {n}")
    return WordCountReport(output_path, written, figures)


def word_count_raw(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each whitespace token, case and punctuation kept."""
    return W.word_counts(_lines(spark, root), "whitespace")


def word_count_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased run of ASCII letters."""
    return W.word_counts(_lines(spark, root), "letters")


def top_words_raw(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent whitespace tokens."""
    return W.top_words(W.word_counts(_lines(spark, root), "whitespace"), 20)


def top_words_normalized(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent letter words, numbered from 1."""
    return W.numbered_top_words(W.word_counts(_lines(spark, root), "letters"), 10)


def corpus_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, tokens and distinct tokens under each tokenizer."""
    return W.corpus_totals(_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top 20 whitespace tokens from bounded per-task summaries."""
    return W.approx_top_words(_lines(spark, root), k=20, relative_error=0.001)


def raw_word_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the raw word-count job into a fresh shared folder; return what it wrote."""
    out = new_work_dir(spark, "raw_word_count") + "/counts"
    return raw_word_count_job(_lines(spark, root), out).counts


def normalized_word_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the normalized word-count job into a fresh shared folder; return what it wrote."""
    out = new_work_dir(spark, "normalized_word_count") + "/counts"
    return normalized_word_count_job(_lines(spark, root), out).counts


# Expected-result SQL for the word queries (DuckDB regular expressions).
WORD_COUNT_RAW_SQL = r"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = r"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_RAW_SQL = r"""
SELECT word, CAST(COUNT(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
ORDER BY count DESC, word
LIMIT 20
"""

TOP_WORDS_NORMALIZED_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS posicao, word, count
FROM (
  SELECT word, CAST(COUNT(*) AS BIGINT) AS count
  FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM text_lines)
  GROUP BY word
  ORDER BY count DESC, word
  LIMIT 10
)
"""

CORPUS_TOTALS_SQL = r"""
WITH ws AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS w FROM text_lines),
     lt AS (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS w FROM text_lines)
SELECT 'whitespace' AS tokenizer, (SELECT CAST(COUNT(*) AS BIGINT) FROM text_lines) AS lines,
       CAST(COUNT(*) AS BIGINT) AS tokens, CAST(COUNT(DISTINCT w) AS BIGINT) AS distinct_tokens
FROM ws
UNION ALL
SELECT 'letters', (SELECT CAST(COUNT(*) AS BIGINT) FROM text_lines),
       CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT w) AS BIGINT)
FROM lt
"""
