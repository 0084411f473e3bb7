"""Word counts over lines of text, under either tokenizer.

Counting explodes each line's tokens and aggregates with a partial count per
task before the shuffle, so a very frequent word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import TOKENIZERS


def tokens(lines: DataFrame, tokenizer: str, text: str = "value") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return lines.select(F.explode(TOKENIZERS[tokenizer](F.col(text))).alias("word"))


def word_counts(lines: DataFrame, tokenizer: str, text: str = "value") -> DataFrame:
    """One row per distinct token: ``word``, ``count``."""
    return (tokens(lines, tokenizer, text).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, by count descending then word bytes ascending."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def numbered_top_words(counts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` words numbered from 1 in ``posicao``.

    The limit is applied first, so the numbering window sees only ``k`` rows.
    """
    top = top_words(counts, k)
    order = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("posicao"),
                      "word", "count")


def corpus_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines, token occurrences and distinct tokens under each tokenizer.

    One scan and one shuffle serve both tokenizers: every line also emits a
    null marker per tokenizer, so the marker's count is the line count.
    """
    per_line = lines.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("tokenizer"),
                 F.concat(fn(F.col(text)), F.array(F.lit(None).cast("string")))
                 .alias("tokens"))
        for name, fn in TOKENIZERS.items()])))
    per_word = (per_line.select("tokenizer", F.explode("tokens").alias("word"))
                .groupBy("tokenizer", "word").agg(F.count(F.lit(1)).alias("n")))
    is_marker = F.col("word").isNull()
    names = lines.sparkSession.createDataFrame([(name,) for name in TOKENIZERS], "tokenizer string")
    totals = (per_word.groupBy("tokenizer").agg(
        F.sum(F.when(is_marker, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("lines"),
        F.sum(F.when(~is_marker, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("tokens"),
        F.count_if(~is_marker).cast("bigint").alias("distinct_tokens")))
    # An empty corpus has totals too.
    return names.join(totals, "tokenizer", "left").fillna(0)


def approx_top_words(lines: DataFrame, k: int = 20, relative_error: float = 0.001,
                     tokenizer: str = "whitespace", text: str = "value") -> DataFrame:
    """Approximate ``k`` most frequent tokens with counts within ``relative_error`` x N.

    The sketch behind ``approx_top_k`` keeps a fixed number of counters, whatever the number of tokens.
    """
    counters = max(k, int(10 / relative_error))
    found = tokens(lines, tokenizer, text).agg(F.expr(f"approx_top_k(word, {k}, {counters})").alias("top"))
    return (found.select(F.inline("top")).toDF("word", "estimated_count")
            .select("word", F.col("estimated_count").cast("bigint").alias("estimated_count"))
            .orderBy(F.desc("estimated_count"), F.asc("word")).limit(k))
