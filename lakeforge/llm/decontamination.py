"""Benchmark items inside training documents: MinHash search, then exact containment.

A short item inside a long document is all but invisible to a similarity of whole
texts, so the search asks how much of the *item* the document holds. An item's sketch
is made of its shingles with the smallest hashes. The sketch's size depends on
the item's: a document with enough of an item's ``n`` shingles can't miss all of any
``n - needed + 1`` of them, so sketches of that size find every such document. An item
too short for a shingle is one itself, looked for among the documents' runs of as many words.

Everything here is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), "[\\x20\\x09-\\x0D]+"), "")


def with_shingles(texts: DataFrame, text: Column, *widths: int) -> DataFrame:
    """``texts`` with ``shingles``, the hashes of all runs of as many words as one of ``widths`` says."""
    # As the output of a generator, the words are computed once, not again for each shingle.
    named = texts.withColumn("words", F.explode(F.array(F.transform(words_of(text), lambda word: F.xxhash64(word)))))

    def runs(width: int) -> Column:
        starts = F.slice("words", 1, F.greatest(F.size("words") - (width - 1), F.lit(0)))
        return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get("words", at + k) for k in range(1, width)]))

    return named.withColumn("shingles", F.concat(*map(runs, widths)) if len(widths) > 1 else runs(*widths)).drop("words")


def contained_items(docs: DataFrame, items: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_found) for each item of which a document holds ``percent`` of the shingles or more.

    ``docs`` has doc_id and text, ``items`` item_id and text. Words are runs of characters other than ASCII white
    space, with A-Z in lower case. An item of fewer than ``width`` words is found where all its words
    stand in a row. Null or empty texts and rows without an id are never found.
    Rows that share an id count as one text. Items with equal texts are all found.
    """
    known = items.where("item_id is not null").select("item_id", "text")
    size = F.size(words_of(F.col("text")))
    short = sorted(r["size"] for r in known.select(size.alias("size")).where(F.col("size").between(1, width - 1)).distinct().collect())
    item = with_shingles(known.where(size >= width), F.col("text"), width)
    for n in short:
        item = item.union(with_shingles(known.where(size == n), F.col("text"), n))
    item = item.select("item_id", F.explode("shingles").alias("shingle")).distinct()
    by_item = Window.partitionBy("item_id")
    # Shingles of few items first, so that a phrase common to many items is in no sketch that can do without it.
    common = item.groupBy("shingle").agg(F.count("*").alias("items"))
    item = (item.join(common, "shingle").withColumn("n_shingles", F.count("*").over(by_item))
            .withColumn("place", F.row_number().over(by_item.orderBy("items", "shingle")))
            .withColumn("needed", F.ceil(F.col("n_shingles") * percent / 100))
            .select("item_id", "shingle", "n_shingles", "needed", (F.col("place") <= F.col("n_shingles") - F.col("needed") + 1).alias("in_sketch")))

    # Of each document, only the shingles that some item has go on.
    held = (with_shingles(docs.where("doc_id is not null").select("doc_id", "text"), F.col("text"), width, *short)
            .select("doc_id", F.explode("shingles").alias("shingle"))
            .join(item.select("shingle").distinct(), "shingle", "left_semi").distinct())
    candidates = held.join(item.where("in_sketch"), "shingle").select("doc_id", "item_id").distinct()
    found = candidates.join(item, "item_id").join(held, ["doc_id", "shingle"])
    return (found.groupBy("doc_id", "item_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("needed").alias("needed"),
                                                   F.count("*").alias("n_found"))
            .where("n_found >= needed").drop("needed"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that the documents hold, wholly or for the most part."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
