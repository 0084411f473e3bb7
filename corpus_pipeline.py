"""Cleaning of a document corpus, step by step, down to token ids.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns the documents it
keeps; the last returns their pieces. Every step's result is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.llm.decontamination import without_leaks
from lakeforge.llm.jaccard_join import one_per_group
from lakeforge.llm.repeated_passages import without_repeats
from lakeforge.llm.sampled_pieces import encode_documents
from lakeforge.llm.toxicity import without_toxic
from lakeforge.llm.work_tables import write_table


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python a few megabytes at a time, unless it has a size of its own.

    By default a batch holds up to 64 MB, which each task keeps several times over: on both sides of the pipe, and as copies.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    _bound_batches(spark)
    return without_toxic(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _bound_batches(spark)
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that an earlier document holds out of the texts."""
    _bound_batches(spark)
    return without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    _bound_batches(spark)
    return without_leaks(spark, docs, sf_dir)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into vocabulary pieces."""
    _bound_batches(spark)
    return encode_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", cut_repeated_passages),
          ("benchmark leaks", drop_benchmark_leaks), ("pieces", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
