"""Steps of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_steps_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 300, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("long text "), 10_000).alias("text"))
    try:
        corpus_pipeline.cut_repeated_passages(spark, texts, "")
        assert max(row[0] for row in texts.mapInArrow(sizes, "bytes long").collect()) < 5 << 20
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
