"""Landing each sale event once, although the queue may deliver it again.

Every micro-batch is appended as it comes: usable messages, decoded, under
``<path>/arrivals/batch=<id>`` and the others, with body and reason, under
``<path>/dead_letters/batch=<id>``. A batch that is processed again replaces its
own files. :func:`merge_arrivals` then folds the batches that are new since the last
merge into ``<path>/landed``, a versioned table with one row per event id: the
message that reached the broker first, whichever batch brought it. Taking the
earliest of two messages gives the same result in any order and any number of
times, so neither the cut into batches nor a repeated merge makes a difference.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.functions.events import EVENT_FIELDS
from lakeforge.operators.events import decode_messages
from lakeforge.operators.versions import VersionedTable

ARRIVAL_ORDER = ["broker_ts", "msg_partition", "msg_offset"]
ARRIVALS_SCHEMA = ("broker_ts timestamp_ntz, msg_partition int, msg_offset bigint, evento_id string, cliente_id bigint, "
                   "produto_id bigint, categoria string, quantidade int, valor_total double, data_venda timestamp, batch bigint")
DEAD_LETTERS_SCHEMA = ("broker_ts timestamp_ntz, msg_partition int, msg_offset bigint, evento_id string, body string, "
                       "reason string, batch bigint")
MERGED = "merge up to batch "


def unusable_reason() -> F.Column:
    """Why a decoded message can't be landed, or null."""
    return (F.when(~F.col("parse_ok"), "not_json").when(F.col("evento_id").isNull(), "no_evento_id")
            .when(F.col("data_venda").isNull(), "no_data_venda"))


def _append_batch(path: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch, keep=(*ARRIVAL_ORDER, "body")).withColumn("reason", unusable_reason())
        decoded = decoded.withColumn("batch", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows, columns in (("arrivals", F.col("reason").isNull(), EVENT_FIELDS),
                                        ("dead_letters", F.col("reason").isNotNull(), ["evento_id", "body", "reason"])):
                (decoded.where(rows).select(*ARRIVAL_ORDER, *columns, "batch").write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/{name}"))
        finally:
            decoded.unpersist()
    return append


def start_keyed_landing(messages: DataFrame, path: str, checkpoint: str, *, processing_time: str = "30 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Append the message stream to ``path``; the checkpoint keeps its progress for restarts."""
    writer = messages.writeStream.foreachBatch(_append_batch(path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:  # nothing of this kind has arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Every usable message that has arrived, redelivered ones included."""
    return _stored(spark, f"{path}/arrivals", ARRIVALS_SCHEMA)


def dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Messages that can't be landed, with their unchanged body and the reason."""
    return _stored(spark, f"{path}/dead_letters", DEAD_LETTERS_SCHEMA)


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Of the messages that share an ``evento_id``, the one that reached the broker first."""
    columns = [c for c in messages.columns if c != "evento_id"]
    first = messages.groupBy("evento_id").agg(F.min_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("first"))
    return first.select("evento_id", *[F.col(f"first.{c}").alias(c) for c in columns])


def merge_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Fold newly arrived batches into the landed events and return these; without new batches nothing is written."""
    table = VersionedTable(spark, f"{path}/landed")
    last = table.history().orderBy(F.desc("version")).first()
    done = int(last["operation"].removeprefix(MERGED)) if last else -1
    new = arrivals(spark, path).where(F.col("batch") > done)
    newest = new.agg(F.max("batch")).first()[0]
    columns = [*ARRIVAL_ORDER, *EVENT_FIELDS]
    if newest is not None or last is None:
        rows = new.select(*columns) if last is None else new.select(*columns).unionByName(table.read())
        table.commit(first_arrivals(rows).select(*columns), f"{MERGED}{done if newest is None else newest}")
    return table.read()


def message_outcomes(spark: SparkSession, path: str, landed: DataFrame) -> DataFrame:
    """One row per message: landed, a duplicate of a landed one, or a dead letter with its reason."""
    place = ["msg_partition", "msg_offset"]
    winners = landed.select("evento_id", F.struct(*place).alias("winner"))
    usable = arrivals(spark, path).select(*place, "evento_id").distinct().join(winners, "evento_id")
    outcome = F.when(F.struct(*place) == F.col("winner"), "landed").otherwise("duplicate")
    return (usable.select(*place, "evento_id", outcome.alias("outcome"), F.lit(None).cast("string").alias("reason"))
            .unionByName(dead_letters(spark, path).select(*place, "evento_id", F.lit("dead_letter").alias("outcome"), "reason").distinct()))
