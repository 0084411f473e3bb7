"""Jobs that land the sale-event topic once per event, and watch the stock with it."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.events import decode_messages
from lakeforge.operators.spending import unusual_sales
from lakeforge.operators.stock import sold_out
from lakeforge.plans.events import DECODED_EVENTS_SQL
from lakeforge.plans.streams import message_stream
from lakeforge.session import new_work_dir
from lakeforge.sources.tables import read_table
from lakeforge.streaming import keyed_landing as K
from lakeforge.streaming.windows import run_until_caught_up

log = logging.getLogger(__name__)


def land_once(messages: DataFrame, path: str) -> DataFrame:
    """Land every message available now below ``path``; return the outcome of each message so far.

    Running it again with the same ``path`` goes on where the last run ended.
    """
    spark = messages.sparkSession
    run_until_caught_up(K.start_keyed_landing(messages, path, f"{path}/checkpoint", available_now=True))
    return K.message_outcomes(spark, path, K.merge_arrivals(spark, path))


def idempotent_event_landing(spark: SparkSession, root: str) -> DataFrame:
    """What became of each message of the topic: landed, duplicate or dead letter."""
    return land_once(message_stream(spark, root), new_work_dir(spark, "keyed_landing"))


def _raise_alerts(found: DataFrame, key: str, path: str, state: str) -> DataFrame:
    """Append the rows without an earlier alert for their ``key`` to ``<path>/alerts``; return ``found`` as written to ``<path>/<state>``."""
    spark = found.sparkSession
    try:
        found = found.join(spark.read.parquet(f"{path}/alerts").select(key, F.lit(True).alias("alerted")), key, "left")
    except AnalysisException as error:  # the first run
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = found.withColumn("alerted", F.lit(None).cast("boolean"))
    found = found.persist()
    try:
        found.where("alerted is null").drop("alerted").write.mode("append").parquet(f"{path}/alerts")
        found.drop("alerted").write.mode("overwrite").parquet(f"{path}/{state}")
    finally:
        found.unpersist()
    return spark.read.parquet(f"{path}/{state}")


def watch_stock(messages: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Land the messages available now and raise an alert for each product that they sell out.

    Alerts are appended to ``<path>/alerts``, once per product: a product that already has one gets no other on later runs. Returned is the
    state after all messages so far; an event that arrives late can still move the moment at which a product was sold out.
    """
    spark = messages.sparkSession
    run_until_caught_up(K.start_keyed_landing(messages, path, f"{path}/checkpoint", available_now=True))
    events = K.first_arrivals(K.arrivals(spark, path).where("produto_id is not null"))
    return _raise_alerts(sold_out(events, products), "produto_id", path, "sold_out")


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """When each product of the catalogue was sold out, and by which event."""
    return watch_stock(message_stream(spark, root), read_table(spark, root, "products"), new_work_dir(spark, "stock_alerts"))


def watch_spending(messages: DataFrame, path: str) -> DataFrame:
    """Land the messages available now and flag each sale far above what its customer usually spends.

    Alerts are appended to ``<path>/alerts``, once per event, also across restarts. Returned are the flagged events after all messages so far.
    Sales without a readable date count as well; those without id, customer or amount don't.
    """
    spark = messages.sparkSession
    run_until_caught_up(K.start_keyed_landing(messages, path, f"{path}/checkpoint", available_now=True))
    columns = [*K.ARRIVAL_ORDER, "evento_id", "cliente_id", "valor_total"]
    undated = decode_messages(K.dead_letters(spark, path).where("reason = 'no_data_venda'"), keep=tuple(K.ARRIVAL_ORDER))
    events = K.arrivals(spark, path).select(*columns).unionByName(undated.select(*columns)).dropna()
    return _raise_alerts(unusual_sales(K.first_arrivals(events)), "evento_id", path, "unusual_sales")


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sales worth more than ten times the mean of their customer's earlier ones."""
    return watch_spending(message_stream(spark, root), new_work_dir(spark, "fraud_alerts"))


# Expected-result SQL (DuckDB).
IDEMPOTENT_EVENT_LANDING_SQL = DECODED_EVENTS_SQL + """
, r AS (
  SELECT *, CASE WHEN NOT parse_ok THEN 'not_json' WHEN evento_id IS NULL THEN 'no_evento_id'
                 WHEN data_venda IS NULL THEN 'no_data_venda' END AS reason FROM d)
SELECT msg_partition, msg_offset, evento_id,
       CASE WHEN reason IS NOT NULL THEN 'dead_letter'
            WHEN row_number() OVER (PARTITION BY evento_id, reason ORDER BY broker_ts, msg_partition, msg_offset) = 1 THEN 'landed'
            ELSE 'duplicate' END AS outcome, reason
FROM r
"""

STOCK_ALERTS_SQL = DECODED_EVENTS_SQL + """
, e AS (
  SELECT * FROM d WHERE evento_id IS NOT NULL AND produto_id IS NOT NULL AND data_venda IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY broker_ts, msg_partition, msg_offset) = 1
), s AS (
  SELECT produto_id, estoque, data_venda, evento_id,
         sum(coalesce(quantidade, 0)) OVER (PARTITION BY produto_id ORDER BY data_venda, evento_id ROWS UNBOUNDED PRECEDING) AS running,
         sum(coalesce(quantidade, 0)) OVER (PARTITION BY produto_id) AS units_sold
  FROM e JOIN products USING (produto_id))
SELECT produto_id, estoque, data_venda AS sold_out_at, evento_id, CAST(units_sold AS BIGINT) AS units_sold
FROM s WHERE running >= estoque
QUALIFY row_number() OVER (PARTITION BY produto_id ORDER BY data_venda, evento_id) = 1
"""

FRAUD_ALERTS_SQL = DECODED_EVENTS_SQL + """
, e AS (
  SELECT evento_id, cliente_id, broker_ts, msg_partition, msg_offset, CAST(round(valor_total * 100) AS HUGEINT) AS cents FROM d
  WHERE evento_id IS NOT NULL AND cliente_id IS NOT NULL AND valor_total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY broker_ts, msg_partition, msg_offset) = 1
), s AS (
  SELECT *, count(*) OVER earlier AS n, sum(cents) OVER earlier AS spent FROM e
  WINDOW earlier AS (PARTITION BY cliente_id ORDER BY broker_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT evento_id, cliente_id, broker_ts, CAST(cents AS DOUBLE) / 100 AS valor_total, CAST(n AS BIGINT) AS previous_events,
       CAST(spent AS DOUBLE) / 100 / n AS usual_value
FROM s WHERE n >= 5 AND cents * n > 10 * spent
"""
