"""Batch queries over the raw sale-event messages of the topic.

Messages are decoded into typed events; windows, lateness and redelivery are
then plain aggregations and joins. The streaming forms live in
:mod:`lakeforge.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import events as E
from lakeforge.operators.delays import exact_percentiles
from lakeforge.operators.partitioning import spread
from lakeforge.session import ensure_utc
from lakeforge.sources.tables import read_table
from lakeforge.streaming.keyed_landing import first_arrivals

MESSAGES = "sale_events"


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table decoded, its scan spread over task slots when it is small."""
    ensure_utc(spark)
    return E.decode_messages(spread(read_table(spark, root, MESSAGES)))


def decode_sale_events(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its typed event fields and whether the body parsed."""
    return decoded_messages(spark, root)


def tumbling_sales_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every 30-second category window of every timed event, no watermark cut."""
    return E.window_sales(E.timed_events(decoded_messages(spark, root)))


def peak_category_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each category's busiest 30-second window by revenue, per day."""
    return E.peak_windows(tumbling_sales_batch(spark, root))


def late_events_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Events arriving after a 10-second watermark closed their 30-second window."""
    return E.late_events(E.timed_events(decoded_messages(spark, root)))


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, with first and last arrival."""
    return E.redelivered(decoded_messages(spark, root))


def arrival_delays(decoded: DataFrame) -> DataFrame:
    """Per hour of sale: how many milliseconds its events took to reach the broker, as percentiles that occurred.

    Of messages that share an ``evento_id`` only the first arrival counts, so redelivery adds no delay. Events without
    an id or a readable time are left out.
    """
    events = first_arrivals(decoded.where("evento_id is not null and data_venda is not null")
                            .select("evento_id", "data_venda", "broker_ts", "msg_partition", "msg_offset"))
    delay = F.unix_micros(F.col("broker_ts").cast("timestamp")) - F.unix_micros("data_venda")
    found = exact_percentiles(events.select(F.date_trunc("hour", "data_venda").alias("hour"), delay.alias("delay")), "hour", "delay", (50, 95, 99))
    return found.select("hour", F.col("rows").alias("eventos"), *[(F.col(c) / 1000).alias(f"{c}_ms") for c in ("p50", "p95", "p99")],
                        (F.col("largest") / 1000).alias("max_ms"))


def arrival_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile and longest delay of the sale events of each hour."""
    return arrival_delays(decoded_messages(spark, root))


# Expected-result SQL (DuckDB): decoding with explicit JSON value-kind checks.
DECODED_EVENTS_SQL = r"""
WITH m AS (
  SELECT msg_partition, msg_offset, broker_ts, j AS body,
         coalesce(json_type(j) = 'OBJECT', false) AS parse_ok
  FROM (SELECT *, try(json(body)) AS j FROM sale_events)
), d AS (
  SELECT msg_partition, msg_offset, broker_ts, parse_ok,
    CASE WHEN parse_ok AND json_type(body, '$.evento_id') = 'VARCHAR' THEN json_extract_string(body, '$.evento_id') END AS evento_id,
    CASE WHEN parse_ok AND json_type(body, '$.cliente_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.cliente_id') AS BIGINT) END AS cliente_id,
    CASE WHEN parse_ok AND json_type(body, '$.produto_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.produto_id') AS BIGINT) END AS produto_id,
    CASE WHEN parse_ok AND json_type(body, '$.categoria') = 'VARCHAR' THEN json_extract_string(body, '$.categoria') END AS categoria,
    CASE WHEN parse_ok AND json_type(body, '$.quantidade') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.quantidade') AS INTEGER) END AS quantidade,
    CASE WHEN parse_ok AND json_type(body, '$.valor_total') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.valor_total') AS DOUBLE) END AS valor_total,
    CASE WHEN parse_ok AND json_type(body, '$.data_venda') = 'VARCHAR'
              AND regexp_matches(json_extract_string(body, '$.data_venda'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
         THEN TRY_CAST(replace(json_extract_string(body, '$.data_venda'), 'T', ' ') AS TIMESTAMP) END AS data_venda
  FROM m
)
"""

DECODE_SALE_EVENTS_SQL = DECODED_EVENTS_SQL + "SELECT * FROM d"

TUMBLING_SALES_BATCH_SQL = DECODED_EVENTS_SQL + """
SELECT categoria, to_timestamp(floor(epoch(data_venda) / 30) * 30)::TIMESTAMP AS window_start,
       to_timestamp(floor(epoch(data_venda) / 30) * 30 + 30)::TIMESTAMP AS window_end,
       CAST(COUNT(*) AS BIGINT) AS qtd_eventos, SUM(valor_total) AS faturamento,
       CAST(SUM(quantidade) AS BIGINT) AS qtd_itens
FROM d WHERE data_venda IS NOT NULL
GROUP BY ALL
"""

LATE_EVENTS_DROPPED_SQL = DECODED_EVENTS_SQL + """
SELECT msg_partition, msg_offset, categoria, data_venda, window_end, watermark FROM (
  SELECT msg_partition, msg_offset, categoria, data_venda,
         to_timestamp(floor(epoch(data_venda) / 30) * 30 + 30)::TIMESTAMP AS window_end,
         max(data_venda) OVER (ORDER BY broker_ts, msg_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS watermark
  FROM d WHERE data_venda IS NOT NULL)
WHERE window_end <= watermark
"""

DUPLICATE_EVENT_IDS_SQL = DECODED_EVENTS_SQL + """
SELECT evento_id, CAST(COUNT(*) AS BIGINT) AS copies, min(broker_ts) AS first_arrival,
       max(broker_ts) AS last_arrival
FROM d WHERE evento_id IS NOT NULL GROUP BY evento_id HAVING COUNT(*) > 1
"""

# Closed windows of a stream read in one trigger: window_end <= latest event time - 10 s.
WINDOW_SALES_STREAM_SQL = DECODED_EVENTS_SQL + """
SELECT categoria, window_start, window_end, qtd_eventos, faturamento, qtd_itens,
       CAST(window_start AS DATE) AS dt
FROM (
  SELECT categoria, to_timestamp(floor(epoch(data_venda) / 30) * 30)::TIMESTAMP AS window_start,
         to_timestamp(floor(epoch(data_venda) / 30) * 30 + 30)::TIMESTAMP AS window_end,
         CAST(COUNT(*) AS BIGINT) AS qtd_eventos, SUM(valor_total) AS faturamento,
         CAST(SUM(quantidade) AS BIGINT) AS qtd_itens
  FROM d WHERE data_venda IS NOT NULL GROUP BY ALL)
WHERE window_end <= (SELECT max(data_venda) FROM d) - INTERVAL 10 SECOND
"""

RAW_EVENT_LANDING_SQL = DECODED_EVENTS_SQL + """
SELECT evento_id, cliente_id, produto_id, categoria, quantidade, valor_total, data_venda,
       CAST(broker_ts AS DATE) AS dt
FROM d WHERE parse_ok
"""

READ_LANDED_PARTITION_SQL = RAW_EVENT_LANDING_SQL + " AND CAST(broker_ts AS DATE) = DATE '2026-07-02'"

LANDED_EVENTS_PER_DAY_SQL = DECODED_EVENTS_SQL + """
SELECT CAST(broker_ts AS DATE) AS dt, CAST(COUNT(*) AS BIGINT) AS eventos,
       CAST(COUNT(DISTINCT evento_id) AS BIGINT) AS eventos_distintos, SUM(valor_total) AS faturamento
FROM d WHERE parse_ok GROUP BY ALL
"""

PEAK_CATEGORY_WINDOWS_SQL = DECODED_EVENTS_SQL + """
, w AS (
  SELECT categoria, to_timestamp(floor(epoch(data_venda) / 30) * 30)::TIMESTAMP AS window_start,
         CAST(COUNT(*) AS BIGINT) AS qtd_eventos, SUM(valor_total) AS faturamento
  FROM d WHERE data_venda IS NOT NULL GROUP BY ALL)
SELECT categoria, CAST(window_start AS DATE) AS dt, window_start, faturamento, qtd_eventos
FROM w WHERE faturamento IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY categoria, CAST(window_start AS DATE)
                           ORDER BY faturamento DESC, window_start) = 1
"""

ARRIVAL_DELAY_PERCENTILES_SQL = DECODED_EVENTS_SQL + """
, e AS (
  SELECT * FROM d WHERE evento_id IS NOT NULL AND data_venda IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY broker_ts, msg_partition, msg_offset) = 1
), r AS (
  SELECT date_trunc('hour', data_venda) AS hour, (epoch_us(broker_ts) - epoch_us(data_venda)) / 1000.0 AS ms,
         row_number() OVER (PARTITION BY date_trunc('hour', data_venda) ORDER BY broker_ts - data_venda) AS k,
         count(*) OVER (PARTITION BY date_trunc('hour', data_venda)) AS n
  FROM e)
SELECT hour, CAST(n AS BIGINT) AS eventos,
       min(ms) FILTER (WHERE 100 * k >= 50 * n) AS p50_ms, min(ms) FILTER (WHERE 100 * k >= 95 * n) AS p95_ms,
       min(ms) FILTER (WHERE 100 * k >= 99 * n) AS p99_ms, max(ms) AS max_ms
FROM r GROUP BY hour, n
"""
