"""Sale-event operators: decoding, tumbling windows, lateness and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.events import event_fields, only_event, parse_listed
from lakeforge.operators.ordered import totals_before

WINDOW_COLUMNS = ["categoria", "window_start", "window_end", "qtd_eventos", "faturamento",
                  "qtd_itens"]


def decode_messages(messages: DataFrame, body: str = "body",
                    keep: tuple[str, ...] = ("msg_partition", "msg_offset", "broker_ts")) -> DataFrame:
    """One row per message: the kept message columns, ``parse_ok`` and the event fields.

    The JSON is parsed inside a generator (``explode`` of a one-element array),
    whose output Spark computes once per message; the fields are read from it.
    """
    parsed = messages.select(*keep, F.explode(F.array(parse_listed(F.col(body)))).alias("_listed"))
    event = only_event(F.col("_listed"))
    return parsed.select(*keep, event.isNotNull().alias("parse_ok"), *event_fields(event))


def timed_events(decoded: DataFrame) -> DataFrame:
    """Decoded events that carry an event time."""
    return decoded.where(F.col("data_venda").isNotNull())


def window_sales(events: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Events, revenue and items per category and tumbling event-time window.

    Works on a batch or on a watermarked stream (where it emits closed windows).
    """
    return (events.groupBy(F.window("data_venda", size).alias("w"), "categoria")
            .agg(F.count(F.lit(1)).alias("qtd_eventos"),
                 F.sum("valor_total").alias("faturamento"),
                 F.sum("quantidade").cast("bigint").alias("qtd_itens"))
            .select("categoria", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "qtd_eventos", "faturamento",
                    "qtd_itens"))


def redelivered(decoded: DataFrame) -> DataFrame:
    """Event ids carried by more than one message, with first and last arrival."""
    return (decoded.where(F.col("evento_id").isNotNull()).groupBy("evento_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("broker_ts").alias("first_arrival"),
                 F.max("broker_ts").alias("last_arrival"))
            .where(F.col("copies") > 1))


def late_events(events: DataFrame, *, delay_seconds: int = 10, window_seconds: int = 30,
                slice_seconds: int = 60) -> DataFrame:
    """Events whose window a per-event watermark had already closed on arrival.

    Arrival order is (broker_ts, msg_partition, msg_offset). An event's
    watermark is the latest event time among the events before it, minus the
    delay. Arrivals are looked at in slices of ``slice_seconds``, one task each.
    """
    order = ["broker_ts", "msg_partition", "msg_offset"]
    arrival = F.floor(F.unix_seconds(F.col("broker_ts").cast("timestamp")) / slice_seconds)
    seen = totals_before(events.select(*order, "categoria", "data_venda"), order, arrival, maxima={"_seen": F.col("data_venda")})
    window_end = (F.timestamp_seconds(
        (F.floor(F.unix_seconds("data_venda") / window_seconds) + 1) * window_seconds))
    return (seen.select("msg_partition", "msg_offset", "categoria", "data_venda",
                        window_end.alias("window_end"),
                        (F.col("_seen") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
                        .alias("watermark"))
            .where(F.col("window_end") <= F.col("watermark")))


def peak_windows(windows: DataFrame) -> DataFrame:
    """Per category and day, the window with the highest revenue (earliest on ties).

    The best window is kept with a max over a struct, a partial-then-final
    aggregation, so a category with very many windows never sorts them in
    one task.
    """
    ranked = windows.where(F.col("faturamento").isNotNull()).withColumn(
        "dt", F.to_date("window_start"))
    best = ranked.groupBy("categoria", "dt").agg(F.max(F.struct(
        F.col("faturamento"), (-F.unix_micros("window_start")).alias("_neg_start"),
        "window_start", "qtd_eventos")).alias("b"))
    return best.select("categoria", "dt", F.col("b.window_start").alias("window_start"),
                       F.col("b.faturamento").alias("faturamento"),
                       F.col("b.qtd_eventos").alias("qtd_eventos"))
