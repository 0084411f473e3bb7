"""Sales far above what their customer usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.ordered import totals_before


def unusual_sales(events: DataFrame, *, least_events: int = 5, times: int = 10, slice_seconds: int = 3600) -> DataFrame:
    """Events worth more than ``times`` the mean of their customer's earlier events, of which there are at least ``least_events``.

    ``events`` has each event once (evento_id, cliente_id, valor_total, broker_ts, msg_partition, msg_offset), none of them null.
    Events count in order of arrival. Amounts are compared as whole cents, so the comparison is exact; one too large for 19 digits of cents is
    left out. A customer who buys all the time is spread over tasks by the hour of arrival.
    """
    cents = F.round(F.round("valor_total", 2) * 100).try_cast("decimal(19,0)")
    order = ["broker_ts", "msg_partition", "msg_offset"]
    known = totals_before(events.withColumn("cents", cents).where("cents is not null"), order,
                          F.floor(F.unix_seconds(F.col("broker_ts").cast("timestamp")) / slice_seconds), keys=["cliente_id"],
                          sums={"previous_events": F.lit(1).cast("long"), "spent": F.col("cents")})
    above = F.col("cents") * F.col("previous_events").cast("decimal(15,0)") > F.col("spent") * times
    return (known.where((F.col("previous_events") >= least_events) & above)
            .select("evento_id", "cliente_id", "broker_ts", (F.col("cents").cast("double") / 100).alias("valor_total"), "previous_events",
                    (F.col("spent").cast("double") / 100 / F.col("previous_events")).alias("usual_value")))
