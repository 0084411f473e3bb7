"""Lineage columns added to every loaded row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_id(load_id: str, *keys: str) -> Column:
    """Deterministic 64-hex-digit id of (load id, key values).

    SHA-256 of the JSON text of the pair: JSON quoting keeps different pairs
    apart, and the value is the same on every run and partitioning.
    """
    payload = F.to_json(F.struct(F.lit(load_id).alias("load_id"),
                                 *[F.col(k).alias(k) for k in keys]))
    return F.sha2(payload, 256)
