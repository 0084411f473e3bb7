"""How many members two groups have in common, for all pairs of groups that share any."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 2_048
BLOCK = 4_096
MEMBERS_PER_TASK = 65_536


def _count_pairs(batches):
    """Multiply blocks of the member-by-group matrix of one pair of tiles; rows come ordered by pair and member."""
    total, current = None, None
    left, right = np.zeros((BLOCK, TILE), np.float32), np.zeros((BLOCK, TILE), np.float32)
    filled, last = 0, None

    def multiply():
        nonlocal filled
        if filled:
            np.add(total, left[:filled].T @ right[:filled], out=total, casting="unsafe")
            left[:filled], right[:filled] = 0, 0
            filled = 0

    def finish():
        multiply()
        a, b = np.nonzero(total)
        low, high = current
        a_id, b_id = a + low * TILE, b + high * TILE
        once = a_id < b_id
        return pa.RecordBatch.from_arrays([pa.array(a_id[once]), pa.array(b_id[once]), pa.array(total[a[once], b[once]])], ["a", "b", "common"])

    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("low", "high", "member", "place")]
        # Cut the batch where the pair changes, and where a block is full.
        pairs = np.flatnonzero((np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0)) + 1
        for first, end in zip([0, *pairs.tolist()], [*pairs.tolist(), batch.num_rows]):
            if first == end:
                continue
            low, high, member, place = (c[first:end] for c in columns)
            if current != (low[0], high[0]):
                if current is not None:
                    yield finish()
                current, last, total = (low[0], high[0]), None, np.zeros((TILE, TILE), np.int64)
            number = np.cumsum(np.append(last is None or member[0] != last, member[1:] != member[:-1])) + filled - 1
            at = 0
            while at < len(member):
                stop = int(np.searchsorted(number, BLOCK))
                rows, columns_of = number[at:stop], place[at:stop]
                for matrix, tile in ((left, low[0]), (right, high[0])):
                    mine = columns_of // TILE == tile
                    matrix[rows[mine], columns_of[mine] % TILE] = 1
                if stop > at:
                    filled = int(rows[-1]) + 1
                if stop < len(member):
                    multiply()
                    number = number - BLOCK
                at = stop
            last = member[-1]
    if current is not None:
        yield finish()


def common_members(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """(left, right, common) for each two groups with a common member, each pair once, in no order.

    ``memberships`` may hold a pair of ``group`` and ``member`` (whole numbers) several times. Pairs of groups are never listed per member, as a member of
    nearly all groups would give them all: members are rows of a 0-1 matrix, whose blocks are multiplied with themselves. Groups are
    dealt into tiles of ``TILE``, so a task's memory doesn't depend on their number.
    """
    pairs = memberships.select(group, member).dropna().distinct()
    places = pairs.select(group).distinct().select(group, (F.row_number().over(Window.orderBy(group)) - 1).alias("place"))  # one row per group
    groups, members = places.count(), pairs.select(F.count_distinct(member)).first()[0]
    tiles, parts = max(1, -(-groups // TILE)), max(1, -(-members // MEMBERS_PER_TASK))
    tile = F.floor(F.col("place") / TILE).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")
    rows = pairs.join(places, group).select(F.col(member).alias("member"), "place", tile.alias("tile"), other).select(
        "member", "place", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), F.pmod(F.xxhash64("member"), F.lit(parts)).alias("part"))
    counted = (rows.repartition(parts * tiles * (tiles + 1) // 2, "low", "high", "part").sortWithinPartitions("low", "high", "member")
               .mapInArrow(_count_pairs, "a long, b long, common long").groupBy("a", "b").agg(F.sum("common").alias("common")))
    named = lambda place, name: places.select(F.col("place").cast("long").alias(place), F.col(group).alias(name))
    return counted.join(named("a", "left"), "a").join(named("b", "right"), "b").select("left", "right", "common")
