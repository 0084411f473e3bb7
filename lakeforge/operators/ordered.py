"""Running aggregates over a total order without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(df: DataFrame, order: Sequence[str], slice_of: Column, *, keys: Sequence[str] = (),
                  sums: Mapping[str, Column] | None = None, maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` plus the sums and maxima, by name, of the rows strictly earlier in ``order`` (with the same ``keys``).

    ``order`` must identify rows uniquely, and ``slice_of`` must cut it into consecutive slices: it never falls
    along ``order`` and isn't null, nor are the keys. Each row adds what comes before it in its slice to the total of all earlier
    slices, so tasks hold one slice each, and the running total over everything looks at one row per slice.
    Before the first row a sum is 0 and a maximum null.
    """
    keys, sums, maxima = list(keys), dict(sums or {}), dict(maxima or {})
    totals = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    sliced = df.withColumns({"_slice": slice_of} | sums | maxima)
    rows = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    slices = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(*keys, "_slice").agg(*[total(name).alias(name) for name, total in totals.items()])
               .select(*keys, "_slice", *[total(name).over(slices).alias(f"_{name}") for name, total in totals.items()]))
    both = (sliced.withColumns({name: total(name).over(rows) for name, total in totals.items()})
            .join(carried, [*keys, "_slice"]))
    nothing = F.lit(0)
    return both.select(*df.columns,
                       *[(F.coalesce(name, nothing) + F.coalesce(f"_{name}", nothing)).alias(name) for name in sums],
                       *[F.greatest(name, f"_{name}").alias(name) for name in maxima])
