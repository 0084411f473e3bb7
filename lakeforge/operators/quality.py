"""Set-based data-quality checks: constraint rules, unique keys, references,
defaults and key cardinality. Each check is an aggregation or a join, so it
runs over the whole table at once and reports violations as rows."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Rule:
    """A named rule; ``violation`` is true on rows that break it."""
    name: str
    violation: Column


def not_null(column: str) -> Rule:
    """The column must have a value."""
    return Rule(f"{column}_not_null", F.col(column).isNull())


def max_length(column: str, n: int) -> Rule:
    """At most ``n`` characters; a null passes, as in a SQL CHECK."""
    return Rule(f"{column}_max_{n}", F.coalesce(F.char_length(column) > n, F.lit(False)))


def check(name: str, condition: Column) -> Rule:
    """A CHECK condition: rows where it is false break it; null passes."""
    return Rule(name, F.coalesce(~condition, F.lit(False)))


def check_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its number of violating rows, from a single aggregation."""
    counts = df.agg(*[F.count_if(r.violation).alias(f"_r{i}") for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(r.name).alias("rule"),
                 F.col(f"_r{i}").cast("bigint").alias("violations"))
        for i, r in enumerate(rules)])))


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row (null keys ignored)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("bigint").alias("key_value"), "occurrences"))


def shared_values(df: DataFrame, value: str, owner: str) -> DataFrame:
    """Values of a unique column held by several rows, with the owners' ids.

    Counting comes first, so only rows of conflicting values are gathered
    into id lists.
    """
    conflicts = (df.where(F.col(value).isNotNull()).groupBy(value).count()
                 .where(F.col("count") > 1).select(value))
    rows = df.select(value, owner).join(conflicts, value, "left_semi")
    return rows.groupBy(value).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_list(owner)).alias(f"{owner}s"))


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill nulls (omitted values) of the given columns with their defaults, keeping types."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        for c, v in defaults.items()})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_cardinality(tables: Sequence[tuple[str, DataFrame, str]], *,
                    approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Rows, non-null keys and distinct keys per (table, key column).

    The exact form counts distinct values with a shuffle on the key; the
    approximate form merges fixed-size HyperLogLog sketches (2^lg_k buckets,
    about 0.8% standard error at lg_k = 14) built in each task.
    """
    parts = []
    for name, df, key in tables:
        # The sketch skips empty texts, so no value may be empty.
        value = F.concat(F.lit("="), F.col(key).cast("string"))
        distinct = (F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(lg_k))).alias("distinct_estimate")
                    if approximate else F.count_distinct(key).alias("distinct_keys"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count(key).alias("non_null"), distinct)
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                             "row_count", "non_null", _distinct_name(approximate)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "key_column",
                      F.col("row_count").cast("bigint"), F.col("non_null").cast("bigint"),
                      F.col(_distinct_name(approximate)).cast("bigint"))


def _distinct_name(approximate: bool) -> str:
    return "distinct_estimate" if approximate else "distinct_keys"


def reconcile_keys(source: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys missing from the load (side 'missing') and keys only in it (side 'extra').

    Distinct keys are compared with null-safe equality, so a null key present
    on both sides matches. Each direction is one anti join.
    """
    src = source.select(*keys).distinct()
    dst = loaded.select(*keys).distinct()

    def only_in(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        a, b = left.alias("a"), right.alias("b")
        cond = None
        for k in keys:
            term = F.col(f"a.`{k}`").eqNullSafe(F.col(f"b.`{k}`"))
            cond = term if cond is None else cond & term
        return a.join(b, cond, "left_anti").select(*[F.col(f"a.`{k}`").alias(k) for k in keys],
                                                  F.lit(side).alias("side"))

    return only_in(src, dst, "missing").unionByName(only_in(dst, src, "extra"))
