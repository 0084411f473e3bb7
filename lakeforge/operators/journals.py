"""Cleaning, stacking, matching and ranking two journal-metric lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.casting import lenient_double, lenient_int

# Source headers (as exported in CSV, or as stored in the lake) and the
# canonical names they are given.
CANONICAL_NAMES = {
    "Rank": "rank", "rank": "rank",
    "Full Journal Title": "titulo", "full_journal_title": "titulo",
    "Abbreviated Title": "titulo_abreviado", "abbreviated_title": "titulo_abreviado",
    "ISSN": "issn", "issn": "issn",
    "Total Cites": "total_citacoes", "total_cites": "total_citacoes",
    "Journal Impact Factor": "fator_impacto", "journal_impact_factor": "fator_impacto",
}
STANDARD_COLUMNS = ["rank", "titulo", "titulo_abreviado", "issn", "total_citacoes",
                    "fator_impacto"]
MATCH_COLUMNS = ["issn", "titulo", "citacoes_jcr", "citacoes_scimago", "impacto_jcr",
                 "impacto_scimago"]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; others keep their names."""
    return df.withColumnsRenamed({c: mapping[c] for c in df.columns if c in mapping})


def standardize(df: DataFrame) -> DataFrame:
    """Canonical names and types for one raw list.

    ``issn`` loses surrounding spaces only, so tabs, case and missing hyphens
    still make different keys; counts and ranks become int and the impact
    factor double, with unreadable text as null.
    """
    named = rename_columns(df, CANONICAL_NAMES)
    return named.select(
        lenient_int(F.col("rank")).alias("rank"),
        F.col("titulo"), F.col("titulo_abreviado"),
        F.trim(F.col("issn")).alias("issn"),
        lenient_int(F.col("total_citacoes")).alias("total_citacoes"),
        lenient_double(F.col("fator_impacto")).alias("fator_impacto"))


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Prefix a constant ``fonte`` column naming where the rows came from."""
    return df.select(F.lit(label).alias("fonte"), *df.columns)


def union_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack tagged frames by column name, keeping duplicates."""
    tagged = [tag_source(df, label) for label, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def drop_null_metric(df: DataFrame, metric: str = "fator_impacto") -> DataFrame:
    """Remove rows whose metric is missing."""
    return df.dropna(subset=[metric])


def match_sources(left: DataFrame, right: DataFrame, key: str = "issn") -> DataFrame:
    """Inner join on the key: the left title and both sides' metrics.

    Repeated keys multiply (many-to-many).
    """
    lhs = left.where(F.col(key).isNotNull()).select(
        key, "titulo", F.col("total_citacoes").alias("citacoes_jcr"),
        F.col("fator_impacto").alias("impacto_jcr"))
    rhs = right.where(F.col(key).isNotNull()).select(
        key, F.col("total_citacoes").alias("citacoes_scimago"),
        F.col("fator_impacto").alias("impacto_scimago"))
    return lhs.join(rhs, key).select(*MATCH_COLUMNS)


def source_stats(union: DataFrame) -> DataFrame:
    """Rows, mean and maximum impact factor per source, both rounded to 2 places."""
    return union.groupBy("fonte").agg(
        F.count(F.lit(1)).alias("qtd_linhas"),
        F.round(F.avg("fator_impacto"), 2).alias("impacto_medio"),
        F.round(F.max("fator_impacto"), 2).alias("impacto_maximo"))


def null_metrics(union: DataFrame) -> DataFrame:
    """Per source: rows, rows without impact factor, rows without citations."""
    return union.groupBy("fonte").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("fator_impacto").isNull()).alias("impacto_nulo"),
        F.count_if(F.col("total_citacoes").isNull()).alias("citacoes_nulas"))


def best_row_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the one greatest in ``order`` (nulls lowest).

    A max over a struct is a partial-then-final aggregation, so a key shared by
    many rows never gathers them in one task.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*order, *[c for c in keep if c not in order]))
                               .alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def top_distinct(df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` titles by impact factor, one row per title."""
    kept = best_row_per_key(df, "titulo", ["fator_impacto", "total_citacoes"],
                            ["fator_impacto", "total_citacoes"])
    return (kept.orderBy(F.desc_nulls_last("fator_impacto"), F.asc_nulls_first("titulo"))
            .limit(k).select("titulo", "fator_impacto", "total_citacoes"))


def top_discrepancies(matched: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` matched rows whose citation counts differ most."""
    gap = F.abs(F.col("citacoes_jcr").cast("long") - F.col("citacoes_scimago").cast("long"))
    return (matched.withColumn("diferenca", gap.cast("int"))
            .orderBy(F.desc_nulls_last("diferenca"), "issn", "titulo", "citacoes_jcr",
                     "citacoes_scimago")
            .limit(k).select("titulo", "citacoes_jcr", "citacoes_scimago", "diferenca"))


def key_presence(left: DataFrame, right: DataFrame, key: str = "issn") -> DataFrame:
    """Per distinct non-null key: whether and how often it occurs on each side."""
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("jcr_rows"))
    rc = (right.where(F.col(key).isNotNull()).groupBy(key)
          .agg(F.count(F.lit(1)).alias("scimago_rows")))
    both = lc.join(rc, key, "full_outer")
    return both.select(
        key,
        F.col("jcr_rows").isNotNull().alias("in_jcr"),
        F.col("scimago_rows").isNotNull().alias("in_scimago"),
        F.coalesce("jcr_rows", F.lit(0)).cast("bigint").alias("jcr_rows"),
        F.coalesce("scimago_rows", F.lit(0)).cast("bigint").alias("scimago_rows"))



def title_conflicts(left: DataFrame, right: DataFrame, key: str = "issn") -> DataFrame:
    """Keys listed in both lists under different titles.

    ``diferenca`` is 'case' when the titles differ only in letter case or
    surrounding spaces, else 'text'. Each list is first reduced to its
    distinct (key, title) pairs, so repeated lines do not multiply the pairs.
    """
    def titles(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull() & F.col("titulo").isNotNull())
                .select(key, F.col("titulo").alias(name)).distinct())
    pairs = titles(left, "titulo_jcr").join(titles(right, "titulo_scimago"), key)
    same_letters = F.lower(F.trim("titulo_jcr")) == F.lower(F.trim("titulo_scimago"))
    return (pairs.where(F.col("titulo_jcr") != F.col("titulo_scimago"))
            .withColumn("diferenca", F.when(same_letters, "case").otherwise("text")))
