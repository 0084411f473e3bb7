"""One row per journal from lists that write ISSNs differently, and merges of newer editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = ["fator_impacto", "total_citacoes"]


def clean_issn(issn: Column) -> Column:
    """``issn`` as NNNN-NNNC whatever its case, blanks and hyphens; null if it isn't seven digits and a digit or X."""
    plain = F.upper(F.translate(issn, " \t-", ""))
    return F.when(plain.rlike(r"^[0-9]{7}[0-9X]\z"), F.concat_ws("-", F.substring(plain, 1, 4), F.substring(plain, 5, 4)))


def _best(rows: Column | None = None) -> Column:
    """The row with the highest impact, then the most citations, then the first title; nulls last."""
    order = [part for c in FIGURES for part in (F.col(c).isNull(), -F.col(c).cast("double"))]
    key = F.struct(*order, F.col("titulo").isNull(), "titulo")
    return F.min_by(F.struct("titulo", *FIGURES), key if rows is None else F.when(rows, key))


def one_row_per_journal(journals: DataFrame) -> DataFrame:
    """(issn, titulo, fator_impacto, total_citacoes): the best row of each valid ISSN of a standardized list."""
    best = journals.withColumn("issn", clean_issn(F.col("issn"))).where("issn is not null").groupBy("issn").agg(_best().alias("best"))
    return best.select("issn", "best.titulo", *[f"best.{c}" for c in FIGURES])


def master_list(stacked: DataFrame) -> DataFrame:
    """One row per valid ISSN of the ``jcr`` and ``scimago`` rows (column ``fonte``), with both lists' figures side by side.

    Both lists are grouped in one shuffle, and copies of a journal are combined before it.
    """
    jcr, scimago = F.col("fonte") == "jcr", F.col("fonte") == "scimago"
    best = (stacked.withColumn("issn", clean_issn(F.col("issn"))).where("issn is not null").groupBy("issn")
            .agg(_best(jcr).alias("j"), _best(scimago).alias("s"), F.bool_or(jcr).alias("in_jcr"), F.bool_or(scimago).alias("in_scimago")))
    sources = F.when(F.col("in_jcr") & F.col("in_scimago"), "both").when(F.col("in_jcr"), "jcr").otherwise("scimago")
    return best.select("issn", F.coalesce("j.titulo", "s.titulo").alias("titulo"), sources.alias("sources"),
                       F.col("j.fator_impacto").alias("impacto_jcr"), F.col("s.fator_impacto").alias("impacto_scimago"),
                       F.col("j.total_citacoes").alias("citacoes_jcr"), F.col("s.total_citacoes").alias("citacoes_scimago"))


def merge_edition(current: DataFrame, edition: DataFrame) -> DataFrame:
    """``current`` with the figures that ``edition`` has for its journals, and the journals that only ``edition`` has."""
    new = edition.select("issn", F.col("titulo").alias("_titulo"), *[F.col(c).alias(f"_{c}") for c in FIGURES])
    both = current.withColumn("_known", F.lit(True)).join(new, "issn", "full_outer")
    return both.select("issn", F.when(F.col("_known"), F.col("titulo")).otherwise(F.col("_titulo")).alias("titulo"),
                       *[F.coalesce(f"_{c}", c).alias(c) for c in FIGURES])


def changed_journals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Journals that ``after`` adds or whose figures differ from ``before``, with both versions' figures."""
    old = before.select("issn", *[F.col(c).alias(f"_{c}") for c in FIGURES], F.lit(True).alias("_known"))
    same = F.col("_known") & F.col("fator_impacto").eqNullSafe(F.col("_fator_impacto")) & F.col("total_citacoes").eqNullSafe(F.col("_total_citacoes"))
    return (after.join(old, "issn", "left").where(~F.coalesce(same, F.lit(False)))
            .select("issn", F.when(F.col("_known"), "updated").otherwise("inserted").alias("change"), "titulo",
                    F.col("_fator_impacto").alias("old_impacto"), F.col("fator_impacto").alias("new_impacto"),
                    F.col("_total_citacoes").alias("old_citacoes"), F.col("total_citacoes").alias("new_citacoes")))
