"""Comparing two journal-metric lists (JCR and SCImago) and versioning the match.

Both lists arrive as text. They are renamed, trimmed and typed, stacked with a
source label for statistics, and matched by ISSN. The matched table can be
published as a versioned table whose older versions stay readable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import journals as J
from lakeforge.operators.versions import VersionedTable
from lakeforge.session import new_work_dir
from lakeforge.sinks.files import write_csv, write_parquet
from lakeforge.sources.tables import read_table

FIRST, SECOND = "journal_jcr", "journal_scimago"
UPDATED_IMPACT = 999.9


def standardized_lists(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both journal lists renamed, trimmed and typed (first list, second list)."""
    return (J.standardize(read_table(spark, root, FIRST)),
            J.standardize(read_table(spark, root, SECOND)))


def journal_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Both lists renamed, trimmed and typed, stacked with a ``fonte`` label."""
    jcr, sci = standardized_lists(spark, root)
    return J.union_sources({"jcr": jcr, "scimago": sci})


def matched_journals(spark: SparkSession, root: str, *, drop_null_first: bool = False) -> DataFrame:
    """The ISSN match of the two lists, second-list rows without impact removed."""
    jcr, sci = standardized_lists(spark, root)
    if drop_null_first:
        jcr = J.drop_null_metric(jcr)
    return J.match_sources(jcr, J.drop_null_metric(sci))


def journal_source_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, mean and max impact per source over the union used for comparison."""
    jcr, sci = standardized_lists(spark, root)
    return J.source_stats(J.union_sources({"jcr": jcr, "scimago": J.drop_null_metric(sci)}))


def journal_null_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per list, rows whose impact factor or citation count is missing or unreadable."""
    return J.null_metrics(journal_standardize(spark, root))


def top_journals_by_impact(spark: SparkSession, root: str) -> DataFrame:
    """Five distinct first-list titles with the highest impact factor."""
    jcr, _ = standardized_lists(spark, root)
    return J.top_distinct(jcr, 5)


def citation_discrepancies_top5(spark: SparkSession, root: str) -> DataFrame:
    """Five matched rows whose citation counts differ most."""
    return J.top_discrepancies(matched_journals(spark, root), 5)


def journal_key_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Which standardized ISSNs occur in either list, and how many rows each has."""
    jcr, sci = standardized_lists(spark, root)
    return J.key_presence(jcr, sci)


def journal_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """ISSNs listed in both lists under different titles, by kind of difference."""
    jcr, sci = standardized_lists(spark, root)
    return J.title_conflicts(jcr, sci)


@dataclass
class ComparisonReport:
    """Output folders, the matched rows read back, and the reported figures."""

    parquet_path: str
    csv_path: str
    matched: DataFrame
    figures: dict = field(default_factory=dict)


def journal_comparison_job(spark: SparkSession, root: str, output_dir: str) -> ComparisonReport:
    """Clean both lists, report figures, match by ISSN and write Parquet and CSV.

    Reported: row counts of both lists, null impacts in the second list,
    per-source stats, top 5 titles by impact and top 5 citation gaps, and the
    row count of the Parquet output read back.
    """
    jcr, sci = standardized_lists(spark, root)
    counts = J.null_metrics(J.union_sources({"jcr": jcr, "scimago": sci})).collect()
    figures: dict = {"lists": {r["fonte"]: (r["linhas"], r["impacto_nulo"]) for r in counts}}
    sci_clean = J.drop_null_metric(sci)
    figures["stats"] = [r.asDict() for r in
                        J.source_stats(J.union_sources({"jcr": jcr, "scimago": sci_clean})).collect()]
    figures["top_titles"] = [tuple(r) for r in J.top_distinct(jcr, 5).collect()]
    matched = J.match_sources(jcr, sci_clean)
    figures["top_gaps"] = [tuple(r) for r in J.top_discrepancies(matched, 5).collect()]
    matched.createOrReplaceTempView("periodicos_cruzados")
    via_sql = spark.sql("SELECT issn, titulo, citacoes_jcr, citacoes_scimago, impacto_jcr, "
                        "impacto_scimago FROM periodicos_cruzados")
    parquet_path, csv_path = f"{output_dir}/parquet", f"{output_dir}/csv"
    write_parquet(via_sql, parquet_path)
    write_csv(spark.read.parquet(parquet_path), csv_path)
    back = spark.read.parquet(parquet_path)
    figures["rows_written"] = back.count()
    for fonte, (rows, null_impact) in figures["lists"].items():
        print(f"{fonte}: {rows} rows, {null_impact} without impact factor")
    for row in figures["stats"]:
        print(f"stats {row}")
    print(f"top titles by impact: {figures['top_titles']}")
    print(f"top citation gaps: {figures['top_gaps']}")
    print(f"rows written: {figures['rows_written']}")
    return ComparisonReport(parquet_path, csv_path, back, figures)


def journal_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the comparison job into a fresh shared folder; return the written match."""
    return journal_comparison_job(spark, root, new_work_dir(spark, "journal_comparison")).matched


def leading_title(spark: SparkSession, root: str) -> str | None:
    """Full title of the first-list row ranked '1' (one scalar)."""
    row = (read_table(spark, root, FIRST).where(F.col("rank") == "1")
           .select("full_journal_title").limit(1).collect())
    return row[0][0] if row else None


@dataclass
class VersionsReport:
    """The table, the updated title, its impact before and after, history and earliest rows."""

    table: VersionedTable
    title: str | None
    before: list
    after: list
    history: DataFrame
    earliest_rows: DataFrame


def journal_versions_job(spark: SparkSession, root: str, store: str,
                         title: str | None) -> VersionsReport:
    """Publish the match as a versioned table, update one title, list and time-travel.

    Version 1 is the match with null impact factors removed from both lists;
    the update sets ``impacto_jcr`` to 999.9 on rows whose title equals
    ``title`` as a new version.
    """
    table = VersionedTable(spark, store)
    table.replace(matched_journals(spark, root, drop_null_first=True))
    is_title = F.col("titulo") == F.lit(title)
    before = [tuple(r) for r in table.read().where(is_title)
              .select("titulo", "impacto_jcr").limit(20).collect()]
    table.update_where(is_title, {"impacto_jcr": F.lit(UPDATED_IMPACT)})
    after = [tuple(r) for r in table.read().where(is_title)
             .select("titulo", "impacto_jcr").limit(20).collect()]
    print(f"impact of {title!r}: before {before}, after {after}")
    earliest = table.read(table.earliest_version()).where(is_title)
    return VersionsReport(table, title, before, after, table.history(), earliest)


def _versions_run(spark: SparkSession, root: str) -> VersionsReport:
    store = new_work_dir(spark, "journal_versions")
    return journal_versions_job(spark, root, store, leading_title(spark, root))


def journal_versions_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of the journal table after the update."""
    return _versions_run(spark, root).table.read()


def journal_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the journal table in commit order."""
    return _versions_run(spark, root).history


def journal_time_travel(spark: SparkSession, root: str) -> DataFrame:
    """The updated title's impact in the earliest and the current version."""
    report = _versions_run(spark, root)
    is_title = F.col("titulo") == F.lit(report.title)
    earliest = report.earliest_rows.select(F.lit("earliest").alias("version_read"),
                                           "titulo", "impacto_jcr")
    current = report.table.read().where(is_title).select(
        F.lit("current").alias("version_read"), "titulo", "impacto_jcr")
    return earliest.unionByName(current)


# Expected-result SQL (DuckDB) for the journal queries.
_STANDARDIZE = r"""
  SELECT '{fonte}' AS fonte,
    CASE WHEN regexp_matches(trim(rank, ' \t\n\r' || chr(11) || chr(12)), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(regexp_extract(trim(rank, ' \t\n\r' || chr(11) || chr(12)), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS rank,
    full_journal_title AS titulo, abbreviated_title AS titulo_abreviado,
    trim(issn, ' ') AS issn,
    CASE WHEN regexp_matches(trim(total_cites, ' \t\n\r' || chr(11) || chr(12)), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN TRY_CAST(regexp_extract(trim(total_cites, ' \t\n\r' || chr(11) || chr(12)), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS total_citacoes,
    CASE WHEN regexp_matches(trim(journal_impact_factor, ' \t\n\r' || chr(11) || chr(12)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(journal_impact_factor, ' \t\n\r' || chr(11) || chr(12)) AS DOUBLE) END AS fator_impacto
  FROM {table}
"""
STANDARDIZED_JOURNALS_SQL = ("WITH jcr AS (" + _STANDARDIZE.format(fonte="jcr", table="journal_jcr")
                             + "), sci AS (" + _STANDARDIZE.format(fonte="scimago", table="journal_scimago")
                             + ")\n")

JOURNAL_STANDARDIZE_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT * FROM jcr UNION ALL SELECT * FROM sci
"""

MATCHED_JOURNALS_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT j.issn, j.titulo, j.total_citacoes AS citacoes_jcr, s.total_citacoes AS citacoes_scimago,
       j.fator_impacto AS impacto_jcr, s.fator_impacto AS impacto_scimago
FROM jcr j JOIN sci s ON j.issn = s.issn
WHERE s.fator_impacto IS NOT NULL
"""

JOURNAL_SOURCE_STATS_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT fonte, CAST(COUNT(*) AS BIGINT) AS qtd_linhas, ROUND(AVG(fator_impacto), 2) AS impacto_medio,
       ROUND(MAX(fator_impacto), 2) AS impacto_maximo
FROM (SELECT * FROM jcr UNION ALL SELECT * FROM sci WHERE fator_impacto IS NOT NULL)
GROUP BY fonte
"""

JOURNAL_NULL_METRICS_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT fonte, CAST(COUNT(*) AS BIGINT) AS linhas,
       CAST(COUNT(*) FILTER (WHERE fator_impacto IS NULL) AS BIGINT) AS impacto_nulo,
       CAST(COUNT(*) FILTER (WHERE total_citacoes IS NULL) AS BIGINT) AS citacoes_nulas
FROM (SELECT * FROM jcr UNION ALL SELECT * FROM sci)
GROUP BY fonte
"""

TOP_JOURNALS_BY_IMPACT_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT titulo, fator_impacto, total_citacoes FROM (
  SELECT titulo, fator_impacto, total_citacoes,
         row_number() OVER (PARTITION BY titulo ORDER BY fator_impacto DESC NULLS LAST,
                            total_citacoes DESC NULLS LAST) AS rn
  FROM jcr)
WHERE rn = 1
ORDER BY fator_impacto DESC NULLS LAST, titulo ASC NULLS FIRST
LIMIT 5
"""

CITATION_DISCREPANCIES_TOP5_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT titulo, citacoes_jcr, citacoes_scimago,
       CAST(abs(CAST(citacoes_jcr AS BIGINT) - citacoes_scimago) AS INTEGER) AS diferenca
FROM (SELECT j.issn, j.titulo, j.total_citacoes AS citacoes_jcr, s.total_citacoes AS citacoes_scimago
      FROM jcr j JOIN sci s ON j.issn = s.issn WHERE s.fator_impacto IS NOT NULL)
ORDER BY diferenca DESC NULLS LAST, issn, titulo, citacoes_jcr, citacoes_scimago
LIMIT 5
"""

JOURNAL_KEY_RECONCILE_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT coalesce(a.issn, b.issn) AS issn, a.issn IS NOT NULL AS in_jcr, b.issn IS NOT NULL AS in_scimago,
       CAST(coalesce(a.n, 0) AS BIGINT) AS jcr_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS scimago_rows
FROM (SELECT issn, COUNT(*) AS n FROM jcr WHERE issn IS NOT NULL GROUP BY issn) a
FULL OUTER JOIN (SELECT issn, COUNT(*) AS n FROM sci WHERE issn IS NOT NULL GROUP BY issn) b
ON a.issn = b.issn
"""

JOURNAL_VERSIONS_CURRENT_SQL = STANDARDIZED_JOURNALS_SQL + """
, leader AS (SELECT full_journal_title AS t FROM journal_jcr WHERE rank = '1' LIMIT 1)
SELECT j.issn, j.titulo, j.total_citacoes AS citacoes_jcr, s.total_citacoes AS citacoes_scimago,
       CASE WHEN j.titulo = (SELECT t FROM leader) THEN 999.9 ELSE j.fator_impacto END AS impacto_jcr,
       s.fator_impacto AS impacto_scimago
FROM jcr j JOIN sci s ON j.issn = s.issn
WHERE s.fator_impacto IS NOT NULL AND j.fator_impacto IS NOT NULL
"""

JOURNAL_TITLE_CONFLICTS_SQL = STANDARDIZED_JOURNALS_SQL + """
SELECT a.issn, a.titulo AS titulo_jcr, b.titulo AS titulo_scimago,
       CASE WHEN lower(trim(a.titulo, ' ')) = lower(trim(b.titulo, ' ')) THEN 'case' ELSE 'text' END AS diferenca
FROM (SELECT DISTINCT issn, titulo FROM jcr WHERE issn IS NOT NULL AND titulo IS NOT NULL) a
JOIN (SELECT DISTINCT issn, titulo FROM sci WHERE issn IS NOT NULL AND titulo IS NOT NULL) b
  ON a.issn = b.issn
WHERE a.titulo <> b.titulo
"""
