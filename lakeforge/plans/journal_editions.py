"""A master list of both journal lists, and newer editions merged into a versioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import editions as E
from lakeforge.operators.versions import VersionedTable
from lakeforge.plans.journals import STANDARDIZED_JOURNALS_SQL, journal_standardize, standardized_lists
from lakeforge.session import new_work_dir
from lakeforge.sinks.files import write_parquet

MERGE = "merge edition"


def write_master_list(stacked: DataFrame, path: str) -> DataFrame:
    """Write one row per journal to ``path``, replacing earlier output, and print how many rows have no valid ISSN."""
    for row in stacked.groupBy("fonte").agg(F.count_if(E.clean_issn(F.col("issn")).isNull()).alias("n")).orderBy("fonte").collect():
        print(f"{row['fonte']}: {row['n']} rows left out for want of a valid ISSN")
    write_parquet(E.master_list(stacked), path)
    return stacked.sparkSession.read.parquet(path)


def journal_master_list(spark: SparkSession, root: str) -> DataFrame:
    """Both journal lists as one, a row per journal however its ISSN is written."""
    return write_master_list(journal_standardize(spark, root), new_work_dir(spark, "journal_master_list"))


def publish_edition(table: VersionedTable, edition: DataFrame) -> DataFrame:
    """Merge a standardized ``edition`` into ``table`` as one new version; the journals that it changed."""
    before = table.current_version()
    after = table.commit(E.merge_edition(table.read(), E.one_row_per_journal(edition)), MERGE)
    return E.changed_journals(table.read(before), table.read(after))


def journal_edition_merge(spark: SparkSession, root: str) -> DataFrame:
    """What the second list changes when it is merged into a table of the first one's journals."""
    first, edition = standardized_lists(spark, root)
    table = VersionedTable(spark, new_work_dir(spark, "journal_editions"))
    table.replace(E.one_row_per_journal(first))
    changes = publish_edition(table, edition)
    table.history().show(truncate=False)
    return changes


# Expected-result SQL (DuckDB).
_BEST_ROWS_SQL = STANDARDIZED_JOURNALS_SQL + r"""
, c AS (
  SELECT *, upper(regexp_replace(issn, '[ \t-]', '', 'g')) AS k FROM (SELECT * FROM jcr UNION ALL SELECT * FROM sci)
), b AS (
  SELECT fonte, k[1:4] || '-' || k[5:8] AS issn, titulo, fator_impacto, total_citacoes FROM c
  WHERE regexp_full_match(k, '[0-9]{7}[0-9X]')
  QUALIFY row_number() OVER (PARTITION BY fonte, k ORDER BY fator_impacto DESC NULLS LAST, total_citacoes DESC NULLS LAST, titulo NULLS LAST) = 1
), j AS (SELECT * FROM b WHERE fonte = 'jcr'), s AS (SELECT * FROM b WHERE fonte = 'scimago')
"""

JOURNAL_MASTER_LIST_SQL = _BEST_ROWS_SQL + """
SELECT issn, coalesce(j.titulo, s.titulo) AS titulo,
       CASE WHEN s.fonte IS NULL THEN 'jcr' WHEN j.fonte IS NULL THEN 'scimago' ELSE 'both' END AS sources,
       j.fator_impacto AS impacto_jcr, s.fator_impacto AS impacto_scimago,
       j.total_citacoes AS citacoes_jcr, s.total_citacoes AS citacoes_scimago
FROM j FULL JOIN s USING (issn)
"""

JOURNAL_EDITION_MERGE_SQL = _BEST_ROWS_SQL + """
SELECT * FROM (
  SELECT issn, CASE WHEN j.fonte IS NULL THEN 'inserted' ELSE 'updated' END AS change,
         CASE WHEN j.fonte IS NULL THEN s.titulo ELSE j.titulo END AS titulo,
         j.fator_impacto AS old_impacto, coalesce(s.fator_impacto, j.fator_impacto) AS new_impacto,
         j.total_citacoes AS old_citacoes, coalesce(s.total_citacoes, j.total_citacoes) AS new_citacoes
  FROM s LEFT JOIN j USING (issn))
WHERE change = 'inserted' OR old_impacto IS DISTINCT FROM new_impacto OR old_citacoes IS DISTINCT FROM new_citacoes
"""
