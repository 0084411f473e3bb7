"""Journal cleaning, matching, rankings and the versioned table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.casting import lenient_double, lenient_int
from lakeforge.operators import journals as J
from lakeforge.operators.versions import VersionedTable
from lakeforge.plans import journals
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

RAW = "rank string, full_journal_title string, abbreviated_title string, issn string, total_cites string, journal_impact_factor string"


@pytest.fixture()
def lists(spark):
    left = spark.createDataFrame([("1", "A", "a", " k1 ", "100", "2.5"),
                                  ("2", "A", "a", "k1", "90", "3.5"),
                                  ("3", "B", "b", "k2", "50", "n/a")], RAW)
    right = spark.createDataFrame([("1", "A", "a", "k1", "70", "2.0"),
                                   ("2", "B", "b", "k2", "55", "1.0"),
                                   ("3", "C", "c", "k3", "5", "n/a")], RAW)
    return J.standardize(left), J.standardize(right)


def test_lenient_numbers(spark):
    texts = ["12.7", "-3.9", " 7 ", "\t8\t", "1,234", "1e3", "", "n/a", "2147483648", "+5",
             "2,5", "<0.1", "Not Available", ".5", "1.5d", "NaN", "Infinity", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", lenient_int(F.col("t")).alias("i"), lenient_double(F.col("t")).alias("d")).collect()
    got = {r.t: (r.i, r.d) for r in rows}
    assert got["12.7"] == (12, 12.7)
    assert got["-3.9"] == (-3, -3.9)
    assert got[" 7 "] == (7, 7.0) and got["\t8\t"] == (8, 8.0)
    assert got["1,234"] == (None, None)
    assert got["1e3"] == (None, 1000.0)
    assert got["2147483648"][0] is None
    assert got["+5"] == (5, 5.0)
    for bad in ("", "n/a", "2,5", "<0.1", "Not Available", "1.5d", "NaN", "Infinity", None):
        assert got[bad][1] is None, bad
    assert got[".5"] == (None, 0.5)


def test_issn_keeps_tabs_and_case(spark):
    df = spark.createDataFrame([("1", "T", "t", "\t0001-000x ", "1", "1")], RAW)
    assert J.standardize(df).first().issn == "\t0001-000x"


def test_matching_cases(lists):
    jcr, sci = lists
    right_only = J.match_sources(jcr, J.drop_null_metric(sci))
    gaps = sorted(abs(r.citacoes_jcr - r.citacoes_scimago) for r in right_only.collect())
    assert gaps == [5, 20, 30]
    both = J.match_sources(J.drop_null_metric(jcr), J.drop_null_metric(sci))
    assert both.count() == 2
    top = {r.titulo: r.fator_impacto for r in J.top_distinct(jcr, 5).collect()}
    assert top["A"] == 3.5


def test_top_discrepancies_nulls_last(spark):
    m = spark.createDataFrame(
        [("i1", "T1", 10, None, 1.0, 1.0), ("i2", "T2", 10, 4, 1.0, 1.0),
         ("i3", "T3", 1, 9, 1.0, 1.0), ("i3", "T3", 1, 9, 1.0, 1.0)],
        "issn string, titulo string, citacoes_jcr int, citacoes_scimago int, "
        "impacto_jcr double, impacto_scimago double")
    got = [tuple(r) for r in J.top_discrepancies(m, 5).collect()]
    assert got == [("T3", 1, 9, 8), ("T3", 1, 9, 8), ("T2", 10, 4, 6), ("T1", 10, None, None)]


def test_top_distinct_null_title_and_ties(spark):
    df = spark.createDataFrame(
        [(None, 5.0, 1), (None, 5.0, 9), ("b", 5.0, 2), ("a", None, 3), ("c", 1.0, None)],
        "titulo string, fator_impacto double, total_citacoes int")
    got = [tuple(r) for r in J.top_distinct(df, 5).collect()]
    assert got == [(None, 5.0, 9), ("b", 5.0, 2), ("c", 1.0, None), ("a", None, 3)]


def test_versions_keep_history(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    df = spark.createDataFrame([("x", 1.0), ("y", 2.0), (None, 3.0)], "titulo string, v double")
    table.replace(df)
    table.update_where(F.col("titulo") == "x", {"v": F.lit(9.5)})
    assert sorted((r.titulo or "", r.v) for r in table.read(1).collect()) == [("", 3.0), ("x", 1.0), ("y", 2.0)]
    assert sorted((r.titulo or "", r.v) for r in table.read().collect()) == [("", 3.0), ("x", 9.5), ("y", 2.0)]
    table.replace(df.where("v > 1"))
    hist = table.history().collect()
    assert [h.version for h in hist] == [1, 2, 3]
    assert [h.row_count for h in hist] == [3, 3, 2]
    assert all(a.committed_at < b.committed_at for a, b in zip(hist, hist[1:]))
    assert table.earliest_version() == 1 and table.read().count() == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (journals.journal_standardize, journals.JOURNAL_STANDARDIZE_SQL),
    (journals.journal_source_stats, journals.JOURNAL_SOURCE_STATS_SQL),
    (journals.journal_null_metrics, journals.JOURNAL_NULL_METRICS_SQL),
    (journals.top_journals_by_impact, journals.TOP_JOURNALS_BY_IMPACT_SQL),
    (journals.citation_discrepancies_top5, journals.CITATION_DISCREPANCIES_TOP5_SQL),
    (journals.journal_key_reconcile, journals.JOURNAL_KEY_RECONCILE_SQL),
    (journals.journal_comparison_report, journals.MATCHED_JOURNALS_SQL),
    (journals.journal_versions_current, journals.JOURNAL_VERSIONS_CURRENT_SQL),
    (journals.journal_title_conflicts, journals.JOURNAL_TITLE_CONFLICTS_SQL),
])
def test_against_sql(spark, scale, fn, sql):
    assert_matches_sql(fn(spark, data_root(scale)), sql, data_root(scale))


def test_comparison_job_writes_both_formats(spark, sf001, scratch_dir):
    report = journals.journal_comparison_job(spark, sf001, scratch_dir)
    csv = spark.read.option("header", True).csv(report.csv_path)
    assert csv.count() == report.figures["rows_written"] == report.matched.count()
    assert set(report.figures["lists"]) == {"jcr", "scimago"}


def test_time_travel(spark, sf001):
    rows = journals.journal_time_travel(spark, sf001).collect()
    earliest = [r for r in rows if r.version_read == "earliest"]
    current = [r for r in rows if r.version_read == "current"]
    assert len(earliest) == len(current) > 0
    assert all(r.impacto_jcr == 999.9 for r in current)
    assert all(r.impacto_jcr != 999.9 for r in earliest)


def test_title_conflicts_kinds(spark):
    left = J.standardize(spark.createDataFrame(
        [("1", "Acta X", "a", "k1", "1", "1"), ("2", "Acta X", "a", "k1", "1", "1"),
         ("3", "Revista Y", "r", "k2", "1", "1"), ("4", None, "n", "k3", "1", "1")], RAW))
    right = J.standardize(spark.createDataFrame(
        [("1", "ACTA X ", "a", "k1", "1", "1"), ("2", "Revista Z", "r", "k2", "1", "1"),
         ("3", "Other", "o", "k3", "1", "1")], RAW))
    got = sorted(tuple(r) for r in J.title_conflicts(left, right).collect())
    assert got == [("k1", "Acta X", "ACTA X ", "case"), ("k2", "Revista Y", "Revista Z", "text")]
