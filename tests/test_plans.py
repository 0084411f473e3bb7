"""Physical plans: partial aggregation, top-k, pruning, pushdown, and no Python
evaluation in jobs that built-in expressions can express."""

from __future__ import annotations

import pytest

from lakeforge.plans import events, journals, sales, source_audit, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("fn", [
    sales.sales_by_state_category, sales.sales_star_join, sales.orphan_sales_report,
    words.word_count_raw, words.corpus_totals, journals.journal_comparison_report,
    journals.top_journals_by_impact, events.decode_sale_events, events.tumbling_sales_batch,
    source_audit.constraint_violations, source_audit.approx_key_cardinality,
])
def test_no_python_evaluation(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_word_counts_aggregate_partially(spark, sf001):
    plan = plan_of(words.word_count_raw(spark, sf001))
    assert "partial_count" in plan


def test_top_words_is_a_bounded_top_k(spark, sf001):
    plan = plan_of(words.top_words_raw(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "limit=20" in plan


def test_journal_match_reads_only_used_columns(spark, sf001):
    plan = plan_of(journals.matched_journals(spark, sf001))
    assert "ReadSchema: struct<full_journal_title:string,issn:string,total_cites:string," in plan
    assert "abbreviated_title" not in plan and "rank" not in plan


def test_flagship_pushes_key_filters(spark, sf001):
    plan = plan_of(sales.sales_by_state_category(spark, sf001))
    assert "PushedFilters: [IsNotNull(produto_id), IsNotNull(cliente_id)]" in plan


def test_event_time_filter_stays_after_the_spread(spark, sf001):
    plan = plan_of(events.tumbling_sales_batch(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line]
    assert scan and "jsonObjectKeys" not in scan[0] and "from_json" not in scan[0].lower()
    assert "RoundRobinPartitioning" in plan
