"""The jobs over named tables, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeforge.plans import (api, customers, event_landing, events, ingest, item_loads, journal_editions, journals,
                             lake_inventory, publication, recommendations, sales, sales_loads, seeds, source_audit,
                             streams, text_index, warehouse, words)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "sales-by-state-category": sales.sales_by_state_category,
    "sales-star-join": sales.sales_star_join,
    "sales-summary-deduplicated": sales.sales_summary_deduplicated,
    "orphan-sales": sales.orphan_sales_report,
    "net-revenue-by-month": sales.net_revenue_by_month,
    "invalid-state-codes": sales.invalid_state_codes_report,
    "late-sales-rows": sales.late_sales_rows,
    "customer-state-summary": sales.customer_state_summary,
    "sales-report": warehouse.sales_report,
    "managed-vs-external-drop": warehouse.managed_vs_external_drop,
    "table-row-counts": source_audit.table_row_counts,
    "constraint-violations": source_audit.constraint_violations,
    "duplicate-keys": source_audit.duplicate_keys,
    "email-conflicts": source_audit.email_conflicts,
    "apply-sale-defaults": source_audit.apply_sale_defaults,
    "key-cardinality": source_audit.key_cardinality,
    "approx-key-cardinality": source_audit.approx_key_cardinality,
    "word-count-raw": words.word_count_raw,
    "word-count-normalized": words.word_count_normalized,
    "top-words-raw": words.top_words_raw,
    "top-words-normalized": words.top_words_normalized,
    "corpus-totals": words.corpus_totals,
    "approx-top-words": words.approx_top_words,
    "raw-word-count": words.raw_word_count_report,
    "normalized-word-count": words.normalized_word_count_report,
    "journal-standardize": journals.journal_standardize,
    "journal-source-stats": journals.journal_source_stats,
    "journal-null-metrics": journals.journal_null_metrics,
    "top-journals-by-impact": journals.top_journals_by_impact,
    "citation-discrepancies": journals.citation_discrepancies_top5,
    "journal-key-reconcile": journals.journal_key_reconcile,
    "journal-title-conflicts": journals.journal_title_conflicts,
    "journal-comparison": journals.journal_comparison_report,
    "journal-versions": journals.journal_versions_current,
    "journal-version-history": journals.journal_version_history,
    "journal-time-travel": journals.journal_time_travel,
    "decode-sale-events": events.decode_sale_events,
    "tumbling-sales": events.tumbling_sales_batch,
    "peak-category-windows": events.peak_category_windows,
    "late-events": events.late_events_dropped,
    "duplicate-event-ids": events.duplicate_event_ids,
    "window-sales-stream": streams.window_sales_stream_job,
    "window-sales-sql": streams.window_sales_sql,
    "raw-event-landing": streams.raw_event_landing_job,
    "read-landed-partition": streams.read_landed_partition,
    "landed-events-per-day": streams.landed_events_per_day,
    "api-to-lake": api.api_to_lake,
    "normalize-pages": api.normalize_nested_pages,
    "paged-read-without-total": api.paged_read_without_total,
    "page-coverage": api.page_coverage,
    "api-request-outcomes": api.api_request_outcomes,
    "reconcile-api-names": api.reconcile_api_names,
    "load-audit": api.load_audit_job,
    "sql-source-to-lake": ingest.sql_source_to_lake,
    "append-load": ingest.append_load,
    "lineage-columns": ingest.lineage_columns,
    "load-history": ingest.load_history_log,
    "selected-columns-load": ingest.selected_columns_load,
    "manifest-comparison": publication.manifest_comparison,
    "evidence-publication-check": publication.evidence_publication_check,
    "publish-dataset-copy": publication.publish_dataset_copy,
    "seed-customers": seeds.generate_seed_customers,
    "seed-products": seeds.generate_seed_products,
    "seed-sales": seeds.generate_seed_sales,
    "seed-generation": seeds.seed_generation,
    "event-landing-once": event_landing.idempotent_event_landing,
    "stock-alerts": event_landing.stock_alerts,
    "complete-api-load": item_loads.complete_api_load,
    "repeated-page-records": item_loads.repeated_page_records,
    "item-offers": item_loads.item_offers,
    "constrained-sales-load": sales_loads.constrained_sales_load,
    "customer-merge": customers.customer_merge,
    "customer-value-scores": customers.customer_value_scores,
    "text-search-index": text_index.text_search_index,
    "file-keywords": text_index.file_keywords,
    "also-bought-products": recommendations.also_bought_products,
    "arrival-delays": events.arrival_delay_percentiles,
    "fraud-alerts": event_landing.fraud_alerts,
    "landing-compaction": streams.landing_compaction,
    "journal-master-list": journal_editions.journal_master_list,
    "journal-edition-merge": journal_editions.journal_edition_merge,
    "lake-inventory": lake_inventory.lake_inventory,
}
