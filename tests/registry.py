"""Every job of the library by name, as tests see it."""

from shelfmark.plans import (docs, extracts, generate, members, models, pages, payloads,
                             replication, reports, streams, upkeep)

JOBS = {
"rent_late_rows": replication.rent_late_rows,
        "orphan_rents": reports.orphan_rents,
        "replication_drift_rents": replication.replication_drift_rents,
        "active_rentals_vs_stock": reports.active_rentals_vs_stock,
        "top_rented_books": reports.top_rented_books,
        "rentals_by_genre_weekday": reports.rentals_by_genre_weekday,
        "member_rental_summary": reports.member_rental_summary,
        "approx_distinct_renters_daily": reports.approx_distinct_renters_daily,
        "approx_rental_length_quantiles": reports.approx_rental_length_quantiles,
        "genre_label_variants": reports.genre_label_variants,
        "extract_freshness": reports.extract_freshness,
        "snapshot_books": models.snapshot_books,
        "snapshot_members": models.snapshot_members,
        "snapshot_rents": models.snapshot_rents,
        "book_state_as_of": models.book_state_as_of,
        "member_state_as_of": models.member_state_as_of,
        "book_stock_changes": models.book_stock_changes,
        "find_duplicate_keys": reports.find_duplicate_keys,
        "find_null_values": reports.find_null_values,
        "distinct_key_counts": reports.distinct_key_counts,
        "replicate_books": replication.replicate_books,
        "replicate_members": replication.replicate_members,
        "replicate_rents": replication.replicate_rents,
        "stage_rent_batches": replication.stage_rent_batches,
        "extract_source_window": reports.extract_source_window,
        "backfill_staging_days": replication.backfill_staging_days,
        "table_high_watermarks": reports.table_high_watermarks,
        "src_books": models.src_books,
        "src_members": models.src_members,
        "src_rents": models.src_rents,
        "dim_books": models.dim_books,
        "dim_members": models.dim_members,
        "dim_genre": models.dim_genre,
        "fct_rent_transactions": models.fct_rent_transactions,
        "mart_rent_transactions": models.mart_rent_transactions,
        "mart_rent_transactions_rebuild": models.mart_rent_transactions_rebuild,
        "mart_rebuild_drift": models.mart_rebuild_drift,
        "refresh_library_models": models.refresh_library_models,
        "extract_page_metrics": pages.extract_page_metrics,
        "page_cards": pages.page_cards,
        "page_rejects": pages.page_rejects,
        "metric_daily_series": pages.metric_daily_series,
        "metric_daily_changes": pages.metric_daily_changes,
        "page_label_audit": pages.page_label_audit,
        "retry_failed_replication_run": replication.retry_failed_replication_run,
        "scan_source_books": reports.scan_source_books,
        "catalogue_works": payloads.catalogue_works,
        "catalogue_page_slice": payloads.catalogue_page_slice,
        "person_full_names": payloads.person_full_names,
        "api_call_health": payloads.api_call_health,
        "assign_dense_ids": payloads.assign_dense_ids,
        "infer_csv_types": extracts.infer_csv_types,
        "derive_load_schema": extracts.derive_load_schema,
        "ingest_book_csv_extracts": extracts.ingest_book_csv_extracts,
        "csv_roundtrip_members": extracts.csv_roundtrip_members,
        "upsert_member_batch": members.upsert_member_batch,
        "classify_merge_actions": members.classify_merge_actions,
        "primary_key_violations": members.primary_key_violations,
        "insert_new_members": members.insert_new_members,
        "sample_foreign_keys": generate.sample_foreign_keys,
        "generate_library_data": generate.generate_library_data,
        "publish_model_docs": docs.publish_model_docs,
        "platform_totals_daily": pages.platform_totals_daily,
        "recover_dropped_rows": upkeep.recover_dropped_rows,
        "test_library_models": upkeep.test_library_models,
        "refresh_history_hourly": upkeep.refresh_history_hourly,
        "staging_compaction": upkeep.staging_compaction,
        "publish_layer_databases": docs.publish_layer_databases,
        "stream_rent_upserts": streams.stream_rent_upserts,
        "stream_book_history": streams.stream_book_history,
        "stream_rent_mart": streams.stream_rent_mart,
        "stream_page_metrics": streams.stream_page_metrics,
}
