"""Map each plan that produces exact results to its reference SQL."""

from ordertally.plans import (
    additive_streams,
    bounded_streams,
    current_streams,
    customers,
    documents,
    feed_quality,
    feed_streams,
    merges,
    order_quality,
    recovery,
    sql_streams,
    stateful_streams,
    totals,
)

EXACT_PLANS = {
    feed_streams.stream_update_replace_totals: feed_streams.FEED_TOTALS_SQL,
    feed_streams.stream_stateless_additive_totals: feed_streams.ADDITIVE_FEED_TOTALS_SQL,
    feed_streams.stream_repaired_feed_totals: feed_streams.REPAIRED_FEED_TOTALS_SQL,
    feed_streams.stream_append_flat_lines: feed_streams.FEED_ITEMS_SQL,
    feed_streams.stream_live_totals_read: feed_streams.LIVE_QUERY_RESULTS_SQL,
    feed_streams.stream_state_sizes: feed_streams.STATE_SIZES_SQL,
    sql_streams.stream_sql_product_sales: sql_streams.PRODUCT_SALES_SQL,
    sql_streams.stream_sql_state_deliveries: sql_streams.STATE_DELIVERIES_SQL,
    sql_streams.stream_merge_column_rules: sql_streams.TOTALS_BY_COLUMN_RULES_SQL,
    bounded_streams.stream_append_closed_days: bounded_streams.CLOSED_DAYS_SQL,
    bounded_streams.stream_order_additions: bounded_streams.ORDER_ADDITIONS_SQL,
    recovery.quarantine_replay: recovery.RECOVERED_TOTALS_SQL,
    stateful_streams.stream_update_changelog: stateful_streams.CHANGELOG_SQL,
    stateful_streams.stream_mode_write_volumes: stateful_streams.WRITE_VOLUMES_SQL,
    stateful_streams.stream_totals_file_export: stateful_streams.EXPORTED_TOTALS_SQL,
    stateful_streams.stream_two_feeds_totals: stateful_streams.COMBINED_TOTALS_SQL,
    stateful_streams.stream_top_customers: stateful_streams.LEADERBOARD_SQL,
    stateful_streams.stream_daily_state_totals: stateful_streams.DAILY_STATE_TOTALS_SQL,
    additive_streams.stream_additive_strict_nulls: additive_streams.STRICTLY_ADDED_TOTALS_SQL,
    additive_streams.stream_additive_takeover: additive_streams.TAKEN_OVER_TOTALS_SQL,
    additive_streams.stream_order_grain_totals: additive_streams.FLAT_FEED_TOTALS_SQL,
    additive_streams.stream_customer_product_totals: additive_streams.CUSTOMER_PRODUCT_TOTALS_SQL,
    additive_streams.stream_fanout_tables: additive_streams.FANNED_OUT_TOTALS_SQL,
    additive_streams.stream_backfill_handover: additive_streams.BACKFILLED_TOTALS_SQL,
    current_streams.stream_corrected_totals: current_streams.CORRECTED_TOTALS_SQL,
    current_streams.stream_order_upsert: current_streams.CURRENT_ORDERS_SQL,
    current_streams.stream_customer_profile_upsert: current_streams.CUSTOMER_PROFILES_SQL,
    current_streams.stream_customer_active_spells: current_streams.ACTIVE_SPELLS_SQL,
    recovery.stream_update_resume_after_stop: recovery.STOPPED_AND_FINAL_TOTALS_SQL,
    recovery.stream_additive_crash_replay: recovery.BATCH_AUDIT_SQL,
    documents.json_orders_read: documents.PARSED_ORDERS_SQL,
    documents.json_orders_read_wrong_shape: documents.SINGLE_ITEM_ORDERS_SQL,
    documents.json_key_repair_read: documents.REPAIRED_ORDERS_SQL,
    documents.order_lines_as_structs: documents.EXPLODED_ITEMS_SQL,
    documents.order_lines_with_fields: documents.EXPLODED_ITEM_FIELDS_SQL,
    documents.order_item_fields_view: documents.ITEM_VIEW_SQL,
    documents.flatten_orders: documents.FLAT_ITEMS_SQL,
    documents.flatten_keep_empty_orders: documents.FLAT_ITEMS_AND_EMPTY_ORDERS_SQL,
    documents.nest_flat_lines: documents.NESTED_ORDERS_SQL,
    totals.customer_totals_exact: totals.CUSTOMER_TOTALS_SQL,
    totals.result_table_float_drift: totals.FLOAT_DRIFT_SQL,
    totals.product_totals: totals.PRODUCT_TOTALS_SQL,
    totals.location_totals: totals.LOCATION_TOTALS_SQL,
    totals.top_products_per_state: totals.BEST_SELLERS_SQL,
    merges.merge_replace_totals: merges.REPLACED_STORED_TOTALS_SQL,
    merges.merge_additive_totals: merges.INCREMENTED_STORED_TOTALS_SQL,
    merges.merge_source_conflicts: merges.SOURCE_CONFLICTS_SQL,
    merges.totals_change_deltas: merges.CHANGE_DELTAS_SQL,
    merges.totals_retract_batch: merges.TOTALS_WITHOUT_MIDDLE_BATCH_SQL,
    feed_quality.json_null_rate_check: feed_quality.NULL_RATES_SQL,
    feed_quality.json_line_quarantine: feed_quality.REJECTED_LINES_SQL,
    feed_quality.json_key_census: feed_quality.KEY_CENSUS_SQL,
    feed_quality.feed_file_audit: feed_quality.FILE_AUDIT_SQL,
    feed_quality.feed_redelivered_files: feed_quality.DUPLICATE_FILES_SQL,
    feed_quality.feed_spelling_losses: feed_quality.MISSPELLED_KEY_LOSSES_SQL,
    order_quality.item_rule_violations: order_quality.RULE_VIOLATIONS_SQL,
    order_quality.order_id_conflicts: order_quality.ID_CONFLICTS_SQL,
    order_quality.late_document_report: order_quality.LATENESS_SQL,
    order_quality.additive_overcount_reconcile: order_quality.OVERCOUNTS_SQL,
    customers.customer_address_history: customers.ADDRESS_HISTORY_SQL,
    customers.linked_customer_totals: customers.LINKED_TOTALS_SQL,
    customers.frequent_product_sets: customers.FREQUENT_SETS_SQL,
}
