"""Tests that compare each SQL-expressible query with its reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from dealsync.queries import (
    audit,
    audit_sql,
    branches,
    branches_sql,
    feed,
    feed_sql,
    records,
    records_sql,
    sheet,
    sheet_sql,
    streams,
    streams_sql,
    sync,
    sync_sql,
)
from tests.result_types import run_with_type_check
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    sync.range_sync: sync_sql.RANGE_SYNC,
    sync.range_sync_dry_run: sync_sql.RANGE_SYNC_DRY_RUN,
    sync.range_sync_audit: sync_sql.RANGE_SYNC_AUDIT,
    sync.initial_load: sync_sql.INITIAL_LOAD,
    sync.incremental_sync: sync_sql.INCREMENTAL_SYNC,
    sync.write_batches: sync_sql.WRITE_BATCHES,
    sync.branch_action_counts: sync_sql.BRANCH_ACTION_COUNTS,
    sync.sync_field_changes: sync_sql.SYNC_FIELD_CHANGES,
    sync.format_only_differences: sync_sql.FORMAT_ONLY_DIFFERENCES,
    sync.target_only_rows: sync_sql.TARGET_ONLY_ROWS,
    sync.range_missed_deals: sync_sql.RANGE_MISSED_DEALS,
    sync.sheet_deal_lookup: sync_sql.SHEET_DEAL_LOOKUP,
    branches.branch_extract: branches_sql.BRANCH_EXTRACT,
    branches.chronological_extract: branches_sql.CHRONOLOGICAL_EXTRACT,
    branches.source_summary: branches_sql.SOURCE_SUMMARY,
    branches.latest_operations: branches_sql.LATEST_OPERATIONS,
    branches.clean_cells: branches_sql.CLEAN_CELLS,
    branches.normalize_prices: branches_sql.NORMALIZE_PRICES,
    branches.canonical_dates: branches_sql.CANONICAL_DATES,
    branches.display_rows: branches_sql.DISPLAY_ROWS,
    branches.invalid_date_warnings: branches_sql.INVALID_DATE_WARNINGS,
    branches.source_value_patterns: branches_sql.SOURCE_VALUE_PATTERNS,
    sheet.target_snapshot: sheet_sql.TARGET_SNAPSHOT,
    sheet.target_duplicate_keys: sheet_sql.TARGET_DUPLICATE_KEYS,
    sheet.comparison_values: sheet_sql.COMPARISON_VALUES,
    sheet.follow_up_check: sheet_sql.FOLLOW_UP_CHECK,
    sheet.follow_up_summary: sheet_sql.FOLLOW_UP_SUMMARY,
    sheet.visible_export: sheet_sql.VISIBLE_EXPORT,
    feed.staging_profile: feed_sql.STAGING_PROFILE,
    feed.incremental_extract: feed_sql.INCREMENTAL_EXTRACT,
    feed.latest_staging: feed_sql.LATEST_STAGING,
    feed.expected_changes: feed_sql.EXPECTED_CHANGES,
    feed.change_report: feed_sql.CHANGE_REPORT,
    feed.insert_report: feed_sql.INSERT_REPORT,
    feed.status_distribution: feed_sql.STATUS_DISTRIBUTION,
    feed.status_transitions: feed_sql.STATUS_TRANSITIONS,
    feed.expected_vs_synced: feed_sql.EXPECTED_VS_SYNCED,
    feed.first_seen_keys: feed_sql.FIRST_SEEN_KEYS,
    feed.capped_repeats: feed_sql.CAPPED_REPEATS,
    records.record_clean: records_sql.RECORD_CLEAN,
    records.record_plan: records_sql.RECORD_PLAN,
    records.record_sync: records_sql.RECORD_SYNC,
    records.record_sync_dry_run: records_sql.RECORD_SYNC_DRY_RUN,
    audit.audit_entries: audit_sql.AUDIT_ENTRIES,
    audit.audit_metrics: audit_sql.AUDIT_METRICS,
    audit.audit_summary: audit_sql.AUDIT_SUMMARY,
    audit.audit_run_state: audit_sql.AUDIT_RUN_STATE,
    audit.audit_detail_lines: audit_sql.AUDIT_DETAIL_LINES,
    audit.source_error_digest: audit_sql.SOURCE_ERROR_DIGEST,
    audit.entity_audit_history: audit_sql.ENTITY_AUDIT_HISTORY,
    audit.process_daily_health: audit_sql.PROCESS_DAILY_HEALTH,
    streams.stream_incremental_sync: streams_sql.STREAM_INCREMENTAL_SYNC,
    streams.stream_branch_sync: streams_sql.STREAM_BRANCH_SYNC,
    streams.stream_status_counts: streams_sql.STREAM_STATUS_COUNTS,
    streams.stream_last_versions: streams_sql.STREAM_LAST_VERSIONS,
    streams.stream_audit_counts: streams_sql.STREAM_AUDIT_COUNTS,
}


@cache
def comparisons(spark, data_dir, queries):
    """Compare each query with its reference SQL and return the completed futures, keyed by query.

    Small jobs leave most cores idle, so several comparisons run concurrently.
    """

    def compare(query):
        assert_matches_sql(
            run_with_type_check(query, spark, data_dir), data_dir, SQL_BY_QUERY[query]
        )

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query, request):
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    selected_queries = tuple(
        dict.fromkeys(case.callspec.params["query"] for case in cases)
    )
    comparisons(spark, data_dir, selected_queries)[query].result()
