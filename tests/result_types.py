"""Expected data types of query output columns, keyed by column name with a few query overrides."""

from dealsync.schema import STAGING_NUMERIC_TYPES

_NAMES_BY_TYPE = {
    "bigint": """
        appends approx_customers approx_deals approx_rows arrival_no batch_no batch_seq body_rows
        byte_offset call_id change_no changed_fields deals deletes duplicates entry_no errors
        extracted extraidos file_no first_arrival_no first_id first_row group_size header_row_no
        host_extracted id id_ejecucion id_proceso inserts kept_row kept_sheet_id key_no keyless
        known_id last_id last_run_id line_no loaded mark_after mark_used metric_value new_mark noop
        noops p01 p50 p99 pending_updates prod_runs read_id record_no row_no run_id seq sheet_id
        sheet_row staging_rows state_rows synced_id target_rows test_runs updates warnings""",
    "int": """
        attempts column_no deal_date_col delivery_col first_contact_col host_group item_no
        n_aligned n_chars n_names n_sampled n_warnings orden_bloque price_col round_no run_no
        sale_date_col second_contact_col status_col used_cols warning_no""",
    "boolean": """
        first_contact_ok has_notes in_extract is_mark is_next_step is_repeat keep_detail readable
        recorded second_contact_ok starts_group status_ok""",
    "double": """
        approx_share confidence content_score match_share mean_days sale_probability score
        sold_share""",
    "array<string>": "added cells changed_columns changes column_mapping header source_columns",
    "date": "run_day",
    "array<struct<field:string,val:string>>": "payload",
    "array<int>": "bad_positions",
    "timestamp": "last_called_at",
}
_TYPES = {
    name: dtype for dtype, names in _NAMES_BY_TYPE.items() for name in names.split()
}
_TYPES_BY_PREFIX = {
    **dict.fromkeys(["n", "rows", "lines", "skipped"], "bigint"),
    "p": "double",
}

_TYPED_STAGING_QUERIES = """capped_repeats expected_vs_synced first_seen_keys history_staging_load
    latest_staging replay_feed sample_keys"""
_TYPE_OVERRIDES = {
    **dict.fromkeys(_TYPED_STAGING_QUERIES.split(), STAGING_NUMERIC_TYPES),
    "expected_changes": {
        "n_changes": "int",
        "changes": "array<struct<field:string,old_value:string,new_value:string>>",
    },
    "header_row_detect": {"score": "int"},
    "row_triage": {"n_filled": "int"},
    "sale_outcome_model": {"label": "int"},
    "sink_delivery": {"n_writes": "int", "n_sends": "int"},
}


def run_with_type_check(query, *args):
    """Run the query, assert its column types and return the result.

    Columns with no type declared by name or prefix are expected to be strings.
    """
    result = query(*args)
    declared = _TYPES | _TYPE_OVERRIDES.get(query.__name__, {})
    defaults = {
        name: _TYPES_BY_PREFIX.get(name.partition("_")[0], "string")
        for name in result.columns
    }
    mismatches = [
        (name, dtype)
        for name, dtype in result.dtypes
        if dtype != declared.get(name, defaults[name])
    ]
    assert not mismatches, f"{query.__name__} returns {mismatches}"
    return result
