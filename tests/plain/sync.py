"""Reference implementation of the sync (extract, deduplicate, upsert), on lists of dicts."""

from collections import Counter

from dealsync.schema import DEAL_KEY_COLUMNS, SYNC_COLUMNS, USER_COLUMNS
from tests.plain.cells import clean, normalize_for_comparison, format_for_display


def deal_key(row):
    return tuple(clean(row[name]) for name in DEAL_KEY_COLUMNS)


def extract_branch_rows(operations, catalog, start, end):
    branch_by_db = {
        source["source_db"]: source["sucursal_origen"] for source in catalog
    }
    return [
        row | {"sucursal_origen": branch_by_db[row["source_db"]]}
        for row in operations
        if row["source_db"] in branch_by_db
        and start <= (row["fechaprereserva"] or "") <= end
    ]


def latest_branch_deals(rows):
    oldest_first = sorted(
        rows, key=lambda row: (row["fechaprereserva"], row["arrival_no"])
    )
    latest_by_key = {deal_key(row): row for row in oldest_first if all(deal_key(row))}
    return sorted(
        latest_by_key.values(), key=lambda row: (row["fechaprereserva"], deal_key(row))
    )


def latest_staged_deals(staging):
    latest_by_key = {
        row["prereserva"]: row for row in sorted(staging, key=lambda row: row["id"])
    }
    latest_by_key.pop(None, None)
    str_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in sorted(latest_by_key.values(), key=lambda row: row["id"])
    ]
    return [
        row | {"sucursal_origen": "TEST", "nrosucursal": row["sucursal"]}
        for row in str_rows
    ]


def upsert(sheet, latest_deals):
    """Upsert the deals into the sheet and return the resulting rows and the count per action."""
    rows = {row["sheet_row"]: row for row in sheet}
    position_by_key = {deal_key(rows[position]): position for position in sorted(rows)}
    last_position = max(rows, default=1)
    action_counts = Counter()
    for deal in latest_deals:
        new = {name: format_for_display(name, deal.get(name)) for name in SYNC_COLUMNS}
        old = rows.get(position_by_key.get(deal_key(deal)))
        if old and all(
            normalize_for_comparison(n, old[n]) == normalize_for_comparison(n, new[n])
            for n in SYNC_COLUMNS
        ):
            action_counts["noops"] += 1
            continue
        action_counts["updates" if old else "inserts"] += 1
        position = old["sheet_row"] if old else last_position + action_counts["inserts"]
        user_values = {name: clean(old and old[name]) for name in USER_COLUMNS}
        rows[position] = {"sheet_row": position, **new, **user_values}
    return list(rows.values()), action_counts
