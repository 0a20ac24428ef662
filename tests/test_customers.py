"""Tests for customer name deduplication and household grouping against a pure-Python reference."""

import unicodedata
from collections import defaultdict

from dealsync.plans.customers import deduplicate_customer_names
from dealsync.queries import branches
from tests.plain.cells import clean, extract_digits
from tests.plain.exports import looks
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, table_rows


def test_deduplicates_names_ignoring_case_and_unicode_composition(spark, data_dir):
    known_sources = {
        source["source_db"] for source in table_rows(data_dir, "branch_sources")
    }
    groups = defaultdict(list)
    for row in table_rows(data_dir, "branch_operations"):
        if row["source_db"] in known_sources and (
            name := clean(row["clienterazonsocial"])
        ):
            key = unicodedata.normalize("NFC", name.lower())
            groups[key].append((row["arrival_no"], name, row["source_db"]))
    expected = [
        (
            *min(rows)[:2],
            len(rows),
            len({row[1] for row in rows}),
            len({row[2] for row in rows}),
        )
        for rows in groups.values()
    ]
    assert_same_rows(
        run_with_type_check(branches.collated_customers, spark, data_dir), expected
    )


def test_groups_customers_into_households_by_shared_contact(spark, data_dir):
    household_by_tax_id = {}
    tax_ids_by_contact = defaultdict(set)
    for row in table_rows(data_dir, "branch_operations"):
        if len(tax_id := extract_digits(row["cuitcuil"])) == 11:
            household_by_tax_id[tax_id] = {tax_id}
            contacts = {
                "email": clean(row["email"]).lower(),
                "phone": extract_digits(row["telefono"]),
            }
            for contact_type, contact in contacts.items():
                if looks(contact)[contact_type]:
                    tax_ids_by_contact[contact].add(tax_id)
    for tax_ids in tax_ids_by_contact.values():
        if len(tax_ids) <= 5:
            merged = set().union(*(household_by_tax_id[tax_id] for tax_id in tax_ids))
            household_by_tax_id.update(dict.fromkeys(merged, merged))
    expected = [
        (tax_id, min(group), len(group))
        for tax_id, group in household_by_tax_id.items()
    ]
    assert max(size for _, _, size in expected) > 5
    assert_same_rows(
        run_with_type_check(branches.customer_groups, spark, data_dir), expected
    )


def test_names_with_lookalike_characters_or_space_variants_stay_distinct(spark):
    distinct_names = [
        "Taller Nº 1",
        "Taller No 1",
        "Mª Sol",
        "Ma Sol",
        "Ma\u00a0Sol",
        "Ma\u2003Sol",
        "Munoz",
    ]
    names = [*distinct_names, "Muñoz", "MUN\u0303OZ"]
    schema = "arrival_no bigint, clienterazonsocial string, source_db string"
    deduped_df = deduplicate_customer_names(
        frame(spark, [(i, name, "db") for i, name in enumerate(names)], schema)
    )
    expected = [*((name, 1) for name in distinct_names), ("Muñoz", 2)]
    assert_same_rows(deduped_df.select("customer_name", "n_spellings"), expected)
