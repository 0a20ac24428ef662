"""Tests for change log output and deal sampling for replay feeds."""

from collections import Counter

import pytest

from dealsync.jobs.change_log import write_change_log
from dealsync.plans.replay import sample_deals
from dealsync.queries import feed, inputs
from dealsync.schema import STAGING_SCHEMA
from tests.result_types import run_with_type_check
from tests.support import assert_same_rows, frame, read_json_lines, table_rows


def test_writes_change_log_as_json(spark, tmp_path):
    versions = [
        {"id": 5, "prereserva": 1, "color": "rojo"},
        {"id": 7, "prereserva": 1, "color": " rojo"},
        {"id": 9, "prereserva": 1, "color": "azul "},
    ]
    write_change_log(frame(spark, versions, STAGING_SCHEMA), str(tmp_path))
    assert read_json_lines(tmp_path / "summary") == [
        {"total": 3, "append": 1, "update": 1, "noop": 1}
    ]
    changes = read_json_lines(tmp_path / "changes")
    history = read_json_lines(tmp_path / "history")
    assert [record["expected_action"] for record in changes] == [
        "append",
        "noop",
        "update",
    ]
    assert changes[2]["changes"] == [
        {"field": "color", "old_value": "rojo", "new_value": "azul"}
    ]
    assert [record["data"]["color"] for record in history] == ["rojo", "rojo", "azul"]


def get_deal_histories(data_dir, deal_keys):
    """Yield (version, is_repeat) for the given deals, ordered by id."""
    seen = set()
    for row in sorted(
        table_rows(data_dir, "staging_operations"), key=lambda row: row["id"]
    ):
        if row["prereserva"] in deal_keys:
            yield row, row["prereserva"] in seen
            seen.add(row["prereserva"])


def test_sample_keeps_full_histories_and_replay_truncates_them(spark, data_dir):
    sample_rows = run_with_type_check(feed.sample_keys, spark, data_dir).collect()
    deal_keys = {row.prereserva for row in sample_rows}
    assert len(deal_keys) == 20 and None not in deal_keys
    versions = list(get_deal_histories(data_dir, deal_keys))
    expected = [
        (v["id"], v["prereserva"], v["estadoavance"], is_repeat)
        for v, is_repeat in versions
    ]
    assert_same_rows(sample_rows, expected)

    excluded_ids = [version["id"] for version, is_repeat in versions if is_repeat][10:]
    replay_rows = [
        (is_repeat, *v.values())
        for v, is_repeat in versions
        if v["id"] not in excluded_ids
    ]
    assert_same_rows(
        run_with_type_check(feed.replay_feed, spark, data_dir),
        [(i, *v) for i, v in enumerate(replay_rows, 1)],
    )


def test_sample_depends_only_on_seed_and_deal_keys(spark, odd_dir):
    def get_sampled_keys(staging_df, seed):
        return frozenset(
            row.prereserva for row in sample_deals(staging_df, 10, seed).collect()
        )

    staging_df = inputs.staging(spark, odd_dir)
    deduped_df = staging_df.dropDuplicates(["prereserva"]).repartition(3)
    samples = Counter(
        [
            get_sampled_keys(staging_df, 1),
            get_sampled_keys(deduped_df, 1),
            get_sampled_keys(staging_df, 2),
        ]
    )
    assert list(samples.values()) == [2, 1]
    with pytest.raises(ValueError, match="can't draw 1000"):
        sample_deals(staging_df, 1000, 1)


def test_missing_staging_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="staging_operations"):
        feed.staging_profile(spark, str(tmp_path))
