"""Tests for upserts, lookups and change set compaction in range-partitioned tables."""

import random

import pytest

from tests.support import assert_rows, physical_plan
from wardlens.sources import stores
from wardlens.sources.releases import history, publish
from wardlens.sources.small import create_local_df
from wardlens.sources.stores import RangePartitionedTable

SCHEMA = "dose double, id bigint"
INITIAL_ROWS = {id_: 0.0 for id_ in range(60)}


@pytest.fixture(autouse=True)
def narrow_ranges(monkeypatch):
    monkeypatch.setattr(stores, "KEYS_PER_RANGE", 20)


def _open_table(spark, releases) -> RangePartitionedTable:
    return RangePartitionedTable.open(
        releases, "doses", "id", lambda: create_local_df(spark, [], SCHEMA)
    )


def _write_and_reopen(
    spark, store_dir, doses: dict[int, float | None]
) -> RangePartitionedTable:
    """Upsert the doses in a new release and reopen the table."""
    table = _open_table(spark, history(spark, str(store_dir)))
    with publish(spark, str(store_dir)) as release:
        written = table.write(
            release,
            create_local_df(
                spark, [(dose, id_) for id_, dose in doses.items()], SCHEMA
            ),
        )
    reopened = _open_table(spark, history(spark, str(store_dir)))
    assert reopened.parts == written.parts
    return reopened


def _count_change_sets(table: RangePartitionedTable) -> list[int]:
    return [len(partition.changes) for _, partition in sorted(table.parts.items())]


def test_random_upserts_match_dict_updates(spark, tmp_path, as_if_large):
    rng, expected = random.Random(1), dict(INITIAL_ROWS)
    _write_and_reopen(spark, tmp_path, INITIAL_ROWS)
    for batch_size in (3, 0, 6, 25, 4):
        doses = {
            id_: rng.choice([None, 0.0, rng.random()])
            for id_ in rng.sample(range(-30, 90), batch_size)
        }
        expected |= doses
        assert_rows(
            _write_and_reopen(spark, tmp_path, doses).rows,
            [(dose, id_) for id_, dose in expected.items()],
        )


def test_range_is_compacted_after_too_many_change_sets_or_changed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_SETS", 2)
    _write_and_reopen(spark, tmp_path, INITIAL_ROWS)
    assert _count_change_sets(
        _write_and_reopen(spark, tmp_path, {1: 1.0, 21: 1.0})
    ) == [1, 1, 0]
    table = _write_and_reopen(
        spark, tmp_path, {1: 2.0, **dict.fromkeys(range(22, 26), 2.0)}
    )
    assert _count_change_sets(table) == [2, 0, 0]
    assert_rows(
        table.rows.filter("id IN (1, 21, 22)"), [(2.0, 1), (1.0, 21), (2.0, 22)]
    )
    table = _write_and_reopen(spark, tmp_path, {2: 3.0})
    assert _count_change_sets(table) == [0, 0, 0] and "Join" not in physical_plan(
        table.rows
    )
    assert_rows(table.rows.filter("id < 3"), [(0.0, 0), (2.0, 1), (3.0, 2)])


def test_unchanged_rows_are_not_rewritten_and_lookup_prunes_partitions(spark, tmp_path):
    doses = INITIAL_ROWS | {1: None, 2: float("nan")}
    table = _write_and_reopen(spark, tmp_path, doses)
    assert _write_and_reopen(spark, tmp_path, doses).parts == table.parts
    matched_df = table.matching(
        create_local_df(spark, [(25,), (25,), (None,), (999,)], "id bigint")
    )
    assert_rows(matched_df, [(0.0, 25)])
    assert {uri.split("/")[-2] for uri in matched_df.inputFiles()} == {"key_range=1"}


def test_interrupted_write_is_not_committed_and_missing_snapshot_raises(
    spark, tmp_path
):
    _write_and_reopen(spark, tmp_path, INITIAL_ROWS)
    table = _write_and_reopen(spark, tmp_path, {1: 1.0})
    with pytest.raises(InterruptedError), publish(spark, str(tmp_path)) as release:
        table.write(release, create_local_df(spark, [(9.0, 1)], SCHEMA))
        raise InterruptedError
    releases = list(history(spark, str(tmp_path)))
    assert_rows(_open_table(spark, releases).rows.filter("dose > 0"), [(1.0, 1)])
    with pytest.raises(FileNotFoundError, match=r"key ranges \[0\]"):
        _open_table(spark, releases[:1])
