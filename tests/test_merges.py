"""Test that merges produce the same registry regardless of delivery order and write only changed rows."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, physical_plan
from wardlens import registry
from wardlens.operators import merging
from wardlens.plans import ingest
from wardlens.sources.releases import require_latest
from wardlens.sources.tables import EXPORT_LINES, FOLLOWUP_CALLS, TableSpec


def _line(line_id: int, day: int, case_id: int, age: int) -> dict:
    file_metadata = {"file_name": "ward.csv", "exported_at": datetime(2024, 1, day)}
    return {
        **file_metadata,
        "line_id": line_id,
        "line_no": 2,
        "line_text": f"{case_id},{age}" + 14 * ",",
    }


def _make_call(
    call_id: int, day: int, case_id: int, answered: str, er_visit: str | None
) -> dict:
    timestamps = {
        "called_at": datetime(2024, 1, 1),
        "received_at": datetime(2024, 1, day),
    }
    return {
        "call_id": call_id,
        "case_id": case_id,
        **timestamps,
        "answered_call": answered,
        "er_visit": er_visit,
    }


# Synthetic deliveries. The newer calls retract one answer, set one to null, and reassign one to another case.
OLD_LINES = [_line(9, 1, 5, 11), _line(8, 1, 250, 12), _line(7, 1, 5000, 13)]
NEW_LINES = [_line(1, 2, 5, 21), _line(2, 2, 5000, 23)]
OLD_CALLS = [
    _make_call(1, 1, 5, "1", "a"),
    _make_call(2, 1, 6, "1", "b"),
    _make_call(3, 1, 7, "1", "c"),
    _make_call(4, 1, 450, "1", "d"),
]
NEW_CALLS = [
    _make_call(1, 2, 5, "no", "a"),
    _make_call(2, 2, 6, "yes", None),
    _make_call(3, 2, 250, "yes", "c"),
]


@pytest.fixture(autouse=True)
def narrow_ranges(monkeypatch):
    monkeypatch.setattr("wardlens.sources.stores.KEYS_PER_RANGE", 200)


def _read_registry(spark, data_dir: str, store: Path | None) -> pd.DataFrame:
    snapshot_df = ingest.snapshot_registry(spark, data_dir, store=store and str(store))
    return snapshot_df.toArrow().to_pandas().set_index("case_id").sort_index()


def _write_delivery(
    small_dir: str, output_dir: Path, table: TableSpec, rows: list[dict]
) -> str:
    """Create a data directory with a symlink to the registry, write ``rows`` as ``table``, and return the directory."""
    output_dir.mkdir()
    (output_dir / "surgical_cases.parquet").symlink_to(
        f"{small_dir}/surgical_cases.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(table.path(small_dir))),
        table.path(str(output_dir)),
    )
    return str(output_dir)


def _merge_in_both_orders(
    spark,
    small_dir: str,
    base_dir: Path,
    job,
    table: TableSpec,
    old_rows: list,
    new_rows: list,
) -> pd.DataFrame:
    """Assert that merging one batch matches merging two deliveries in either order, and return the registry."""
    for name, rows in {
        "old": old_rows,
        "new": new_rows,
        "all": old_rows + new_rows,
    }.items():
        _write_delivery(small_dir, base_dir / name, table, rows)
    deliveries_by_store = {
        "at_once": ["all"],
        "in_order": ["old", "new"],
        "delayed": ["new", "old"],
    }
    for store, deliveries in deliveries_by_store.items():
        for name in deliveries:
            job(spark, str(base_dir / name), str(base_dir / store))
    single_batch_pdf, *incremental_pdfs = (
        _read_registry(spark, small_dir, base_dir / store)
        for store in deliveries_by_store
    )
    for incremental_pdf in incremental_pdfs:
        pd.testing.assert_frame_equal(incremental_pdf, single_batch_pdf)
    return single_batch_pdf


def _read_written_case_ids(spark, store: Path) -> list[int]:
    """Return the sorted case IDs of the registry rows written by the latest run."""
    files = Path(require_latest(spark, str(store)).path).glob(
        f"{ingest.MERGED_CASES}*/*/*.parquet"
    )
    return sorted(
        case_id
        for file in files
        for case_id in pq.ParquetFile(file).read()["case_id"].to_pylist()
    )


def test_late_arriving_export_does_not_overwrite_newer_data(spark, small_dir, tmp_path):
    job = ingest.upsert_registry_export
    merged_pdf = _merge_in_both_orders(
        spark, small_dir, tmp_path, job, EXPORT_LINES, OLD_LINES, NEW_LINES
    )
    assert (
        list(merged_pdf.age[[5, 250, 5000]]) == [21, 12, 23] and len(merged_pdf) == 801
    )
    assert _read_written_case_ids(spark, tmp_path / "in_order") == [5, 5000]
    assert _read_written_case_ids(spark, tmp_path / "delayed") == [250]


def test_correction_retracts_previously_merged_answer(spark, small_dir, tmp_path):
    job = ingest.merge_followup_calls
    merged_pdf = _merge_in_both_orders(
        spark, small_dir, tmp_path, job, FOLLOWUP_CALLS, OLD_CALLS, NEW_CALLS
    )
    expected = _read_registry(spark, small_dir, None)
    expected.loc[[250, 450], "er_visit"] = ["c", "d"]
    pd.testing.assert_frame_equal(merged_pdf, expected)
    assert _read_written_case_ids(spark, tmp_path / "in_order") == [5, 6, 7, 250]
    assert _read_written_case_ids(spark, tmp_path / "delayed") == [450]
    merge_log_df = require_latest(spark, str(tmp_path / "in_order")).read(
        ingest.MERGE_LOG
    )
    assert_rows(merge_log_df["case_id", "er_visit"], [(6, None), (250, "c")])


def test_early_arriving_call_is_merged_once_its_case_exists(spark, small_dir, tmp_path):
    early_calls = [
        _make_call(1, 1, 5000, "yes", "a"),
        _make_call(2, 1, 6000, "yes", "b"),
        _make_call(3, 1, 5, "yes", "c"),
    ]
    store = str(tmp_path / "store")
    ingest.merge_followup_calls(
        spark,
        _write_delivery(small_dir, tmp_path / "early", FOLLOWUP_CALLS, early_calls),
        store,
    )
    ingest.upsert_registry_export(
        spark,
        _write_delivery(small_dir, tmp_path / "case", EXPORT_LINES, NEW_LINES),
        store,
    )
    merged_df = ingest.merge_followup_calls(
        spark, _write_delivery(small_dir, tmp_path / "none", FOLLOWUP_CALLS, []), store
    )
    assert_rows(
        merged_df.where("calls_used > 0")["case_id", "calls_used", "er_visit"],
        [(5, 1, "c"), (5000, 1, "a")],
    )
    assert_rows(
        require_latest(spark, store).read(ingest.REJECTED_CALLS).select("call_id"),
        [(2,)],
    )
    assert _read_written_case_ids(spark, tmp_path / "store") == [5000]


def test_stored_calls_are_reapplied_after_new_registry_snapshot(
    spark, small_dir, tmp_path
):
    store = str(tmp_path / "store")
    ingest.merge_followup_calls(
        spark,
        _write_delivery(small_dir, tmp_path / "old", FOLLOWUP_CALLS, OLD_CALLS),
        store,
    )
    ingest.snapshot_registry(spark, small_dir, store)
    merged_df = ingest.merge_followup_calls(
        spark, _write_delivery(small_dir, tmp_path / "none", FOLLOWUP_CALLS, []), store
    )
    assert_rows(
        merged_df.where("calls_used > 0")["case_id", "er_visit"],
        [(5, "a"), (6, "b"), (7, "c"), (450, "d")],
    )


@pytest.mark.parametrize(
    "job", [ingest.upsert_registry_export, ingest.merge_followup_calls]
)
def test_merge_is_idempotent_and_preserves_other_columns(
    spark, messy_dir, messy_cases, tmp_path, job
):
    job(spark, messy_dir, str(tmp_path))
    first_run_pdf = _read_registry(spark, messy_dir, tmp_path)
    job(spark, messy_dir, str(tmp_path))
    pd.testing.assert_frame_equal(
        _read_registry(spark, messy_dir, tmp_path), first_run_pdf
    )
    unchanged_columns = [*registry.HISTORY_FLAGS, "patient_name"]
    assert list(first_run_pdf) == list(messy_cases)
    pd.testing.assert_frame_equal(
        first_run_pdf.loc[messy_cases.index, unchanged_columns],
        messy_cases[unchanged_columns],
    )
    assert (
        first_run_pdf.drop(messy_cases.index)[unchanged_columns].isna().all(axis=None)
    )


@pytest.mark.parametrize("words", [1, merging.FILTER_WORDS])
def test_upsert_shuffles_only_candidate_rows_when_too_large_to_broadcast(
    spark, monkeypatch, as_if_large, words
):
    monkeypatch.setattr(merging, "FILTER_WORDS", words)
    target_rows = [(key, key, "old") for key in (*range(300), 11)] + [(None, -1, "old")]
    changes_df = spark.createDataFrame(
        [(key, "new") for key in range(0, 400, 10)], "key int, state string"
    )
    merged_df, _ = merging.upsert(
        spark.createDataFrame(target_rows, "key long, other long, state string"),
        changes_df,
        "key",
    )
    plan = physical_plan(merged_df)
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan
    expected = [
        (key, other, "new" if other % 10 == 0 else state)
        for key, other, state in target_rows
    ]
    expected += [(key, None, "new") for key in range(300, 400, 10)]
    assert sorted(map(tuple, merged_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
