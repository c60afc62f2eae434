"""Tests for reading inputs and publishing outputs atomically."""

import csv
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, record_calls, physical_plan
from wardlens.session import run_concurrently, temporary_settings
from wardlens.sources import csv_records, files, releases, scratch, tables
from wardlens.sources.formats import load_table, save_table
from wardlens.sources.small import collect_at_most, create_local_df


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_preserves_edge_case_values(spark, tmp_path, fmt):
    # Synthetic notes covering every CSV special character.
    notes = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "back\\slash\\",
        "two\nlines\r\n",
        "#جراحة",
        "x" * 20_000,
    ]
    rows = [
        (id_, note, 0.1 * id_ or None, datetime(2023, 9, 3, 0, 30, 0, id_))
        for id_, note in enumerate(notes)
    ]
    df = create_local_df(
        spark, rows, "id bigint, note string, dose double, at timestamp_ntz"
    )
    assert_rows(save_table(df, str(tmp_path / "table"), fmt), rows)


def test_multiline_csv_is_read_in_multiple_splits(spark, tmp_path, monkeypatch):
    # Synthetic notes in two files with the same name but different line endings.
    notes = [
        "#first",
        " padded ",
        'a "quote",\na comma',
        "back\\slash\\",
        "two\nlines\r\n",
        "\n\n",
        "جراحة",
        "",
        None,
    ]
    rows = [
        (notes[id_ % 9], id_, id_ / 4, datetime(2023, 9, 3, 0, 30, 0, id_))
        for id_ in range(300)
    ]
    for ward, line_ending in (("east", "\n"), ("west", "\r\n")):
        (tmp_path / ward).mkdir()
        with open(
            tmp_path / ward / "cases.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(
                file, lineterminator=line_ending, quoting=csv.QUOTE_STRINGS
            )
            records = [("\\N" if note is None else note, *rest) for note, *rest in rows]
            writer.writerows(
                [
                    ("note", "id", "dose", "at"),
                    *records,
                    (),
                    ("odd", "seven", 1, "soon"),
                ]
            )
    materialize_calls = record_calls(monkeypatch, csv_records, "materialize")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        schema = "note string, id long, dose double, at timestamp_ntz"
        df = load_table(spark, f"{tmp_path}/*/cases.csv", "csv", schema)
        assert materialize_calls[0][0].select("range_start").distinct().count() >= 6
    assert_rows(df, 2 * [*rows, ("odd", None, 1.0, None)])


def test_partitioned_csv_loads_with_partition_column(spark, tmp_path):
    df = create_local_df(spark, [("a\nb", 1), (None, 2)], "note string, ward int")
    save_table(df, str(tmp_path / "table"), "csv", ["ward"])
    assert_rows(
        load_table(spark, str(tmp_path / "table"), "csv", df.schema), df.collect()
    )


def test_csv_requires_explicit_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="explicit schema"):
        load_table(spark, str(tmp_path), "csv")


def test_schema_error_names_missing_column(spark, small_dir, tmp_path):
    cases = pq.read_table(f"{small_dir}/surgical_cases.parquet")
    pq.write_table(cases.drop_columns("weight"), tmp_path / "surgical_cases.parquet")
    with pytest.raises(ValueError, match="lacks the required columns: weight"):
        tables.read_cases(spark, str(tmp_path))


def test_repartitions_only_tables_with_too_few_partitions(
    spark, small_dir, messy_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 40_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert "Exchange" in physical_plan(tables.read_cases(spark, small_dir, spread=True))
    assert "Exchange" not in physical_plan(
        tables.read_cases(spark, messy_dir, spread=True)
    )


def test_repartition_handles_special_characters_in_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    path = str(tmp_path / "ward é+100%20")
    spark.range(10, numPartitions=1).write.parquet(path)
    assert "Exchange" in physical_plan(
        tables.repartition_if_needed(spark.read.parquet(path), "id")
    )


def test_rerun_replaces_release_and_failed_run_leaves_it_unchanged(spark, tmp_path):
    out_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        releases.require_latest(spark, out_dir)
    with releases.publish(spark, out_dir) as release:
        release.write_all({"a": spark.range(1), "b": spark.range(1)})
    with releases.publish(spark, out_dir) as release:
        release.write("a", spark.range(2))
    with pytest.raises(KeyboardInterrupt), releases.publish(spark, out_dir) as release:
        release.write("a", spark.range(3))
        raise KeyboardInterrupt
    latest = releases.require_latest(spark, out_dir)
    assert latest.read("a").count() == 2 and not latest.has("b")


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    (path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.get_app_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_job_deletes_its_unreferenced_scratch_tables(spark):
    existing_df = scratch.materialize(spark.range(1))
    created_dfs = []

    @scratch.releasing_scratch
    def job():
        created_dfs.extend(
            run_concurrently(spark, 2 * [lambda: scratch.materialize(existing_df)])
        )
        return created_dfs[0]

    assert job().count() == 1
    still_exists = [
        files.exists(spark, df.inputFiles()[0]) for df in (existing_df, *created_dfs)
    ]
    assert still_exists == [True, True, False]
