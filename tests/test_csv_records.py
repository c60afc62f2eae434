"""Test that a CSV file split across tasks yields the same records as Python's ``csv``. All files are synthetic."""

import csv
import gzip
import io
import random
from collections.abc import Iterator

import pytest

from tests.support import assert_rows
from wardlens.sources import csv_records
from wardlens.sources.csv_records import read_physical_lines, read_records


@pytest.fixture
def small_ranges(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _generate_csv(seed: int, line_terminator: str) -> str:
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    field_values = [
        "",
        "x",
        "a,b",
        'say "hi"',
        '"',
        "one\ntwo",
        "\n",
        "\r\n\r\n",
        "lone\rreturn",
        '"\n""\n"',
        "é字😀",
        '\\",\n',
    ]
    rows = [rng.choices(field_values, k=4) for _ in range(150)]
    rows[70][1] = "a note that runs through several ranges\n" * 70
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def _generate_malformed_csv(seed: int) -> str:
    """Generate CSV text with stray, unclosed and doubled quotes at random positions."""
    return (
        "".join(
            random.Random(seed).choices(
                ['"', '"', ",", "\n", "\r", "\r\n", "ab", " "], k=4000
            )
        )
        + "end"
    )


def _reference_records(file_name: str, content: str) -> list[tuple]:
    lines = io.StringIO(content, newline="").readlines()
    reader = csv.reader(lines)
    records = []
    start_line = 0
    for _ in reader:
        records.append(
            (
                file_name,
                start_line + 1,
                "".join(lines[start_line : reader.line_num]).rstrip("\r\n"),
            )
        )
        start_line = reader.line_num
    return records


def test_splits_starting_inside_quoted_fields_match_csv_reader(
    spark, tmp_path, small_ranges
):
    contents = {
        "unix.csv": _generate_csv(1, "\n"),
        "windows.csv": _generate_csv(2, "\r\n"),
        "returns.csv": _generate_csv(3, "\r"),
        "packed.csv.gz": _generate_csv(4, "\n"),
        "unclosed.csv": 'a,b\n1,"never closed\n' + "2,3\n" * 400,
        "empty.csv": "",
        **{f"noise{seed}.csv": _generate_malformed_csv(seed) for seed in range(3)},
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(
            gzip.compress(content.encode()) if name.endswith("gz") else content.encode()
        )
    lines_df = read_physical_lines(spark, [f"{tmp_path}/unix.csv"])
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() >= 8

    records_df = read_records(spark, [f"{tmp_path}/{name}" for name in contents])
    assert_rows(
        records_df,
        [
            record
            for name, content in contents.items()
            for record in _reference_records(name, content)
        ],
    )


def test_unclosed_quote_respects_max_record_lines_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    (tmp_path / "open.csv").write_text('a\n"b\nc\nd\ne\nf\n')
    records_df = read_records(spark, [f"{tmp_path}/open.csv"]).drop("file_name")
    assert_rows(records_df, [(1, "a"), (2, '"b\nc\nd'), (5, "e"), (6, "f")])
