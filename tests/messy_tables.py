"""Generate a copy of the input tables with nulls, non-finite numbers, edge-case strings, duplicates and hot keys.

All edge-case values are synthetic test data.
"""

import random
from collections.abc import Collection
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens import registry

FILES_PER_TABLE = 3
DIRTY_FRACTION = 0.02

EDGE_CASE_NUMBERS = (
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -7.5,
    12345.678,
)
# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    None,
    "",
    "nan",
    "YES",
    "True",
    " no",
    "0",
    "Unknown",
    "it's",
    "a\\b",
    "é",
    "Ａ",
    "\U0001f600",
)
# Keep these low-cardinality so that some columns are still detected as yes/no or one-hot encoded.
CLEAN_COLUMNS = ("gender", "smoking_status", *registry.STAY_FLAGS)
EDGE_CASE_LINES = (
    "",
    "Case,repeated header",
    '7,"61",male, 80.5 ,+170,"said ""no"", left\\",,2023-02-30 10:00:00,2023-03-01 10:00:00,x,1.,.5,1e3,nan,-0,""',
    '7,61,male,80,170,"never closed,A,,,x,1,1,1,1,1,no',
    "7,61,male,80,170,\\N, ,2023-01-01T10:00:00,2023-01-01 24:00:00,#x,1,1,1,1,1,null",
    "1234567890123456789,,,,,,,,,,,,,,,",
    "000000000000000009,,,,,,,,,,,,,,,",
    "9,,,,,,,,,,,,,,,,",
    "-9,,,,,,,,,,,,,,,",
)


def write_parts(
    table: pa.Table,
    output_dir: Path,
    num_parts: int = FILES_PER_TABLE,
    start_index: int = 0,
) -> None:
    """Write a table to a directory as numbered Parquet part files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    part_size = -(-table.num_rows // num_parts)
    for part in range(num_parts):
        pq.write_table(
            table.slice(part * part_size, part_size),
            output_dir / f"part-{start_index + part}.parquet",
        )


def _inject_dirty_values(
    rows: list[dict],
    schema: pa.Schema,
    chance: random.Random,
    excluded_columns: Collection[str],
) -> None:
    edge_cases_by_type = {
        pa.float64(): EDGE_CASE_NUMBERS,
        pa.string(): EDGE_CASE_STRINGS,
    }
    for field in schema:
        if field.name not in excluded_columns:
            for row in chance.sample(rows, round(DIRTY_FRACTION * len(rows))):
                row[field.name] = chance.choice(
                    edge_cases_by_type.get(field.type, (None,))
                )


def _corrupt_cases(
    rows: list[dict], schema: pa.Schema, chance: random.Random
) -> list[dict]:
    _inject_dirty_values(rows, schema, chance, ("case_id", *CLEAN_COLUMNS))
    for row in rows:
        row.update(
            dialysis="no", urine_output=None, other_history=None, blood_loss=250.0
        )
    positive_row = next(row for row in rows if row[registry.TARGET] == "yes")
    max_case_id = max(row["case_id"] for row in rows)
    return rows + [
        positive_row | {"case_id": max_case_id + 1 + offset}
        for offset in range(len(rows) // 2)
    ]


def _corrupt_lines(
    rows: list[dict], _schema: pa.Schema, _chance: random.Random
) -> list[dict]:
    last_row = max(rows, key=lambda row: row["line_id"])
    return rows + [
        last_row | {"line_id": last_row["line_id"] + n, "line_text": text}
        for n, text in enumerate(EDGE_CASE_LINES, 1)
    ]


def _make_delivery_corruptor(*key_columns: str):
    def corrupt(
        rows: list[dict], schema: pa.Schema, chance: random.Random
    ) -> list[dict]:
        # Redelivered rows must remain exact duplicates, so deduplicate first and recreate them after corruption.
        rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        _inject_dirty_values(rows, schema, chance, key_columns)
        for row in chance.sample(rows, len(rows) // 3):
            row["case_id"] = 7
        rows_with_duplicates = (
            rows + chance.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    return corrupt


def _corrupt_filters(
    rows: list[dict], schema: pa.Schema, _chance: random.Random
) -> list[dict]:
    null_row = dict.fromkeys(schema.names)
    return [
        *rows,
        null_row | {"cohort_id": -1, "governorates": list(EDGE_CASE_STRINGS)},
        null_row | {"cohort_id": 1 << 40, "genders": [None]},
        null_row
        | {"cohort_id": 1000, "age_range": {"low": None, "high": None}, "genders": []},
    ]


def write_messy_copy(source_dir: str, target_dir: Path, seed: int = 1) -> None:
    """Write a corrupted copy of each table as a directory of Parquet part files."""
    corruptors = {
        "surgical_cases": _corrupt_cases,
        "export_lines": _corrupt_lines,
        "risk_requests": _make_delivery_corruptor(
            "request_id", "submitted_at", "received_at"
        ),
        "followup_calls": _make_delivery_corruptor("call_id", "received_at"),
        "past_predictions": _make_delivery_corruptor(
            "prediction_id", "case_id", "model_name", "scored_at"
        ),
        "cohort_filters": _corrupt_filters,
        "deployed_model": lambda rows, *_: rows[::-1],
    }
    for name, corrupt in corruptors.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = corrupt(table.to_pylist(), table.schema, random.Random(seed))
        write_parts(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
