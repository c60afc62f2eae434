"""Shared test helpers for loading test data, creating DuckDB views and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table into pandas, replacing null and non-finite floats with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    floats_pdf = pdf.select_dtypes("float")
    return pdf.assign(**floats_pdf.where(np.isfinite(floats_pdf)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"})
    for path in Path(data_dir).glob("*.parquet"):
        pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def _sort_key(value: object) -> tuple:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, value is None)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.6e}") if isinstance(value, float) else value)


def is_close(actual: object, expected: object) -> bool:
    """Return whether two values are equal, comparing floats within tolerance and lists element-wise."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two collections of rows are equal, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first: {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*[column.to_pylist() for column in table.columns], strict=True)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    assert_same_rows(df.collect(), expected)


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query over the tables in ``data_dir``."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_same_rows(_rows(actual), _rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def create_training_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Create a training DataFrame with all rows in sample 0, keyed by row index."""
    columns = {
        "sample": np.zeros(len(labels), np.int32),
        "key": np.arange(len(labels)),
        "label": np.int32(labels),
    }
    return spark.createDataFrame(
        pa.table({**columns, "weight": weights, "features": features.tolist()})
    )


def record_calls(
    monkeypatch: pytest.MonkeyPatch, module: object, name: str
) -> list[tuple]:
    """Spy on a module's function and return a list that records the positional arguments of each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls
