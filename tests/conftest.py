"""Shared fixtures for the Spark session and test data directories."""

import contextlib
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_messy_copy
from tests.support import get_data_dir, read_pandas_table
from wardlens.session import build_session

TEST_LIMIT_OVERRIDES = {
    "sources.small.BROADCAST_ROWS": 1,
    "operators.ordering.SLICE_BYTES": 0,
    "operators.ordering.SLICES_PER_TASK": 1,
    "operators.joins.HOT_KEYS": 2,
    "operators.joins.MIN_SALT_ROWS": 2,
    "operators.encoding.BROADCAST_BYTES": 0,
    "operators.rank_correlation.BROADCAST_RANKS": 40,
    "operators.kdtree.LEAF_POINTS": 16,
    "operators.neighbours.BROADCAST_NUMBERS": 0,
    "operators.neighbours.TASK_ROWS": 64,
    "operators.neighbours.MAX_TASKS": 16,
    "operators.neighbours.SAMPLE_PER_REGION": 32,
    "operators.neighbour_graph.TILE_ROWS": 64,
    "operators.array_sums.FETCHED_TASKS": 0,
    "operators.array_sums.CHUNK_NUMBERS": 64,
    "models.boosting.TASK_PAIRS": (1000, 1500),
    "models.fitting.MAX_TASK_ROWS": 300,
    "sources.stores.KEYS_PER_RANGE": 500,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so the tests run in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    # Start Spark outside the repository so workers cannot import the package, as on a cluster without it installed.
    with contextlib.chdir(scratch_dir):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower every size threshold so that small tables exercise the large-table code paths."""
    for limit, value in TEST_LIMIT_OVERRIDES.items():
        monkeypatch.setattr(f"wardlens.{limit}", value)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run the test twice, covering both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest dataset."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def learning_dir() -> str:
    """Return the directory of a dataset with enough labelled cases to train a model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest dataset with every data quality issue jobs must tolerate, and return its path."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_copy(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def messy_cases(messy_dir: str) -> pd.DataFrame:
    """Load the messy surgical cases, indexed by ``case_id``, with missing numeric values as NaN."""
    return read_pandas_table(messy_dir, "surgical_cases").set_index("case_id")
