"""Input table schemas, and readers for batch and streaming jobs.

A data directory holds each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardlens import registry
from wardlens.functions.columns import quote
from wardlens.functions.numbers import finite_or_null
from wardlens.sources import files
from wardlens.sources.formats import load_table

# Below this much compressed data per task, the cost of a shuffle outweighs the extra parallelism.
MIN_TASK_BYTES = 512 << 10


@dataclass(frozen=True)
class TableSpec:
    """An input table's name and column types; the first column is the record key."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table as stored, raising ``ValueError`` if a required column is missing.

        Set ``spread`` for jobs with expensive per-row work. It repartitions a table with too few
        input splits to saturate the cluster, and has no effect on a large one.
        """
        df = spark.read.parquet(self.path(data_dir))
        require_columns(df, self.columns, self.name)
        return repartition_if_needed(df, next(iter(self.columns))) if spread else df

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they are added."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{files.escape_glob(data_dir)}/{{{self.name}.parquet}}")


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a Parquet scan by ``key`` if it has too few files and row groups to saturate the cluster.

    The shuffle is worthwhile for jobs with expensive per-row work. Large or well-split tables are returned unchanged.
    """
    spark, uris = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if parallelism <= 2 * len(uris):
        return df
    num_partitions = min(
        parallelism,
        sum(files.get_path_stats(spark, unquote(uri)).bytes for uri in uris)
        // MIN_TASK_BYTES,
    )
    if num_partitions <= 2 * len(uris):
        return df
    num_splits = min(
        df.rdd.getNumPartitions(),
        sum(files.count_row_groups(spark, uri) for uri in uris),
    )
    return (
        df.repartition(num_partitions, key) if num_partitions > 2 * num_splits else df
    )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def _get_registry_types(names: Iterable[str]) -> dict[str, str]:
    types = {
        registry.CASE_ID: "bigint",
        **dict.fromkeys(registry.DATE_COLUMNS, "timestamp_ntz"),
        **dict.fromkeys(registry.MEASURES, "double"),
        **dict.fromkeys(registry.DERIVED_PREDICTORS, "int"),
    }
    return {name: types.get(name, "string") for name in names}


SURGICAL_CASES = TableSpec("surgical_cases", _get_registry_types(registry.CASE_COLUMNS))
EXPORT_LINES = TableSpec(
    "export_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "exported_at": "timestamp_ntz",
        "line_text": "string",
    },
)
SHEET_LINES = TableSpec(
    "registry_sheet_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
)
RISK_REQUESTS = TableSpec(
    "risk_requests",
    {
        "request_id": "bigint",
        "case_id": "bigint",
        "surgeon_code": "string",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **_get_registry_types(registry.REQUEST_FIELDS),
    },
)
FOLLOWUP_CALLS = TableSpec(
    "followup_calls",
    {
        "call_id": "bigint",
        "case_id": "bigint",
        "called_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **_get_registry_types(("answered_call", *registry.FOLLOW_UP_FLAGS, "note")),
    },
)
PAST_PREDICTIONS = TableSpec(
    "past_predictions",
    {
        "prediction_id": "bigint",
        "case_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "label": "int",
    },
)
COHORT_FILTERS = TableSpec(
    "cohort_filters",
    {
        "cohort_id": "bigint",
        "cohort_name": "string",
        **dict.fromkeys(
            ("genders", "governorates", "bmi_categories", "emergency_statuses"),
            "array<string>",
        ),
        **dict.fromkeys(("age_range", "comorbidity_range"), "struct<low:int,high:int>"),
    },
)
DEPLOYED_MODEL = TableSpec(
    "deployed_model",
    {
        "feature": "string",
        "slot": "int",
        "kind": "string",
        "fill_value": "double",
        "levels": "array<string>",
        "center": "double",
        "scale": "double",
        "coefficient": "double",
    },
)


def nonfinite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since operators treat only null as a missing numeric value."""
    return df.select(
        *[
            (
                finite_or_null(field.name).alias(field.name, metadata=field.metadata)
                if field.dataType.typeName() in ("double", "float")
                else quote(field.name)
            )
            for field in df.schema
        ]
    )


def read_cases(
    spark: SparkSession, data_dir: str, spread: bool = False, source: str | None = None
) -> DataFrame:
    """Read the case registry for analysis, replacing non-finite numbers with null.

    ``source`` is the path of a Parquet table to read instead, such as the cleaned registry.
    """
    return nonfinite_to_null(
        load_table(spark, source)
        if source
        else SURGICAL_CASES.read(spark, data_dir, spread)
    )
