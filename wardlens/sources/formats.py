"""Read and write tables as Parquet or CSV."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StructType

from wardlens.sources import files
from wardlens.sources.csv_records import read_records

# The CSV options let free text round-trip: whitespace, quotes, line breaks, and empty strings as distinct from null.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    },
}


def _get_format_options(fmt: str) -> dict[str, str]:
    if fmt not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {fmt!r}; choose from {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[fmt]


def _read(
    spark: SparkSession, path: str, fmt: str, schema: StructType | str | None
) -> DataFrame:
    reader = spark.read.format(fmt).options(**_get_format_options(fmt))
    return (reader if schema is None else reader.schema(schema)).load(path)


def _is_spark_output_dir(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a ``_SUCCESS`` marker or partition directories."""
    return any(
        re.fullmatch(r"_SUCCESS|[^=]+=(?!.*\.(csv|txt)).*", name)
        for name in files.list_dir(spark, path)
    )


def load_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table from a file, directory or glob pattern. CSV requires a schema because types are never inferred.

    The first line of a CSV file is its header, empty lines are skipped, and values that fail to parse become null.
    Files can be split across tasks even with multiline records; see :mod:`~wardlens.sources.csv_records`. Only Spark
    output directories are read without splitting, since each of their files was written by a single task.
    """
    if schema is None and fmt == "csv":
        raise ValueError("Reading CSV needs an explicit schema")
    if fmt != "csv" or _is_spark_output_dir(spark, path):
        return _read(spark, path, fmt, schema)
    records = read_records(spark, [path], full_names=True).filter(
        (col("line_no") > 1) & (col("line_text") != "")
    )
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return records.select(
        from_csv("line_text", ddl, _get_format_options(fmt)).alias("cells")
    ).select("cells.*")


def save_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table to a new path and return a DataFrame backed by the written files."""
    df.write.format(fmt).options(**_get_format_options(fmt)).save(
        path, partitionBy=list(partition_by) or None
    )
    saved_df = _read(df.sparkSession, path, fmt, df.schema)
    return saved_df.select(df.columns) if partition_by else saved_df
