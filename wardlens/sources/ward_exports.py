"""Read and parse the wards' CSV exports of new and corrected cases.

Spark's CSV reader silently repairs malformed quoting and fails a whole record for one invalid number.
Here each line is validated first, then parsed into strings with the explicit header schema, and
only then cast field by field, so an invalid value nulls only its own field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, nullif, when

from wardlens.functions.columns import quote
from wardlens.sources.sheets import CSV_FIELD, column_name
from wardlens.sources.tables import SURGICAL_CASES

# The wards' headers in file order, two of them misspelt at the source.
HEADERS = (
    "Case",
    "Age",
    "Gender",
    "Weight",
    "Height",
    "Descriptions",
    "BloodGroup",
    "Admission Date",
    "Date of Surgery",
    "Surgery",
    "Pre-Creatinine",
    "Pre HB",
    "Platelet befor eDischarge",
    "Number of ransfused packet cells",
    "Duration of hospitalization (days)",
    "Complication Post Surgery",
)
EXPORT_FIELDS = tuple(map(column_name, HEADERS))

_HEADER_PREFIX = "Case,"
_HEADER_SCHEMA = ", ".join(f"{quote(header)} string" for header in HEADERS)
_CASE_ID_PATTERN = r'(?:[0-9]{1,18}|"[0-9]{1,18}")'
_VALID_LINE_PATTERN = rf"\A{_CASE_ID_PATTERN}(?:,{CSV_FIELD}){{{len(HEADERS) - 1}}}\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_export_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files as raw lines, with columns ``file_name``, ``exported_at`` and ``line_text``."""
    return spark.read.text(list(paths)).select(
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("exported_at"),
        col("value").alias("line_text"),
    )


def _cast_if_valid(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return nullif(text, lit(""))
    pattern = _TIMESTAMP_PATTERN if data_type == "timestamp_ntz" else _NUMBER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_export_lines(lines_df: DataFrame, as_text: Sequence[str] = ()) -> DataFrame:
    """Drop empty and header lines, then add the ``accepted`` flag and the typed export fields.

    A line is accepted if it has exactly 16 correctly quoted fields and starts with a case ID; the
    fields of rejected lines are null. Empty fields become null, as do numbers that are not plain
    decimals and timestamps not in ``yyyy-MM-dd HH:mm:ss`` format. String fields and the fields
    named in ``as_text`` are preserved verbatim.
    """
    text = col("line_text")
    parsed_df = (
        lines_df.filter((text != "") & ~text.startswith(_HEADER_PREFIX))
        .withColumn("accepted", text.rlike(_VALID_LINE_PATTERN))
        .withColumn(
            "fields",
            when(col("accepted"), from_csv(text, _HEADER_SCHEMA, {"escape": '"'})),
        )
    )
    column_types = SURGICAL_CASES.columns | dict.fromkeys(as_text, "string")
    fields = [
        _cast_if_valid(col("fields")[header], column_types[name]).alias(name)
        for header, name in zip(HEADERS, EXPORT_FIELDS, strict=True)
    ]
    return parsed_df.select(*lines_df.columns, "accepted", *fields)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with only their original columns."""
    return parsed_df.filter(~col("accepted")).drop("accepted", *EXPORT_FIELDS)
