"""Select columns by type or name, and filter rows by completeness or flags."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wardlens.sources.small import create_local_df

KINDS = ("number", "text", "time")
# Name tokens that mark an identifier column. Matched as whole words: "id" must not match "dyslipidemia".
IDENTIFIER_WORDS = frozenset({"id", "name", "phone"})

_CATEGORICAL = {"role": "categorical"}


def get_column_kind(field: StructField) -> str:
    """Classify a column as ``number``, ``time`` or ``text``; categorical columns count as text."""
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return "time"
    is_categorical = _CATEGORICAL.items() <= field.metadata.items()
    return (
        "number"
        if isinstance(field.dataType, NumericType) and not is_categorical
        else "text"
    )


def mark_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Tag numeric columns as categorical for profiling and selection. Their values stay numeric."""
    for name in columns:
        df = df.withMetadata(name, _CATEGORICAL)
    return df


def columns_by_type(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    return [field.name for field in df.schema if get_column_kind(field) == kind]


def select_by_type(df: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and all columns of the given kind."""
    return df.select(
        *keep, *[name for name in columns_by_type(df, kind) if name not in keep]
    )


def columns_by_name(
    names: Iterable[str], include: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names containing any ``include`` substring and no ``exclude`` substring, case-insensitively."""
    return [
        name
        for name in names
        if any(substring.lower() in name.lower() for substring in include)
        and not any(substring.lower() in name.lower() for substring in exclude)
    ]


def is_identifier(name: str) -> bool:
    """Return whether a snake_case column name suggests a personal identifier."""
    return not IDENTIFIER_WORDS.isdisjoint(name.lower().split("_"))


def exclude_leakage(
    df: DataFrame, columns_by_reason: Mapping[str, Iterable[str]]
) -> tuple[DataFrame, DataFrame]:
    """Drop the listed columns and return the result with a log of each dropped ``column_name`` and its ``reason``."""
    reasons = {
        name: reason for reason, names in columns_by_reason.items() for name in names
    }
    dropped = [(name, reasons[name]) for name in df.columns if name in reasons]
    return df.drop(*reasons), create_local_df(
        df.sparkSession, dropped, "column_name string, reason string"
    )


def complete_cases(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in any of ``columns``, then select ``keep`` and ``columns``."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df.select(*keep, *columns)


def flag_subsets(df: DataFrame, flags: Mapping[str, str]) -> dict[str, DataFrame]:
    """Map each subset name to the rows where its 0/1 flag column is 1."""
    return {subset: df.filter(col(flag) == 1) for subset, flag in flags.items()}
