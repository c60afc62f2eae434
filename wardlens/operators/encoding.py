"""Categorical encoding: binary, fixed-mapping, label and one-hot."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    struct,
    when,
)

from wardlens.functions.columns import quote
from wardlens.functions.flags import is_blank, yes_indicator, yes_no_label
from wardlens.operators.imputation import UNKNOWN
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import row_numbers, assign_range_slices, top_rows
from wardlens.operators.reshape import count_values
from wardlens.sources.scratch import materialize
from wardlens.sources.small import create_local_df

ONE_HOT_LEVELS = 10
# A column's codes are inlined up to this many levels, broadcast up to this size, and shuffle-joined otherwise.
MAX_INLINE_LEVELS = 32
BROADCAST_BYTES = 16 << 20


def sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Replace non-word characters with underscores and add a numeric suffix to case-insensitive duplicates."""
    seen, result = set(), []
    for name in names:
        candidate = base_name = re.sub(r"\W", "_", name) or "_"
        suffix = 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


def binary_encode(
    df: DataFrame, columns: Iterable[str], keep_null: bool = False
) -> DataFrame:
    """Encode yes/no columns as 1 and 0. Unknown values become 0, or null with ``keep_null``."""
    return df.withColumns(
        {name: (yes_no_label if keep_null else yes_indicator)(name) for name in columns}
    )


def map_encode(column: str, codes: Mapping[str, int]) -> Column:
    """Encode a column using a fixed mapping. Unmapped values become null."""
    entries = [lit(item) for entry in codes.items() for item in entry]
    return create_map(*entries).cast("map<string, int>")[col(quote(column))]


class Indicator(NamedTuple):
    """One 0/1 column of a one-hot encoding."""

    column_name: str
    level: str
    indicator: str

    @property
    def value(self) -> Column:
        return col(quote(self.column_name)).eqNullSafe(self.level).cast("int")


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], max_levels: int = ONE_HOT_LEVELS
) -> list[Indicator]:
    """Return one indicator per level, in sorted order, for each column with 2 to ``max_levels`` levels."""
    levels = defaultdict(list)
    for row in top_rows(
        count_values(df, columns), ["column_name"], ["value"], max_levels + 1
    ).collect():
        levels[row.column_name].append(row.value)
    pairs = [
        (name, level)
        for name in columns
        if 2 <= len(levels[name]) <= max_levels
        for level in sorted(levels[name])
    ]
    names = sanitize_column_names(
        [*df.columns, *[f"{name}_{level}" for name, level in pairs]]
    )[len(df.columns) :]
    return [Indicator(*pair, name) for pair, name in zip(pairs, names, strict=True)]


def one_hot(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Replace the source columns with their one-hot indicators. Null and unseen values encode as all zeros."""
    indicator_cols = [
        indicator.value.alias(indicator.indicator) for indicator in indicators
    ]
    return df.select("*", *indicator_cols).drop(
        *{indicator.column_name for indicator in indicators}
    )


@dataclass(frozen=True)
class ColumnCodes:
    """In-memory metadata for one column's vocabulary. ``levels`` is set only for low-cardinality columns."""

    size: int
    fill_code: float
    levels: tuple[str, ...] | None
    bytes: int = 0

    def code(self, column: str, joined_code_col: str | None = None) -> Column:
        """Return the column's code, read from ``joined_code_col`` if given or else looked up in ``levels``.

        Nulls and missing-value placeholders that are not levels get the fill code. Other unseen values get 0.
        """
        known_code = joined_code_col or map_encode(
            column, {level: self.levels.index(level) for level in self.levels}
        )
        fallback_code = (
            when(is_blank(column), self.fill_code).otherwise(0)
            if self.fill_code
            else lit(0)
        )
        return coalesce(known_code, fallback_code)


@dataclass(frozen=True)
class Vocabulary:
    """Label encoding for string columns: each value maps to its 0-based index in the column's sorted values.

    ``table`` has ``column_name``, ``value``, ``code``, the count ``n``, ``is_fill`` marking the mode,
    and the column's ``size`` and ``bytes``. It stays distributed, since a column may have as many
    distinct values as rows. It is ``None`` when the vocabulary is defined entirely by ``levels``.
    """

    columns: Mapping[str, ColumnCodes]
    table: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the vocabulary. A column with no values gets the single level ``Unknown``."""
        counts_df = assign_range_slices(
            count_values(df, columns), ["column_name"], ["value"]
        )
        stats_df = counts_df.groupBy("column_name").agg(
            F.min(struct(-col("n"), "value"))["value"].alias("mode"),
            F.sum(octet_length("value") + 16).alias("bytes"),
        )
        names_df = create_local_df(
            df.sparkSession, [(name,) for name in columns], "column_name string"
        )
        codes_df = (
            row_numbers(counts_df, ["column_name"], ["value"])
            .join(broadcast(stats_df), "column_name")
            .select(
                "column_name",
                "value",
                (col("position") - 1).cast("int").alias("code"),
                "n",
                (col("value") == col("mode")).alias("is_fill"),
                col("group_size").alias("size"),
                "bytes",
            )
        )
        empty_columns_df = names_df.join(
            broadcast(stats_df), "column_name", "left_anti"
        )
        defaults = {
            "value": UNKNOWN,
            "code": 0,
            "n": 0,
            "is_fill": True,
            "size": 1,
            "bytes": 0,
        }
        placeholders_df = empty_columns_df.withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        return cls.from_table(materialize(codes_df.unionByName(placeholders_df)))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a vocabulary from its saved table."""
        rows_by_column = defaultdict(list)
        for row in table.filter(
            col("is_fill") | (col("size") <= MAX_INLINE_LEVELS)
        ).collect():
            rows_by_column[row.column_name].append(row)
        columns = {}
        for name, rows in rows_by_column.items():
            fill = next(row for row in rows if row.is_fill)
            levels = tuple(row.value for row in sorted(rows, key=lambda row: row.code))
            columns[name] = ColumnCodes(
                fill.size,
                fill.code,
                levels if len(levels) == fill.size else None,
                fill.bytes,
            )
        return cls(columns, table)

    def label_encode(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Replace the columns with their codes. Missing values get the mode's code and unseen values get 0."""
        encoded, code_cols = {}, {}
        for name in columns:
            codes = self.columns[name]
            if codes.levels is None:
                code_cols[name] = f"_code_{len(code_cols)}"
                lookup_df = self.table.filter(col("column_name") == name)
                lookup_df = lookup_df.select(
                    col("value").alias(name), col("code").alias(code_cols[name]), "n"
                )
                if codes.bytes <= BROADCAST_BYTES:
                    df = df.join(broadcast(lookup_df), name, "left").select(
                        *map(quote, df.columns), code_cols[name]
                    )
                else:
                    df = lookup_join(df, lookup_df, [name], code_cols[name])
            encoded[name] = codes.code(name, code_cols.get(name))
        return df.withColumns(encoded).drop(*code_cols.values())
