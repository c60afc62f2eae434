"""Select and assign cohorts defined by allowed-value and range filters."""

import itertools
import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode_outer,
    flatten,
    from_json,
    get,
    getbit,
    lit,
    when,
    zip_with,
)

from wardlens.functions.columns import quote

OPEN_RANGE = (None, None)
WORD_BITS = 64


@dataclass(frozen=True)
class Cohort:
    """Allowed string values and inclusive ranges, keyed by column name.

    Empty lists and ``None`` bounds are ignored. A null value fails any active filter.
    """

    allowed: Mapping[str, Sequence[str] | None] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )


def cohort_filter(df: DataFrame, cohort: Cohort) -> DataFrame:
    """Filter rows to a single cohort. The predicates can be pushed down to the scan."""
    for name, values in cohort.allowed.items():
        if values:
            df = df.filter(col(quote(name)).isin(*values))
    for name, (low, high) in cohort.ranges.items():
        if low is not None:
            df = df.filter(col(quote(name)) >= low)
        if high is not None:
            df = df.filter(col(quote(name)) <= high)
    return df


class _ColumnIndex(NamedTuple):
    """A bitmap index from a column's values to the cohorts that accept them, with one bit per cohort.

    ``bounds`` holds the sorted values referenced by the filters. ``bitmaps`` has two entries per bound: one for the
    interval below it and one for the bound itself. The last two entries cover values above all bounds and null.
    """

    value: Column
    bound_type: str
    bounds: list
    bitmaps: list[int]

    def bitmap(self, num_words: int) -> Column:
        """Look up the row's value by binary search and return its bitmap as an array of ``num_words`` longs."""
        bounds = _array_literal(self.bounds, self.bound_type)
        strides = [
            1 << power for power in reversed(range(len(self.bounds).bit_length()))
        ]

        def advance_search(num_below: Column, stride: Column) -> Column:
            return when(
                get(bounds, num_below + stride - 1) < self.value, num_below + stride
            ).otherwise(num_below)

        def get_bitmap_position(num_below: Column) -> Column:
            position = 2 * num_below + get(bounds, num_below).eqNullSafe(
                self.value
            ).cast("int")
            return when(self.value.isNull(), len(self.bitmaps) - 1).otherwise(position)

        bitmap_ids = {bitmap: i for i, bitmap in enumerate(dict.fromkeys(self.bitmaps))}
        bitmap_words = [
            np.frombuffer(bitmap.to_bytes(8 * num_words, "little"), "<i8").tolist()
            for bitmap in bitmap_ids
        ]
        position = aggregate(
            _array_literal(strides, "int"), lit(0), advance_search, get_bitmap_position
        )
        return _array_literal(bitmap_words, "array<long>")[
            _array_literal(list(map(bitmap_ids.get, self.bitmaps)), "int")[position]
        ]


def _array_literal(elements: list, element_type: str) -> Column:
    """Build an array literal from JSON, which takes a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")


def _build_list_index(column: str, cohorts: Sequence[Cohort]) -> _ColumnIndex:
    unfiltered_mask, masks_by_value = 0, {}
    for bit, cohort in enumerate(cohorts):
        unfiltered_mask |= (not cohort.allowed.get(column)) << bit
        for value in set(cohort.allowed.get(column) or ()) - {None}:
            masks_by_value[value] = masks_by_value.get(value, 0) | 1 << bit
    bounds = sorted(masks_by_value)
    bitmaps = [
        unfiltered_mask | mask
        for value in bounds
        for mask in (0, masks_by_value[value])
    ]
    return _ColumnIndex(
        col(quote(column)),
        "string",
        bounds,
        [*bitmaps, unfiltered_mask, unfiltered_mask],
    )


def _build_range_index(column: str, cohorts: Sequence[Cohort]) -> _ColumnIndex:
    ranges = [tuple(cohort.ranges.get(column, OPEN_RANGE)) for cohort in cohorts]
    bounds = sorted(
        {
            float(bound)
            for cohort_range in ranges
            for bound in cohort_range
            if bound is not None
        }
    )
    bound_positions = {bound: 2 * i + 1 for i, bound in enumerate(bounds)}
    # Toggle each cohort's bit on at the first entry of its range and off after the last, then take the prefix XOR.
    toggles = [0] * (2 * len(bounds) + 2)
    for bit, (low, high) in enumerate(ranges):
        first = bound_positions.get(low, 0)
        last = bound_positions.get(high, 2 * len(bounds))
        if first <= last:
            toggles[first] ^= 1 << bit
            toggles[last + 1] ^= 1 << bit
    unfiltered_mask = sum(
        (cohort_range == OPEN_RANGE) << bit for bit, cohort_range in enumerate(ranges)
    )
    bitmaps = [*itertools.accumulate(toggles[:-1], operator.xor), unfiltered_mask]
    return _ColumnIndex(col(quote(column)), "double", bounds, bitmaps)


def with_cohort_ids(df: DataFrame, cohorts: Mapping[int, Cohort]) -> DataFrame:
    """Add ``cohort_ids``, an array of the cohorts each row belongs to.

    Instead of evaluating every cohort's filters, this looks up each filtered column's value in a bitmap index
    and intersects the resulting bitmaps, 64 cohorts at a time.
    """
    definitions = list(cohorts.values())
    id_batches = list(itertools.batched(cohorts, WORD_BITS))
    indexes = [
        *[
            _build_list_index(name, definitions)
            for name in sorted(
                {name for cohort in definitions for name in cohort.allowed}
            )
        ],
        *[
            _build_range_index(name, definitions)
            for name in sorted(
                {name for cohort in definitions for name in cohort.ranges}
            )
        ],
    ]
    bitmaps = [index.bitmap(len(id_batches)) for index in indexes] or [
        _array_literal([-1] * len(id_batches), "long")
    ]
    membership = reduce(
        lambda acc, bitmap: zip_with(acc, bitmap, lambda a, b: a.bitwiseAND(b)), bitmaps
    )

    def decode_word(word: Column, cohort_ids: Column) -> Column:
        return when(
            word != 0, F.filter(cohort_ids, lambda _, bit: getbit(word, bit) == 1)
        ).otherwise(array())

    return df.withColumn(
        "cohort_ids",
        flatten(
            zip_with(membership, _array_literal(id_batches, "array<long>"), decode_word)
        ),
    )


def assign_cohorts(df: DataFrame, cohorts: Mapping[int, Cohort]) -> DataFrame:
    """Explode each row into one row per matching cohort, adding ``cohort_id``.

    This needs no join or shuffle, so aggregating by cohort still benefits from map-side partial aggregation.
    """
    # With a plain explode, Spark would evaluate the array a second time to check whether it is empty.
    exploded_df = with_cohort_ids(df, cohorts).withColumn(
        "cohort_id", explode_outer("cohort_ids")
    )
    return exploded_df.filter(col("cohort_id").isNotNull()).drop("cohort_ids")
