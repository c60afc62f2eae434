"""Expressions for parsing yes/no text columns and flagging non-null values."""

import itertools
import operator
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, lower, when

from wardlens.functions.columns import exclude_from_codegen, quote

# Matching is case-insensitive but does not trim whitespace: "yes " is neither yes nor no.
YES_VALUES = ("yes", "true", "1")
NO_VALUES = ("no", "false", "0")
BLANK_VALUES = ("", "nan", "none", "unknown")


@lru_cache
def _case_variants(words: tuple[str, ...]) -> list[Column]:
    """Return every case variant of the words as a literal. A set lookup is much cheaper than lowercasing each value."""
    variants = {
        "".join(letters)
        for word in words
        for letters in itertools.product(*zip(word, word.upper(), strict=True))
    }
    return [lit(variant) for variant in sorted(variants)]


# Cached because each variant costs a JVM call, and a job checks the same sixty flags repeatedly.
@lru_cache(maxsize=1024)
def _isin_ignore_case(column: str, words: tuple[str, ...]) -> Column:
    return col(quote(column)).isin(_case_variants(words))


def yes_indicator(column: str) -> Column:
    """Return 1 for a yes value and 0 for anything else, including null."""
    return when(_isin_ignore_case(column, YES_VALUES), 1).otherwise(0)


def is_yes(column: str) -> Column:
    """Return whether the column holds a yes value. Never null, so its negation includes unknown values."""
    return coalesce(_isin_ignore_case(column, YES_VALUES), lit(False))


def yes_no_label(column: str) -> Column:
    """Return 1 for yes, 0 for no, and null for any other value."""
    return when(_isin_ignore_case(column, YES_VALUES), 1).when(
        _isin_ignore_case(column, NO_VALUES), 0
    )


def count_flags(columns: Sequence[str]) -> Column:
    """Count the yes values across the columns in each row."""
    return sum(exclude_from_codegen(map(yes_indicator, columns)), lit(0))


def yes_indicators(columns: Sequence[str]) -> Column:
    """Return an array with the :func:`yes_indicator` of each column."""
    return array(*exclude_from_codegen(map(yes_indicator, columns)))


def normalize_yes_no(column: str) -> Column:
    """Lowercase the value, map synonyms to ``yes`` or ``no``, and replace the string ``nan`` with null."""
    value = col(quote(column))
    lowercased = lower(value)
    return (
        when(value.isin("no", "yes"), value)
        .when(_isin_ignore_case(column, NO_VALUES), "no")
        .when(_isin_ignore_case(column, YES_VALUES), "yes")
        .when(lowercased != "nan", lowercased)
    )


def is_blank(column: str) -> Column:
    """Return whether the text is null or a missing-value placeholder from ``BLANK_VALUES``."""
    text = col(quote(column))
    return text.isNull() | lower(text).isin(*BLANK_VALUES)


def all_present_flag(columns: Sequence[str]) -> Column:
    """Return 1 if all of the columns are non-null, otherwise 0."""
    return reduce(
        operator.and_, [col(quote(name)).isNotNull() for name in columns]
    ).cast("int")


def any_present_flag(columns: Sequence[str]) -> Column:
    """Return 1 if any of the columns is non-null, otherwise 0."""
    return reduce(
        operator.or_, [col(quote(name)).isNotNull() for name in columns]
    ).cast("int")
