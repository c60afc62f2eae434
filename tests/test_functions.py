"""Test edge cases of the column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tests.support import is_close
from wardlens.functions import clinical, dates, flags, numbers, risk
from wardlens.functions.columns import quote
from wardlens.operators.encoding import map_encode
from wardlens.sources.small import create_local_df

NAN, INF = float("nan"), float("inf")
ANSWERS = ["yes", "TRUE", "1", "No", "fAlSe", "0", "yes ", "", "NaN", "?", None]


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expression: Column, values: list, data_type: str = "double") -> list:
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate


def test_yes_no_parsing_is_case_insensitive_and_does_not_trim(apply):
    assert apply(flags.yes_no_label("x"), ANSWERS, "string") == [
        1,
        1,
        1,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert apply(flags.is_yes("x"), ANSWERS, "string") == [True] * 3 + [False] * 8
    assert apply(flags.count_flags(["x", "x"]), ANSWERS, "string") == [2] * 3 + [0] * 8
    normalized = ["yes", "yes", "yes", "no", "no", "no", "yes ", "", None, "?", None]
    assert apply(flags.normalize_yes_no("x"), ANSWERS, "string") == normalized


def test_bmi_requires_positive_height(apply):
    assert apply(clinical.bmi(lit(80.0), col("x")), [200.0, 0.0, -170.0, None]) == [
        20.0,
        None,
        None,
        None,
    ]


def test_bmi_categories_include_lower_bound(apply):
    categories = apply(clinical.bmi_category(col("x")), [18.49, 18.5, 25.0, 30.0, None])
    assert categories == ["underweight", "normal", "overweight", "obese", None]


def test_age_groups_include_upper_bound(apply):
    groups = apply(
        clinical.age_group(col("x")), [0.0, 30.0, 31.0, 100.0, 101.0, NAN, None]
    )
    assert groups == [None, "<30", "30-50", "70+", None, None, None]


def test_days_between_rounds_down_and_ignores_dst(apply):
    # Daylight saving time starts overnight after this date in the session time zone.
    start = lit("2023-09-02 23:00:00").cast("timestamp_ntz")
    end_times = [
        datetime(2023, 9, 3, 1),
        datetime(2023, 9, 2, 21),
        datetime(2023, 9, 3, 23),
        None,
    ]
    assert apply(dates.days_between(start, "x"), end_times, "timestamp_ntz") == [
        0,
        -1,
        1,
        None,
    ]


def test_year_month_uses_wall_clock_time(apply):
    timestamps = [datetime(2023, 1, 31, 23, 59), datetime(2023, 2, 1), None]
    assert apply(dates.year_month("x"), timestamps, "timestamp_ntz") == [
        "2023-01",
        "2023-02",
        None,
    ]


def test_clamp_applies_bounds_and_preserves_nulls(apply):
    assert apply(numbers.clamp(col("x"), 20, 300), [10.0, 400.0, 70.0, None]) == [
        20.0,
        300.0,
        70.0,
        None,
    ]


def test_finite_and_range_checks_handle_nan_infinity_and_null(apply):
    values = [1.0, 2.5, NAN, INF, -INF, None]
    assert apply(numbers.finite_or_null("x"), values) == [
        1.0,
        2.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(numbers.is_outside(col("x"), 0, 1), values) == [
        False,
        True,
        False,
        True,
        True,
        False,
    ]


def test_missing_probability_is_not_treated_as_low_risk(apply):
    probabilities = [0.35, -0.1, 1.2, 0.123456, NAN, None]
    assert is_close(
        apply(risk.risk_percentage(col("x")), probabilities),
        [35, 0, 100, 12.35, None, None],
    )
    assert apply(risk.risk_percentage(col("x"), null_as=0.0), [None]) == [0.0]
    assert apply(risk.risk_tier(col("x")), [29.99, 30.0, 60.0, None]) == [
        "low",
        "moderate",
        "high",
        None,
    ]


def test_random_draws_are_uniform_and_independent_across_salts(spark):
    draws = (
        spark.range(20_000)
        .select(
            *[
                numbers.deterministic_uniform(42, salt, "id").alias(salt)
                for salt in "ab"
            ]
        )
        .toPandas()
    )
    assert draws.stack().between(0, 1, inclusive="left").all()
    assert list(draws.a.quantile([0.1, 0.5, 0.9])) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.02
    )
    assert abs(draws.a.corr(draws.b)) < 0.03


def test_map_encode_handles_special_characters_in_values_and_column_names(spark):
    column_name = "a.b `c`"
    values = [
        "plain",
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "é\U0001f600",
    ]
    codes = {value: code for code, value in enumerate(values, start=-3)}
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "text string"
    ).toDF(column_name)
    assert dict(
        df.select(quote(column_name), map_encode(column_name, codes)).collect()
    ) == codes | {None: None}


def test_unknown_measure_error_includes_measure_name(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        clinical.add_derived_columns(spark.range(1), "shoe_size")
