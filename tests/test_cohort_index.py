"""Test that the bitmap index returns the same members as applying each cohort's filters directly."""

import itertools
import math
import random

import pytest

from tests.support import assert_rows, physical_plan
from wardlens.operators.cohorts import Cohort, assign_cohorts, cohort_filter
from wardlens.sources.small import create_local_df

WARDS = ["a", "A", "a ", "", "é", "😀", "\uffff", "m", "z"]
AGES = [-math.inf, -1.0, -0.0, 0.5, 3.0, 17.999, 18.0, 40.0, 64.5, 65.0, 120.0]
ROWS = [
    (n, *row)
    for n, row in enumerate(
        itertools.product([*WARDS, "other", None], [*AGES, None], [0, 2, None])
    )
]


@pytest.fixture
def table(spark):
    return create_local_df(
        spark, ROWS, "id int, `ward.name` string, age double, conditions int"
    )


def _generate_cohorts(count: int) -> dict[int, Cohort]:
    rng, cohorts = random.Random(count), {}
    for cohort_id in range(-3, 7 * count - 3, 7):
        allowed = rng.choice(
            [None, rng.choices([*WARDS, "unknown", None], k=rng.randrange(5))]
        )
        ranges = {
            "age": tuple(rng.choices([None, None, 0, 3, 18, 40, 65], k=2)),
            "conditions": rng.choice([(None, None), (0, 0), [1, None], (None, 1.5)]),
        }
        cohorts[cohort_id] = Cohort(
            {"ward.name": allowed}, dict(list(ranges.items())[: rng.randrange(3)])
        )
    return cohorts


def _matches_cohort(cohort: Cohort, row: dict) -> bool:
    value_checks = [
        row[name] is not None and row[name] in values
        for name, values in cohort.allowed.items()
        if values
    ]
    range_checks = [
        row[name] is not None and sign * row[name] >= sign * bound
        for name, bounds in cohort.ranges.items()
        for sign, bound in zip((1, -1), bounds, strict=True)
        if bound is not None
    ]
    return all(value_checks + range_checks)


@pytest.mark.parametrize("count", [0, 1, 64, 65, 700])
def test_membership_matches_cohort_filters(table, count):
    cohorts = _generate_cohorts(count)
    rows = [dict(zip(table.columns, row, strict=True)) for row in ROWS]
    expected = [
        (row["id"], cohort_id)
        for row in rows
        for cohort_id, cohort in cohorts.items()
        if _matches_cohort(cohort, row)
    ]
    assert_rows(assign_cohorts(table, cohorts).select("id", "cohort_id"), expected)
    for cohort_id in list(cohorts)[:3]:
        members = [
            (row_id,)
            for row_id, row_cohort_id in expected
            if row_cohort_id == cohort_id
        ]
        assert_rows(cohort_filter(table, cohorts[cohort_id]).select("id"), members)


def test_cohorts_without_filters_match_all_rows(table):
    assert assign_cohorts(
        table, dict.fromkeys(range(70), Cohort())
    ).count() == 70 * len(ROWS)


def test_plan_has_one_binary_search_per_column_regardless_of_cohort_count(spark):
    df = spark.range(10).selectExpr(
        "string(id) AS `ward.name`", "id / 2 AS age", "id AS conditions"
    )
    plan = physical_plan(assign_cohorts(df, _generate_cohorts(300)))
    assert (
        plan.count("aggregate(") == 3 and "Join" not in plan and "Exchange" not in plan
    )
