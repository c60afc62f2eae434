"""Test that physical plans scale to large tables: predicate pushdown, column pruning and minimal shuffles."""

import re

from tests.support import physical_plan
from wardlens.operators.merging import upsert
from wardlens.plans import cohorts, dashboard
from wardlens.sources.tables import SURGICAL_CASES


def _get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)


def test_cohort_filter_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(dashboard.adult_emergency_complications(spark, small_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(emergency_status,emergency)" in pushed_filters
        and "GreaterThanOrEqual(age,18.0)" in pushed_filters
    )
    assert (
        "ReadSchema: struct<age:double,emergency_status:string,complication_post_surgery:string>"
        in plan
    )


def test_all_cohorts_share_one_scan_and_one_shuffle_of_partial_counts(spark, small_dir):
    plan = physical_plan(cohorts.cohort_monthly_admissions(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "admission_date" in read_schema and "sepsis" not in read_schema
    assert (
        len(_get_shuffle_keys(plan)) == 1
        and "partial_count" in plan
        and "Join" not in plan
    )


def test_small_upsert_does_not_shuffle_target_table(spark, small_dir):
    changes_df = spark.range(5).selectExpr("id AS case_id", "1D AS age")
    merged_df, _ = upsert(SURGICAL_CASES.read(spark, small_dir), changes_df, "case_id")
    assert not _get_shuffle_keys(physical_plan(merged_df))
