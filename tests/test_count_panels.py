"""Test that the count panels share a single scan and match their standalone equivalents."""

import re

from pyspark.sql.functions import col, when

from tests.support import assert_rows, record_calls, physical_plan
from wardlens.operators import count_cube
from wardlens.operators.count_cube import CountCube
from wardlens.plans import count_panels, panels
from wardlens.plans.cohorts import BY_COHORT, SavedCohorts
from wardlens.sources.small import create_local_df
from wardlens.sources.tables import COHORT_FILTERS, read_cases


def test_count_panels_share_one_scan_and_match_standalone_panels(
    spark, messy_dir, monkeypatch
):
    # Make diabetes null for every case in the elderly cohorts.
    cases_df = read_cases(spark, messy_dir).withColumn(
        "diabetes", when(col("age") < 60, col("diabetes"))
    )
    saved_cohorts = SavedCohorts(
        COHORT_FILTERS.read(spark, messy_dir), cases_df, store=True
    )
    materialize_calls = record_calls(monkeypatch, count_cube, "materialize")
    cube = count_panels.count_cases(saved_cohorts.listed)
    ((counts_df,),) = materialize_calls
    nodes = re.findall(r"^\(\d+\) (\w+)", physical_plan(counts_df), re.MULTILINE)
    assert nodes.count("Scan") == nodes.count("Expand") == 1 and nodes.index(
        "HashAggregate"
    ) < nodes.index("Exchange")

    assert len(count_panels.COUNT_PANELS) == 9
    for panel in count_panels.COUNT_PANELS:
        fused_df = panel(cube)
        standalone_df = getattr(panels, panel.__name__)(
            saved_cohorts.members, BY_COHORT
        )
        assert fused_df.dtypes == standalone_df.dtypes and not set(
            fused_df.inputFiles()
        ) & set(saved_cohorts.listed.inputFiles())
        assert_rows(fused_df, standalone_df.collect())


def test_null_grouping_value_is_not_treated_as_subtotal(spark):
    rows = [
        ([1, 2], "a", "x", 1),
        ([1], None, "x", 5),
        ([1], "a", None, None),
        ([], "b", "y", 9),
        (None, "b", "y", 9),
    ]
    df = create_local_df(
        spark, rows, "teams array<int>, `one.a` string, n string, size int"
    )
    cube = CountCube(
        df,
        "teams",
        "team",
        [(), ("one.a",), ("n", "one.a")],
        {"large": col("size") > 2},
    )
    assert_rows(cube.counts([()], ["large"]), [(1, [], [], 3, 1), (2, [], [], 1, 0)])
    counts_df = cube.counts([("one.a",), ("n", "one.a")]).filter("team = 1")
    assert_rows(
        counts_df, [(1, ["one.a"], ["a"], 2), (1, ["n", "one.a"], ["x", "a"], 1)]
    )
