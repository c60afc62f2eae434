"""Test that box plot outlier detection can reuse precomputed quartiles."""

from tests.support import assert_same_rows, record_calls
from wardlens.operators import quantiles
from wardlens.plans import panels


def test_precomputed_quartiles_give_same_outliers_without_recomputation(
    spark, monkeypatch
):
    measures = (
        "age",
        *panels.LAB_BOXES,
        *panels.DURATION_BOXES,
        "hb_d1",
        "creatinine_d1",
    )
    dimensions = (
        "gender",
        "age_group",
        "emergency_status",
        "anesthesia_type",
        "complication_post_surgery",
    )
    # Synthetic cases in two cohorts; in each, the first case is a high outlier and the second a low outlier.
    cases_df = spark.range(60, numPartitions=2).selectExpr(
        "id AS case_id",
        "id % 2 AS cohort_id",
        "1 AS comorbidity_count",
        *[f"IF(id = 59, NULL, 'one') AS {name}" for name in dimensions],
        *[
            f"CASE WHEN id < 2 THEN 900D WHEN id < 4 THEN -900D ELSE id % 9 END AS {name}"
            for name in measures
        ],
    )
    group_by = ["cohort_id"]
    expected = panels.box_outlier_points(cases_df, group_by).collect()
    assert {(row.case_id, row.side) for row in expected} == {
        (0, "high"),
        (1, "high"),
        (2, "low"),
        (3, "low"),
    }

    box_stats_df = panels.union_box_stats(
        {panel.__name__: panel(cases_df, group_by) for panel in panels.BOX_PANELS},
        group_by,
    )
    calls = record_calls(monkeypatch, quantiles, "describe_counts")
    assert_same_rows(
        panels.box_outlier_points(cases_df, group_by, box_stats_df).collect(), expected
    )
    assert not calls
