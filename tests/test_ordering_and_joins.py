"""Test that running totals, quantiles and lookups are exact, and that skewed groups are spread across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, when

from tests.support import assert_rows
from wardlens.operators import joins, ordering, quantiles
from wardlens.operators.merging import latest_values, upsert
from wardlens.sources.small import create_local_df


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Return skewed data with most rows in one group and some with a null group key."""
    rng = np.random.default_rng(1)
    wards = rng.choice(["hot", "cold", None], 900, p=[0.8, 0.15, 0.05])
    return pd.DataFrame(
        {"ward": wards, "id": rng.permutation(900), "dose": rng.integers(0, 9, 900)}
    )


def _max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_totals_match_pandas_cumsum(spark, readings, either_size):
    numbered_df = ordering.row_numbers(
        spark.createDataFrame(readings), ["ward"], [desc("id")], ["dose"]
    )
    sorted_pdf = readings.sort_values("id", ascending=False)
    doses = sorted_pdf.groupby("ward", dropna=False).dose
    expected = [
        sorted_pdf.id,
        doses.cumcount() + 1,
        doses.transform("size"),
        doses.cumsum(),
        doses.transform("sum"),
    ]
    assert_rows(
        numbered_df["id", "position", "group_size", "running_dose", "total_dose"],
        zip(*expected, strict=True),
    )


def test_skewed_group_is_split_into_balanced_partitions(spark, readings, as_if_large):
    assert (
        _max_partition_fraction(
            ordering.assign_range_slices(
                spark.createDataFrame(readings), ["ward"], ["id"]
            )
        )
        < 0.2
    )


def test_lag_returns_previous_row_across_slice_boundaries(spark, either_size):
    df = spark.range(100).selectExpr("id", "int(id = 99) AS ward")
    lagged_df = ordering.with_lagged_columns(df, ["ward"], ["id"], ["id"])
    assert_rows(
        lagged_df["id", "previous_id"], [(id_, id_ - 1) for id_ in range(1, 99)]
    )


def test_box_stats_interpolates_quartiles_and_keeps_whiskers_within_iqr_fences(
    spark, either_size
):
    rows = [
        *[("a", value) for value in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None)],
        ("b", 7.0),
        (None, 1.0),
        ("c", None),
    ]
    box_stats_df = quantiles.box_stats(
        create_local_df(spark, rows, "ward string, x double"), "x", ["ward"]
    )
    stddev = np.std([1, 2, 3, 4, 5, 100], ddof=1)
    assert_rows(
        box_stats_df,
        [
            ("a", 6, 115 / 6, stddev, 2.25, 3.5, 4.75, 1, 5, 1),
            ("b", 1, 7, None, 7, 7, 7, 7, 7, 0),
        ],
    )


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = spark.range(5).selectExpr("1e9 + double(id) AS x", "0.1D AS constant")
    stats_df = quantiles.measure_stats(df, df.columns)
    assert_rows(stats_df["measure", "std"], [("x", 2.5**0.5), ("constant", 0.0)])


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, as_if_large):
    df = spark.range(6000, numPartitions=64).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        df.where("key < 3000")
        .groupBy("key")
        .agg(count("*").alias("n"), expr("key * 2 AS doubled"))
    )
    joined_pdf = (
        joins.lookup_join(df, lookup_df, ["key"], "doubled")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf.id) == list(range(6000))
    np.testing.assert_array_equal(
        joined_pdf.doubled, (joined_pdf.key * 2).where(joined_pdf.key < 3000)
    )
    assert joined_pdf.task.value_counts(normalize=True).max() < 0.25


def test_upsert_writes_nulls_and_preserves_other_columns(spark):
    target_df = create_local_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "id int, name string, other string"
    )
    changes_df = create_local_df(
        spark, [(2, None, 8), (3, "c", 9)], "id int, name string, line int"
    )
    merged_df, actions_df = upsert(target_df, changes_df, "id")
    assert_rows(merged_df, [(1, "a", "x"), (2, None, "y"), (3, "c", None)])
    assert_rows(actions_df["line", "merge_action"], [(8, "updated"), (9, "inserted")])


def test_latest_values_skip_newer_nulls(spark):
    rows = [(1, 1, "old", "old"), (1, 2, None, ""), (2, 1, None, None)]
    df = create_local_df(spark, rows, "id int, at int, a string, b string")
    assert_rows(
        latest_values(df, "id", ["at"], ["a", "b"]),
        [(1, 2, "old", ""), (2, 1, None, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(spark, as_if_large, how):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id"))
    df = spark.range(6000).withColumn("key", join_key)
    key_counts_df = df.where("key < 3000").groupBy("key").agg(count("*").alias("n"))
    hot_keys = joins.HotKeys(key_counts_df, "key")
    assert list(hot_keys.salts.values()) == [8]
    joined_df = hot_keys.join(df, key_counts_df, "id", how)
    assert_rows(joined_df, df.join(key_counts_df, "key", how).collect())
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 0")
        .task
    )
    assert partition_ids.nunique() >= 4
    assert not joins.HotKeys(key_counts_df.limit(0), "key").salts
