"""Tests for the tables that jobs write in addition to their result, and for the command-line interface."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_rows, read_pandas_table
from wardlens import registry
from wardlens.__main__ import main
from wardlens.plans import (
    cohorts,
    correlations,
    dashboard,
    dashboard_sql,
    ingest,
    matrices,
)
from wardlens.plans.count_panels import COUNT_PANELS
from wardlens.sources.releases import require_latest


def _read_output_table(spark, out_dir, table_name: str) -> pd.DataFrame:
    df = pq.read_table(
        f"{require_latest(spark, str(out_dir)).path}/{table_name}"
    ).to_pandas()
    return df.set_index("case_id").sort_index() if "case_id" in df else df


def test_rejects_calls_with_null_timestamp_or_unknown_case(
    spark, messy_dir, messy_cases, tmp_path
):
    ingest.merge_followup_calls(spark, messy_dir, str(tmp_path))
    calls = (
        read_pandas_table(messy_dir, "followup_calls")
        .sort_values("received_at")
        .drop_duplicates("call_id", keep="last")
    )
    expected = calls.call_id[
        calls.called_at.isna() | ~calls.case_id.isin(messy_cases.index)
    ]
    assert (
        sorted(_read_output_table(spark, tmp_path, "rejected_calls").call_id)
        == sorted(expected)
        != []
    )


def test_csv_subsets_exclude_identifiers(spark, messy_dir, tmp_path):
    csv_result = ingest.export_analysis_subsets(spark, messy_dir, str(tmp_path), "csv")
    assert_rows(csv_result, ingest.export_analysis_subsets(spark, messy_dir).collect())
    excluded_columns = {*registry.IDENTITY_COLUMNS, *registry.SPARSE_COLUMNS}
    headers = {
        path.read_text().partition("\n")[0] for path in tmp_path.glob("*/*/*.csv")
    }
    assert headers == {
        ",".join(name for name in registry.CASE_COLUMNS if name not in excluded_columns)
    }


def test_wide_crosstab_matches_pandas(spark, messy_dir, messy_cases):
    expected = pd.crosstab(messy_cases.governorate, messy_cases.insurance)
    assert_rows(
        dashboard.insurance_by_governorate(spark, messy_dir), expected.itertuples()
    )


def test_crosstab_over_pivot_limit_is_split_across_tables(
    spark, messy_dir, messy_cases, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlens.operators.aggregates.MAX_PIVOT_COLUMNS", 4)
    assert_matches_sql(
        dashboard.crosstabs(spark, messy_dir, str(tmp_path)),
        messy_dir,
        dashboard_sql.CROSSTABS,
    )
    expected = pd.crosstab(messy_cases.governorate, messy_cases.insurance)
    release = require_latest(spark, str(tmp_path))
    offsets = range(0, expected.shape[1], 4)
    table_names = [
        "insurance_by_governorate",
        *[f"insurance_by_governorate_{n + 2}" for n in range(len(offsets))],
    ]
    assert len(offsets) > 1 and not release.has(table_names.pop())
    for name, offset in zip(table_names, offsets, strict=True):
        assert_rows(
            release.read(name), expected.iloc[:, offset : offset + 4].itertuples()
        )


def test_indicator_layout_maps_positions_to_levels(
    spark, messy_dir, messy_cases, tmp_path
):
    vectors = (
        matrices.one_hot_nominals(spark, messy_dir, str(tmp_path))
        .toPandas()
        .set_index("case_id")
        .indicators
    )
    layout = _read_output_table(spark, tmp_path, "indicator_layout").sort_values(
        "position"
    )
    expected = [
        messy_cases[row.column_name] == row.level for row in layout.itertuples()
    ]
    np.testing.assert_array_equal(
        np.stack(vectors[messy_cases.index]), np.column_stack(expected)
    )


def test_standardization_uses_imputed_registry_statistics(
    spark, messy_dir, messy_cases, tmp_path
):
    matrices.standardize_requests(spark, messy_dir, str(tmp_path))
    imputed = {
        name: messy_cases[name].fillna(messy_cases[name].median())
        for name in registry.REQUEST_NUMBERS
    }
    expected = [
        (name, messy_cases[name].median(), col.mean(), col.std(ddof=0))
        for name, col in imputed.items()
    ]
    assert_rows(require_latest(spark, str(tmp_path)).read("standardization"), expected)


def test_correlation_ready_table_contains_retained_variables(
    spark, messy_dir, messy_cases, tmp_path
):
    verdicts = correlations.encode_for_correlation(
        spark, messy_dir, str(tmp_path)
    ).collect()
    ready, encoded = (
        _read_output_table(spark, tmp_path, name)
        for name in ("correlation_ready", "encoded_cases")
    )
    assert set(ready) == {row.variable for row in verdicts if row.verdict == "kept"}
    assert not {"gender", *registry.IDENTITY_COLUMNS} & set(encoded)
    assert encoded.gender_female.to_dict() == (messy_cases.gender == "female").to_dict()
    n_levels = (
        messy_cases.select_dtypes(object)
        .nunique()
        .drop([*registry.IDENTITY_COLUMNS, "pathology_description"])
    )
    one_hot = [
        (name, "one_hot", n_levels[name])
        for name in registry.NOMINAL_COLUMNS
        if 2 <= n_levels[name] <= 10
    ]
    release = require_latest(spark, str(tmp_path))
    assert_rows(
        release.read("encoding_log"),
        [(name, "binary", 2) for name in registry.FLAGS] + one_hot,
    )
    assert_rows(
        release.read("high_cardinality_columns"), n_levels[n_levels > 10].items()
    )

    source = f"{release.path}/correlation_ready"
    strong_pairs = correlations.correlation_report(
        spark, messy_dir, source=source
    ).where("method = 'pearson'")
    expected = [
        (a, b, r)
        for (a, b), r in ready.corr().stack().items()
        if a < b and abs(r) >= 0.5
    ]
    assert_rows(strong_pairs["var_a", "var_b", "r"], expected)


def test_cohort_partition_can_be_read_independently(spark, messy_dir, tmp_path):
    members = (
        cohorts.cohort_members(spark, messy_dir, str(tmp_path))
        .where("cohort_id = 3")
        .select("case_id")
    )
    assert_rows(
        members,
        zip(_read_output_table(spark, tmp_path, "cohort_members/cohort_id=3").index),
    )


def test_cli_publishes_result(spark, small_dir, tmp_path, capsys):
    main(["diabetes_treatment", small_dir, "--out-dir", str(tmp_path)])
    assert "has_diabetes" in capsys.readouterr().out
    published = require_latest(spark, str(tmp_path)).read("diabetes_treatment")
    assert_matches_sql(published, small_dir, dashboard_sql.DIABETES_TREATMENT)
