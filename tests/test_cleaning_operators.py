"""Test imputation, profiling, column selection and encoding on small handwritten DataFrames."""

from datetime import datetime

import pytest

from tests.support import assert_rows
from wardlens.operators import encoding, imputation, selection
from wardlens.operators.features import FeatureEncoder, Scaler
from wardlens.sources.releases import publish
from wardlens.sources.small import create_local_df


def _create_single_column_df(spark, values, data_type="string"):
    return create_local_df(spark, zip(values), f"x {data_type}")


def test_mode_breaks_ties_by_smallest_value(spark):
    df = _create_single_column_df(spark, ["b", "a", "b", "a", None])
    imputations = imputation.fit_imputations(df, mode=["x"])
    assert imputations == [("x", "mode", 1, "a")]
    assert_rows(imputation.apply_imputations(df, imputations), zip("aaabb"))


def test_gated_mode_requires_less_than_20_percent_missing(spark):
    assert (
        imputation.fit_imputations(
            _create_single_column_df(spark, [*"aaaa", None]), gated_mode=["x"]
        )
        == []
    )
    assert imputation.fit_imputations(
        _create_single_column_df(spark, [*"aaaaa", None]), gated_mode=["x"]
    ) == [("x", "gated_mode", 1, "a")]


def test_coerce_numeric_imputes_invalid_values_with_interpolated_median(spark):
    coerced_df = imputation.coerce_numeric(
        _create_single_column_df(spark, ["1", "2", "3", "4", "n/a", "inf", None]), ["x"]
    )
    assert_rows(coerced_df, zip([1.0, 2.0, 3.0, 4.0, 2.5, 2.5, 2.5]))


def test_coerce_numeric_parses_only_finite_decimals(spark):
    invalid_values = ["7,5", "1d", "0x1p3", "1e999", "\t1", ".", "nan"]
    coerced_df = imputation.coerce_numeric(
        _create_single_column_df(spark, [" 5. ", "+.5", "-1E2", *invalid_values]),
        ["x"],
        count_as="filled",
    )
    assert_rows(
        coerced_df, [(5.0, 0), (0.5, 0), (-100.0, 0)] + len(invalid_values) * [(0.5, 1)]
    )


def test_numeric_columns_marked_categorical_are_selected_as_text(spark):
    df = selection.mark_categorical(
        spark.range(1).selectExpr("id", "2 AS units", "'a' AS ward"), ["units"]
    )
    assert selection.select_by_type(df, "text", ["id"]).columns == [
        "id",
        "units",
        "ward",
    ]
    assert selection.columns_by_type(df, "number") == ["id"]


@pytest.mark.parametrize(
    ("name", "identifies"),
    [("id_number", True), ("Patient_Name", True), ("dyslipidemia", False)],
)
def test_identifiers_are_matched_as_whole_words(name, identifies):
    assert selection.is_identifier(name) == identifies


def test_binary_encode_optionally_maps_unknown_values_to_null(spark):
    answers_df = _create_single_column_df(spark, ["Yes", "no", "?"])
    assert_rows(encoding.binary_encode(answers_df, ["x"]), zip([1, 0, 0]))
    assert_rows(
        encoding.binary_encode(answers_df, ["x"], keep_null=True), zip([1, 0, None])
    )


def test_one_hot_creates_separate_columns_for_levels_differing_by_case(spark):
    df = _create_single_column_df(spark, ["male", "Male", "", None])
    encoded_df = encoding.one_hot(df, encoding.fit_one_hot(df, ["x"]))
    assert encoded_df.columns == ["x_", "x_Male", "x_male_2"]
    assert_rows(encoded_df, [(0, 0, 1), (0, 1, 0), (1, 0, 0), (0, 0, 0)])


@pytest.mark.parametrize("levels", [3, 100])
def test_label_encode_maps_unseen_to_zero_and_missing_to_mode(
    spark, levels, either_size
):
    known_values = [f"v{level:03}" for level in range(levels)]
    vocabulary = encoding.Vocabulary.fit(
        _create_single_column_df(spark, [*known_values, "v001", "none", None]), ["x"]
    )
    df = _create_single_column_df(
        spark, ["v002", "none", "unseen", "NONE", None]
    ).selectExpr("x AS given", "x")
    expected = [("v002", 3), ("none", 0), ("unseen", 0), ("NONE", 2), (None, 2)]
    assert_rows(vocabulary.label_encode(df, ["x"]), expected)


def test_reloaded_encoder_applies_fitted_parameters(spark):
    schema = "dose double, at timestamp_ntz, ward string, smoker string, constant int"
    train_rows = [
        (1.0, datetime(2024, 1, 1, 12), "b", "yes", 1),
        (2.0, datetime(2024, 1, 5), "a", "no", 1),
    ]
    train_df = create_local_df(spark, train_rows, schema)
    with publish(spark, None) as release:
        release.write_all(
            FeatureEncoder.fit(train_df, train_df.columns, ["smoker"]).tables(spark)
        )
    test_df = create_local_df(
        spark,
        [(float("nan"), None, None, None, 9), (9.0, datetime(2024, 1, 1), "b", "1", 9)],
        schema,
    )
    assert_rows(
        FeatureEncoder.load(release).transform(test_df, []),
        [([1.5, 1.5, 0, 0],), ([9, -1, 1, 1],)],
    )


def test_passthrough_columns_are_unchanged_when_also_used_as_features(spark):
    df = spark.range(50).selectExpr(
        "string(id) AS surgeon", "make_date(2000 + int(id), 1, 1) AS day"
    )
    encoded_df = FeatureEncoder.fit(df, df.columns).transform(df, df.columns)
    assert_rows(encoded_df.drop("features"), df.collect())


def test_scaler_uses_population_stddev(spark):
    features_df = create_local_df(
        spark, [([x, 0.1],) for x in (1.0, 2.0, 3.0, 4.0)], "features array<double>"
    )
    assert Scaler.fit(features_df, 2) == Scaler(
        (2.5, 0.1), (pytest.approx(1.25**0.5), 1.0)
    )
    assert Scaler.fit(features_df.limit(0), 2) == Scaler((0, 0), (1, 1))
