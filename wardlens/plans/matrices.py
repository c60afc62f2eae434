"""Jobs that encode the registry as numeric features for model training and collinearity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, concat, lit

from wardlens import registry
from wardlens.functions.flags import yes_no_label
from wardlens.operators.encoding import ONE_HOT_LEVELS, Vocabulary, fit_one_hot
from wardlens.operators.features import FeatureEncoder, Scaler
from wardlens.registry import CASE_ID, FLAGS, PREDICTORS
from wardlens.sources.releases import publish
from wardlens.sources.small import create_local_df
from wardlens.sources.tables import RISK_REQUESTS, read_cases


def labelled(cases: DataFrame) -> DataFrame:
    """Return the cases with a known outcome, adding ``label``: 1 for a postoperative complication, 0 otherwise."""
    return cases.withColumn("label", yes_no_label(registry.TARGET)).filter(
        col("label").isNotNull()
    )


def one_hot_nominals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the nominal columns to avoid implying an order between categories.

    Only columns with 2 to 10 levels are encoded. Returns each case's ``indicators`` and the names of the
    ``active`` ones. Writes ``indicator_layout``, which maps each position to its column and level.
    """
    cases = read_cases(spark, data_dir)
    indicators = fit_one_hot(cases, registry.NOMINAL_COLUMNS)
    layout = [(position, *indicator) for position, indicator in enumerate(indicators)]
    with publish(spark, out_dir) as release:
        schema = "position int, column_name string, level string, indicator string"
        release.write("indicator_layout", create_local_df(spark, layout, schema))
    encoded_cols = dict.fromkeys(indicator.column_name for indicator in indicators)
    active = array(*[concat(lit(f"{name}_"), name) for name in encoded_cols])
    return cases.select(
        CASE_ID,
        array(*[indicator.value for indicator in indicators])
        .cast("array<int>")
        .alias("indicators"),
        array_compact(active).cast("array<string>").alias("active"),
    )


def label_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a label-encoding vocabulary for the string predictors, so that codes are consistent across datasets.

    Returns one row per column and value, in sorted order; ``is_fill`` marks the mode, which is used to impute
    missing values. Writes ``vocabulary``, which can be reloaded for encoding with ``Vocabulary.from_table``.
    """
    vocabulary = Vocabulary.fit(read_cases(spark, data_dir), registry.PREDICTOR_TEXT)
    with publish(spark, out_dir) as release:
        saved = release.write("vocabulary", vocabulary.table)
    return saved.select(
        "column_name", "value", "code", col("n").alias("patients"), "is_fill"
    )


def training_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a label and a fully imputed numeric feature vector for every case with a known outcome.

    Missing values are imputed with the median or mode, strings are label-encoded, and dates become days since the
    earliest date. Constant columns are dropped. Writes the fitted state, which ``FeatureEncoder.load`` reloads.
    """
    cases = labelled(read_cases(spark, data_dir, spread=True))
    encoder = FeatureEncoder.fit(cases, (*registry.DATE_COLUMNS, *PREDICTORS), FLAGS)
    with publish(spark, out_dir) as release:
        release.write_all(encoder.tables(spark))
    return encoder.transform(cases, [CASE_ID, "label"])


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each case's predictors as a feature vector for collinearity checks.

    String columns with up to ten levels are one-hot encoded with the first level dropped, since a full set would be
    collinear by construction. Writes the fitted state, whose ``feature_layout`` maps each feature to its
    source column and level.
    """
    cases = read_cases(spark, data_dir, spread=True)
    encoder = FeatureEncoder.fit(
        cases, PREDICTORS, FLAGS, ONE_HOT_LEVELS, keep_constants=True
    )
    with publish(spark, out_dir) as release:
        release.write_all(encoder.tables(spark))
    return encoder.transform(cases, [CASE_ID])


def standardize_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize each request's ten numeric fields as z-scores relative to the registry.

    Statistics are fitted on the registry alone, so requests do not affect each other. Missing values are imputed
    with the registry median. Writes each measure's median, mean and standard deviation as ``standardization``.
    """
    cases = read_cases(spark, data_dir)
    measures = registry.REQUEST_NUMBERS
    encoder = FeatureEncoder.fit(cases, measures, keep_constants=True)
    scaler = Scaler.fit(encoder.transform(cases, []), len(measures))
    stats = zip(
        measures,
        [feature.fill for feature in encoder.features],
        scaler.centers,
        scaler.scales,
        strict=True,
    )
    with publish(spark, out_dir) as release:
        schema = "measure string, median double, mean double, deviation double"
        release.write("standardization", create_local_df(spark, stats, schema))
    scaled = scaler.standardize(
        encoder.transform(RISK_REQUESTS.read(spark, data_dir), ["request_id"])
    )
    columns = [
        col("features")[index].alias(name) for index, name in enumerate(measures)
    ]
    return scaled.select("request_id", *columns).dropDuplicates(["request_id"])
