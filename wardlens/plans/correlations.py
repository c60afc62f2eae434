"""Correlations among the registry's measures and flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from wardlens import registry
from wardlens.functions.clinical import add_derived_columns
from wardlens.operators import correlation
from wardlens.operators import rank_correlation as ranks
from wardlens.operators.encoding import binary_encode, fit_one_hot, one_hot
from wardlens.operators.profiling import high_cardinality_columns
from wardlens.operators.reshape import union_all
from wardlens.operators.selection import columns_by_name, is_identifier
from wardlens.registry import CASE_ID
from wardlens.session import run_concurrently
from wardlens.sources.releases import Release, publish
from wardlens.sources.scratch import materialize, releasing_scratch
from wardlens.sources.small import create_local_df
from wardlens.sources.tables import read_cases

CORRELATION_READY = "correlation_ready"
STRONG_PAIRS = "strong_pairs"

# The demographic theme matches exact column names; the other two match substrings.
DEMOGRAPHIC_THEME = ("age", "weight", "height", "bmi")
THEME_FRAGMENTS = {
    "history": ("hypertension", "diabetes", "cad", "copd", "ckd", "comorbidity"),
    "outcome": ("complication", "death", "readmission", "duration"),
}
THEME_SIZE = 10


def _text_flags(cases: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in cases.dtypes
        if name in registry.FLAGS and data_type == "string"
    ]


def _variable_names(cases: DataFrame) -> list[str]:
    """Return the numeric and flag columns of a raw, cleaned or correlation-ready table, in schema order."""
    return [
        field.name
        for field in cases.schema
        if (isinstance(field.dataType, NumericType) or field.name in registry.FLAGS)
        and not is_identifier(field.name)
    ]


def _encode_variables(cases: DataFrame) -> tuple[DataFrame, list[str]]:
    columns = _variable_names(cases)
    return binary_encode(cases.select(CASE_ID, *columns), _text_flags(cases)), columns


def _group_by_theme(columns: Sequence[str]) -> dict[str, list[str]]:
    matched = {
        theme: columns_by_name(columns, fragments)[:THEME_SIZE]
        for theme, fragments in THEME_FRAGMENTS.items()
    }
    return {
        "demographic": [name for name in columns if name in DEMOGRAPHIC_THEME],
        **matched,
    }


def _themed_blocks(pearson: DataFrame, columns: Sequence[str]) -> DataFrame:
    blocks = correlation.matrix_blocks(pearson, _group_by_theme(columns))
    return blocks.select(col("block").alias("theme"), "var_a", "var_b", "n", "r")


def _heatmap_block(
    pearson: DataFrame, spearman: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_keys = ["var_a", "var_b"]
    joined = pearson.select(*join_keys, col("r").alias("pearson")).join(
        spearman.select(*join_keys, col("r").alias("spearman")), join_keys
    )
    return correlation.matrix_blocks(joined, {"top": columns}).select(
        *join_keys, "rank_a", "rank_b", "pearson", "spearman"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of measures and flags.

    Returns one row per pair, in name order. Each pair uses its ``n`` pairwise-complete cases, because few cases
    have every value. Flags are encoded as 1 for yes and 0 otherwise; ``r`` is null if either variable is constant.
    """
    encoded, columns = _encode_variables(read_cases(spark, data_dir))
    return correlation.pearson_matrix(encoded, sorted(columns))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation, which is robust to outliers, for every pair of measures and flags.

    Returns the same pairs as ``pearson_matrix``. Values are ranked within the pairwise-complete cases,
    and ties get their average rank.
    """
    encoded, columns = _encode_variables(read_cases(spark, data_dir))
    return ranks.spearman_matrix(encoded, CASE_ID, sorted(columns))


def spearman_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``spearman_matrix`` with 1,000 quantile bins per measure to avoid shuffling the cases.

    This is cheaper when measures have millions of distinct values. ``n`` is still exact.
    """
    encoded, columns = _encode_variables(read_cases(spark, data_dir))
    return ranks.spearman_matrix(encoded, CASE_ID, sorted(columns), exact=False)


def top_variance_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both correlation matrices for the 30 highest-variance variables, to keep the heatmap readable.

    Returns one row per pair, with both variance ranks, ``pearson`` and ``spearman``.
    """
    encoded, columns = _encode_variables(read_cases(spark, data_dir))
    top_columns = correlation.top_variance_columns(encoded, columns)
    spearman = ranks.spearman_matrix(encoded, CASE_ID, top_columns)
    return _heatmap_block(
        correlation.pearson_matrix(encoded, top_columns), spearman, top_columns
    )


def themed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations within each of three themes: demographic, history and outcome.

    Returns one row per theme and pair. The last two themes use the first ten variables whose names match
    ``THEME_FRAGMENTS``.
    """
    encoded, columns = _encode_variables(
        add_derived_columns(
            read_cases(spark, data_dir), "comorbidity_count", "complication_count"
        )
    )
    theme_columns = sorted(
        {name for members in _group_by_theme(columns).values() for name in members}
    )
    return _themed_blocks(correlation.pearson_matrix(encoded, theme_columns), columns)


def write_encoded(
    cases: DataFrame, release: Release, include_indicators: bool = False
) -> DataFrame:
    """Write the ``encode_for_correlation`` tables for raw or cleaned cases and return ``variable_verdicts``.

    One-hot columns are treated as variables only if ``include_indicators`` is set.
    """
    cases = cases.drop(*registry.IDENTITY_COLUMNS)
    flags = _text_flags(cases)
    indicators = fit_one_hot(cases, registry.NOMINAL_COLUMNS)
    source_columns = [indicator.column_name for indicator in indicators]
    log_rows = [(name, "binary", 2) for name in flags] + [
        (name, "one_hot", source_columns.count(name)) for name in set(source_columns)
    ]
    encoded = release.write_all(
        {
            "encoded_cases": one_hot(binary_encode(cases, flags), indicators),
            "encoding_log": create_local_df(
                release.spark,
                sorted(log_rows),
                "column_name string, method string, levels int",
            ),
            "high_cardinality_columns": high_cardinality_columns(
                cases, registry.FREE_TEXT_COLUMNS
            ),
        }
    )["encoded_cases"]
    columns = _variable_names(cases) + [
        indicator.indicator for indicator in indicators if include_indicators
    ]
    verdicts = release.write(
        "variable_verdicts", correlation.prune_correlated(encoded, columns)
    )
    selected_columns = {
        row.variable for row in verdicts.filter(col("verdict") == "kept").collect()
    }
    release.write(
        CORRELATION_READY,
        encoded.select(
            CASE_ID, *[name for name in columns if name in selected_columns]
        ),
    )
    return verdicts


@releasing_scratch
def encode_for_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Encode the registry numerically and classify each variable as constant, highly correlated or kept.

    Writes ``encoded_cases``, ``encoding_log``, ``high_cardinality_columns``, ``variable_verdicts`` (also
    returned) and the selected variables as ``correlation_ready``. ``source`` may point to the cleaned table.
    """
    with publish(spark, out_dir) as release:
        return write_encoded(
            read_cases(spark, data_dir, spread=True, source=source), release
        )


def write_correlations(cases: DataFrame, release: Release) -> DataFrame:
    """Write the ``correlation_report`` tables for raw or correlation-ready cases and return ``strong_pairs``."""
    encoded, columns = _encode_variables(cases)
    if _text_flags(cases):
        encoded = materialize(encoded)
    pearson, spearman, top_columns = run_concurrently(
        release.spark,
        [
            lambda: release.write(
                "pearson_matrix", correlation.pearson_matrix(encoded, sorted(columns))
            ),
            lambda: release.write(
                "spearman_matrix",
                ranks.spearman_matrix(encoded, CASE_ID, sorted(columns)),
            ),
            lambda: correlation.top_variance_columns(encoded, columns),
        ],
    )
    matrices = union_all(
        matrix.select(lit(method).alias("method"), "*")
        for method, matrix in {"pearson": pearson, "spearman": spearman}.items()
    )
    tables = {
        STRONG_PAIRS: correlation.strong_pairs(matrices),
        "top_variance_block": _heatmap_block(pearson, spearman, top_columns),
        "themed_blocks": _themed_blocks(pearson, columns),
    }
    return release.write_all(tables)[STRONG_PAIRS]


@releasing_scratch
def correlation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Find all Pearson and Spearman correlations with an absolute value of at least 0.5, ranked strongest first.

    Writes both full matrices, ``top_variance_block``, ``themed_blocks`` and ``strong_pairs`` (also
    returned). ``source`` may point to the correlation-ready table.
    """
    with publish(spark, out_dir) as release:
        return write_correlations(
            read_cases(spark, data_dir, spread=True, source=source), release
        )
