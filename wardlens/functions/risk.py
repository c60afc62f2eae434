"""Column expressions for reporting complication risk and its contributing factors."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnan,
    lit,
    lower,
    when,
)

from wardlens.functions.flags import is_yes
from wardlens.functions.numbers import bucketize, clamp, finite_or_null

DECISION_THRESHOLD = 0.5
TIER_EDGES = (30, 60)
TIER_LABELS = ("low", "moderate", "high")


def prediction(probability: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, else 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def risk_percentage(probability: Column, null_as: float | None = None) -> Column:
    """Clamp the probability to [0, 1] and convert it to a percentage with two decimals.

    A null or NaN probability returns ``null_as``. It defaults to null so "not scored" is not mistaken for "no risk".
    """
    percentage = when(~isnan(probability), F.round(clamp(probability, 0, 1) * 100, 2))
    return coalesce(percentage, lit(null_as))


def risk_tier(percentage: Column) -> Column:
    """Return ``low`` below 30%, ``moderate`` below 60%, else ``high``."""
    return bucketize(percentage, TIER_EDGES, TIER_LABELS)


def matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row matches, in order, or an empty array if none match."""
    return array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    ).cast("array<string>")


def risk_factors() -> Column:
    """Return a patient's clinical risk factors. Expects the registry's column names."""
    return matching_rule_names(
        {
            "advanced_age": finite_or_null("age") >= 65,
            "obesity": finite_or_null("bmi") >= 30,
            "multiple_comorbidities": col("comorbidity_count") >= 3,
            "renal_disease": is_yes("ckd") | is_yes("dialysis"),
            "emergency_surgery": lower("emergency_status").contains("emergency"),
            "elevated_creatinine": finite_or_null("pre_creatinine") > 1.2,
            "low_hemoglobin": finite_or_null("pre_hb") < 12,
        }
    )
