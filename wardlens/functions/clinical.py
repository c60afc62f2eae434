"""Row-level clinical measures derived from case or request columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from wardlens import registry
from wardlens.functions.dates import days_between
from wardlens.functions.flags import all_present_flag, any_present_flag, count_flags
from wardlens.functions.numbers import bucketize, finite_or_null

# Bucket edges and labels for the WHO BMI categories and the dashboard's age groups.
BMI_EDGES = (18.5, 25.0, 30.0)
BMI_LABELS = ("underweight", "normal", "overweight", "obese")
AGE_EDGES = (0, 30, 50, 70, 100)
AGE_LABELS = (None, "<30", "30-50", "50-70", "70+", None)


def bmi(weight_kg: Column, height_cm: Column) -> Column:
    """Return the body mass index, or null if the height is not positive."""
    height_m = height_cm / 100
    return when(height_cm > 0, try_divide(weight_kg, height_m * height_m))


def bmi_category(value: Column) -> Column:
    """Return the BMI category. Boundary values fall in the higher category."""
    return bucketize(value, BMI_EDGES, BMI_LABELS)


def age_group(age: Column) -> Column:
    """Return the age group, or null outside (0, 100]. Buckets are right-closed, so 30 falls in ``<30``."""
    return bucketize(age, AGE_EDGES, AGE_LABELS, right_closed=True)


def paired_delta(before: str, after: str) -> Column:
    """Return the change between two readings, or null if either is null."""
    return col(after) - col(before)


def derived_measure_expr(name: str) -> Column:
    """Build the expression that computes the named derived measure from registry columns."""
    if name in registry.FLAG_COUNT_COLUMNS:
        return count_flags(registry.FLAG_COUNT_COLUMNS[name])
    if name in registry.LAB_DELTAS:
        return paired_delta(*registry.LAB_DELTAS[name])
    if name in registry.LAB_PANELS:
        return all_present_flag(registry.LAB_PANELS[name])
    match name:
        case "follow_up_available":
            return any_present_flag(registry.FOLLOW_UP_COLUMNS)
        case "bmi":
            return bmi(finite_or_null("weight"), finite_or_null("height"))
        case "bmi_category":
            return bmi_category(col("bmi"))
        case "age_group":
            return age_group(col("age"))
        case "wait_days":
            return days_between(*registry.DATE_COLUMNS)
    raise ValueError(f"{name!r} is neither a column of the table nor a derived measure")


def add_derived_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named derived measures that are missing from ``df``. A cleaned table already has most of them."""
    existing = set(df.columns)
    return df.select(
        "*",
        *[
            derived_measure_expr(name).alias(name)
            for name in dict.fromkeys(names)
            if name not in existing
        ],
    )
