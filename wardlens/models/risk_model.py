"""A classifier bundled with its fitted preprocessing steps."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.forest import FOREST_TABLE, Forest
from wardlens.models.logistic import LogisticModel
from wardlens.operators.encoding import ColumnCodes, Vocabulary
from wardlens.operators.features import Feature, FeatureEncoder, Scaler
from wardlens.session import run_concurrently
from wardlens.sources.releases import Release, find_latest
from wardlens.sources.small import collect_at_most

MAX_TERMS = 10_000


class ModelNotFoundError(FileNotFoundError):
    """No saved model was found at the expected location."""


@dataclass(frozen=True)
class RiskModel:
    """A feature encoder (imputation, category encoding and column order), an optional scaler and a classifier.

    If ``bands_filled_bmi`` is set, the model expects a missing BMI category to be derived from the BMI value, even
    when that value is imputed.
    """

    encoder: FeatureEncoder
    scaler: Scaler | None
    classifier: LogisticModel | Forest
    bands_filled_bmi: bool = False

    def score(self, df: DataFrame, keep_columns: list[str]) -> DataFrame:
        """Return ``keep_columns`` and the predicted ``probability``. Supports streaming, as nothing is refitted."""
        return self.score_vectors(self.encoder.transform(df, keep_columns))

    def score_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Replace an already encoded ``features`` column with the predicted ``probability``."""
        return self.classifier.score(
            self.scaler.standardize(encoded_df) if self.scaler else encoded_df
        )

    def save(self, release: Release, **reports: DataFrame) -> None:
        """Write the model artifacts required by :meth:`load`, along with the named reports."""
        scaler_tables = (
            {"scaling": self.scaler.table(release.spark)} if self.scaler else {}
        )
        tables = self.encoder.tables(release.spark) | scaler_tables | reports
        run_concurrently(
            release.spark,
            [
                partial(self.classifier.save, release),
                partial(release.write_all, tables),
            ],
        )

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load the model saved in the release."""
        if not (release.has(FOREST_TABLE) or release.has("logistic")):
            raise ModelNotFoundError(f"No saved model in {release.path}")
        classifier = (Forest if release.has(FOREST_TABLE) else LogisticModel).load(
            release
        )
        scaler = (
            Scaler.from_table(release.read("scaling"))
            if release.has("scaling")
            else None
        )
        return cls(FeatureEncoder.load(release), scaler, classifier)

    @classmethod
    def load_latest(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model published to ``model_dir`` by a training job."""
        release = find_latest(spark, model_dir)
        if release is None:
            raise ModelNotFoundError(f"No saved model in {model_dir}; train one first")
        return cls.load(release)

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Build a logistic model from a table with one row per term, as in ``sources.tables.DEPLOYED_MODEL``."""
        rows = sorted(
            collect_at_most(terms_df, MAX_TERMS, "model terms"),
            key=lambda row: row.slot,
        )
        intercepts = [row.coefficient for row in rows if row.kind == "intercept"]
        if len(intercepts) != 1:
            raise ModelNotFoundError(
                f"No saved model: expected one intercept term, found {len(intercepts)}"
            )
        rows = [row for row in rows if row.kind != "intercept"]
        codes = {
            row.feature: ColumnCodes(len(row.levels), row.fill_value, tuple(row.levels))
            for row in rows
            if row.kind == "category"
        }
        features = [
            Feature(
                row.feature,
                "code" if row.feature in codes else "number",
                row.fill_value,
            )
            for row in rows
        ]
        return cls(
            FeatureEncoder(tuple(features), Vocabulary(codes)),
            Scaler(tuple(row.center for row in rows), tuple(row.scale for row in rows)),
            LogisticModel(intercepts[0], tuple(row.coefficient for row in rows)),
            bands_filled_bmi=True,
        )
