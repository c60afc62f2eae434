"""Build numeric feature vectors from mixed-type columns, imputing missing values.

All fitted state is stored in an encoder or a scaler, so training and scoring share the same
preprocessing code and avoid training-serving skew.
"""

import itertools
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, struct

from wardlens.functions.columns import quote
from wardlens.functions.dates import days_between
from wardlens.functions.flags import yes_indicator
from wardlens.functions.numbers import finite_or_null
from wardlens.operators.encoding import MAX_INLINE_LEVELS, Vocabulary, binary_encode
from wardlens.operators.quantiles import measure_stats
from wardlens.operators.selection import columns_by_type
from wardlens.operators.vectors import pack
from wardlens.session import run_concurrently
from wardlens.sources.releases import Release
from wardlens.sources.small import create_local_df


class Feature(NamedTuple):
    """One element of a feature vector.

    ``kind`` is ``number``, ``flag``, ``days`` since ``origin``, the label ``code`` of a string, or a one-hot
    ``indicator`` for ``level``. For ``number``, ``flag`` and ``days`` features, ``fill`` is the median.
    """

    source: str
    kind: str
    fill: float = 0.0
    origin: str | None = None
    level: str | None = None

    @property
    def name(self) -> str:
        return self.source if self.level is None else f"{self.source}={self.level}"


def _days_since(origin: str | None, column: str) -> Column:
    return days_between(
        lit(origin).cast("timestamp_ntz"), col(column).cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder holding the feature order, fill values and categorical codes."""

    features: tuple[Feature, ...]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        flags: Collection[str] = (),
        max_one_hot_levels: int = 0,
        keep_constants: bool = False,
    ) -> Self:
        """Compute medians, modes, categorical codes and minimum dates.

        String columns with at most ``max_one_hot_levels`` levels are one-hot encoded, dropping the
        first level to avoid collinearity. Constant and empty columns are dropped unless
        ``keep_constants`` is set.
        """
        if max_one_hot_levels > MAX_INLINE_LEVELS:
            raise ValueError(
                f"At most {MAX_INLINE_LEVELS} levels can be one-hot encoded"
            )
        df = df.select(*map(quote, columns))
        flags = [name for name in columns if name in flags]
        string_cols = [
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name not in flags
        ]
        time_cols = columns_by_type(df, "time")
        origins = (
            df.agg(*[F.min(name).cast("string").alias(name) for name in time_cols])
            .first()
            .asDict()
            if time_cols
            else {}
        )
        numeric_df = binary_encode(df, flags).withColumns(
            {name: _days_since(origins[name], name) for name in time_cols}
        )
        numeric_cols = [name for name in columns if name not in (*string_cols, *flags)]
        stats, (row_count, *yes_counts), vocabulary = run_concurrently(
            df.sparkSession,
            [
                lambda: measure_stats(numeric_df, numeric_cols).collect(),
                lambda: numeric_df.agg(
                    count("*"), *[F.sum(quote(name)) for name in flags]
                ).first(),
                lambda: (
                    Vocabulary.fit(df, string_cols) if string_cols else Vocabulary({})
                ),
            ],
        )
        flag_counts = dict(zip(flags, yes_counts, strict=True)) if row_count else {}
        medians = {row.measure: row.median for row in stats}
        medians |= {
            name: 0.5 if 2 * n == row_count else float(2 * n > row_count)
            for name, n in flag_counts.items()
        }
        non_constant_cols = {
            row.measure for row in stats if row.min_value < row.max_value
        }
        non_constant_cols |= {
            name for name, n in flag_counts.items() if 0 < n < row_count
        }
        non_constant_cols |= {
            name for name, codes in vocabulary.columns.items() if codes.size > 1
        }

        def build_features(name: str) -> list[Feature]:
            if name not in string_cols:
                kind = (
                    "flag"
                    if name in flags
                    else "days" if name in time_cols else "number"
                )
                return [Feature(name, kind, medians.get(name, 0.0), origins.get(name))]
            codes = vocabulary.columns[name]
            if codes.size <= max_one_hot_levels:
                return [
                    Feature(name, "indicator", level=level)
                    for level in codes.levels[1:]
                ]
            return [Feature(name, "code", float(codes.fill_code))]

        selected_cols = [
            name for name in columns if keep_constants or name in non_constant_cols
        ]
        return cls(
            tuple(
                feature for name in selected_cols for feature in build_features(name)
            ),
            vocabulary,
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [feature.name for feature in self.features]

    def sources(self, *kinds: str) -> list[str]:
        """Return the distinct source columns, optionally limited to features of the given ``kinds``."""
        return list(
            dict.fromkeys(
                feature.source
                for feature in self.features
                if not kinds or feature.kind in kinds
            )
        )

    def _needs_join(self, feature: Feature) -> bool:
        return (
            feature.kind == "code"
            and self.vocabulary.columns[feature.source].levels is None
        )

    def _entry(self, feature: Feature) -> Column:
        """Build the expression for a feature that needs no vocabulary join."""
        if feature.kind == "flag":
            return yes_indicator(feature.source)
        if feature.kind in ("number", "days"):
            return coalesce(finite_or_null(feature.source), lit(feature.fill))
        codes = self.vocabulary.columns[feature.source]
        code = codes.code(feature.source)
        return (
            code
            if feature.kind == "code"
            else (code == codes.levels.index(feature.level)).cast("int")
        )

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and a ``features`` vector with no nulls or NaNs.

        Consecutive features that need no join are packed into arrays first, so the vocabulary
        joins for high-cardinality features carry only a few columns.
        """
        days = {
            day.source: _days_since(day.origin, day.source)
            for day in self.features
            if day.kind == "days"
        }
        packed_cols, join_cols, segments = [], [], []
        for needs_join, group in itertools.groupby(self.features, self._needs_join):
            if needs_join:
                names = [feature.source for feature in group]
                join_cols += names
                segments.append(array(*map(quote, names)).cast("array<double>"))
            else:
                packed_cols.append(
                    pack(map(self._entry, group)).alias(f"_run_{len(segments)}")
                )
                segments.append(col(f"_run_{len(segments)}"))
        input_df = df.withColumn("_kept", struct(*passthrough_cols))
        packed_df = input_df.withColumns(days).select(
            "_kept", *map(quote, join_cols), *packed_cols
        )
        vector = concat(*segments) if segments else pack([])
        return self.vocabulary.label_encode(packed_df, join_cols).select(
            "_kept.*", vector.alias("features")
        )

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return each feature's 0-based ``position``, source, kind, fill, origin and level."""
        rows = [(position, *feature) for position, feature in enumerate(self.features)]
        schema = "position int, source string, kind string, fill double, origin string, level string"
        return create_local_df(spark, rows, schema)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the tables required by :meth:`load`, keyed by name."""
        vocabulary_tables = (
            {}
            if self.vocabulary.table is None
            else {"vocabulary": self.vocabulary.table}
        )
        return {"feature_layout": self.layout(spark), **vocabulary_tables}

    @classmethod
    def load(cls, release: Release) -> Self:
        """Load an encoder whose :meth:`tables` were written to the release."""
        layout = sorted(
            release.read("feature_layout").collect(), key=lambda row: row.position
        )
        vocabulary = (
            Vocabulary.from_table(release.read("vocabulary"))
            if release.has("vocabulary")
            else Vocabulary({})
        )
        return cls(tuple(Feature(*row[1:]) for row in layout), vocabulary)


@dataclass(frozen=True)
class Scaler:
    """Standardizes ``features`` by mean and *population* standard deviation. Constant features become 0."""

    centers: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, num_features: int) -> Self:
        """Compute each feature's mean and standard deviation. Empty input gives an identity scaler."""
        if not num_features or df.isEmpty():
            return cls((0.0,) * num_features, (1.0,) * num_features)
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            array_to_vector("features")
        )
        n, *vectors = df.agg(summary).first()[0]
        mean, variance, low, high = (vector.toArray() for vector in vectors)
        centers, scales = np.where(
            low < high,
            [mean, np.sqrt(variance * (n - 1) / n)],
            [low, np.ones(num_features)],
        )
        return cls(tuple(centers.tolist()), tuple(scales.tolist()))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a scaler from its :meth:`table`."""
        rows = sorted(table.collect(), key=lambda row: row.position)
        return cls(tuple(row.center for row in rows), tuple(row.scale for row in rows))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``position``, ``center`` and ``scale``."""
        rows = zip(range(len(self.centers)), self.centers, self.scales, strict=True)
        return create_local_df(spark, rows, "position int, center double, scale double")

    def standardize(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Write the standardized vector to ``output_col``."""
        features = col("features")
        scaled_features = [
            (features[position] - center) / scale
            for position, (center, scale) in enumerate(
                zip(self.centers, self.scales, strict=True)
            )
        ]
        return df.withColumn(output_col, pack(scaled_features))
