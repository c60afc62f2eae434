"""Row counts for multiple grouping sets, computed in a single scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    struct,
    when,
)

from wardlens.functions.columns import quote
from wardlens.sources.scratch import materialize

type Breakdown = tuple[str, ...]


class CountCube:
    """Total and conditional row counts for each group and breakdown.

    A *breakdown* is a possibly empty tuple of columns to group by. ``groups_col`` is an array of the groups that a row
    belongs to. Rows are aggregated by the whole array first, so only the aggregated counts are exploded per group.
    """

    def __init__(
        self,
        df: DataFrame,
        groups_col: str,
        group_col: str,
        breakdowns: Iterable[Breakdown],
        conditions: Mapping[str, Column],
    ):
        self.group = group_col
        self.breakdowns = list(dict.fromkeys(breakdowns))
        self.conditions = {
            name: f"met_{index}" for index, name in enumerate(conditions)
        }
        columns = dict.fromkeys(
            name for breakdown in self.breakdowns for name in breakdown
        )
        keys = {name: f"key_{index}" for index, name in enumerate(columns)}
        # Project keys and conditions first so they are evaluated once per row rather than once per breakdown.
        projected_df = df.select(
            col(groups_col).alias("groups"),
            *[col(quote(name)).cast("string").alias(key) for name, key in keys.items()],
            *[
                condition.cast("int").alias(self.conditions[name])
                for name, condition in conditions.items()
            ],
        )
        sums = [
            coalesce(F.sum(alias), lit(0)).alias(alias)
            for alias in self.conditions.values()
        ]
        grouping_sets = [
            ["groups", *map(keys.get, breakdown)] for breakdown in self.breakdowns
        ]
        grouped = projected_df.groupingSets(grouping_sets, "groups", *keys.values())
        grouped = grouped.agg(
            F.grouping_id().alias("left_out"), count("*").alias("n"), *sums
        )

        cell = when(lit(False), None)
        for index, breakdown in enumerate(self.breakdowns):
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(keys))
                if name not in breakdown
            )
            values = (
                array(*map(keys.get, breakdown)).cast("array<string>").alias("values")
            )
            cell = cell.when(
                col("left_out") == grouping_id,
                struct(lit(index).alias("breakdown"), values),
            )
        exploded_df = grouped.withColumn("cell", cell).select(
            "*", "cell.*", explode("groups").alias(group_col)
        )
        self.table = materialize(
            exploded_df.groupBy(group_col, "breakdown", "values").agg(
                F.sum("n").alias("n"), *sums
            )
        )

    def counts(
        self, breakdowns: Iterable[Breakdown], conditions: Sequence[str] = ()
    ) -> DataFrame:
        """Return the group, breakdown ``columns``, their string ``values``, row count ``n`` and per-condition counts.

        Rows with a null breakdown value are excluded.
        """
        is_requested = col("breakdown").isin(
            [self.breakdowns.index(breakdown) for breakdown in breakdowns]
        )
        names = array(
            *[
                lit(list(breakdown)).cast("array<string>")
                for breakdown in self.breakdowns
            ]
        )
        match_counts = [col(self.conditions[name]).alias(name) for name in conditions]
        filtered_df = self.table.filter(
            is_requested & forall("values", lambda value: value.isNotNull())
        )
        return filtered_df.select(
            self.group,
            names[col("breakdown")].alias("columns"),
            "values",
            "n",
            *match_counts,
        )

    def rates(
        self,
        breakdowns: Iterable[Breakdown],
        conditions: Sequence[str],
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Unpivot :meth:`counts` into ``condition`` and ``matching``, keeping the ``also`` conditions as columns."""
        wide_df = self.counts(breakdowns, [*conditions, *also])
        return wide_df.unpivot(
            [self.group, "columns", "values", "n", *also],
            list(conditions),
            "condition",
            "matching",
        )
