"""Keyed merge-on-read tables in which an upsert writes only the changed rows.

Tables are partitioned by key range. For each range that a run modified, its release holds either a delta of changed
rows or, once enough changes have accumulated, a compacted snapshot. Reading a range merges its latest snapshot with
all subsequent deltas.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, struct

from wardlens.functions.columns import quote
from wardlens.operators.ordering import latest_per_key
from wardlens.session import temporary_settings
from wardlens.sources import files
from wardlens.sources.releases import Release
from wardlens.sources.scratch import drop_materialized, materialize

# Part of the storage layout: an existing table must keep the value that it was written with.
KEYS_PER_RANGE = 10_000_000
# A range is compacted before it exceeds this number of deltas, or this ratio of delta rows to snapshot rows.
MAX_CHANGE_SETS = 16
MAX_CHANGED_SHARE = 0.2

_RANGE = "key_range"
_WRITTEN_BY = "_release"
# Use concurrent file writers for a task's first ranges. Sorting wide rows by range would spill them all to disk.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class RangePaths(NamedTuple):
    """Paths of a key range's latest snapshot (``whole``) and subsequent deltas (``changes``)."""

    whole: str
    changes: tuple[str, ...] = ()


def changes_table_name(name: str) -> str:
    """Return the name under which a release stores a table's deltas."""
    return f"{name}_changes"


def _list_range_partitions(release: Release, name: str) -> dict[int, str]:
    entries = (
        entry.partition("=")
        for entry in files.list_dir(release.spark, f"{release.path}/{name}")
    )
    return {
        int(value): f"{release.path}/{name}/{_RANGE}={value}"
        for column, _, value in entries
        if column == _RANGE
    }


def _apply_release(
    parts: Mapping[int, RangePaths], release: Release, name: str
) -> dict[int, RangePaths]:
    """Return the active paths of each range after applying the release."""
    updated = {
        range_id: RangePaths(parts[range_id].whole, (*parts[range_id].changes, path))
        for range_id, path in _list_range_partitions(
            release, changes_table_name(name)
        ).items()
        if range_id in parts
    }
    return {
        **parts,
        **updated,
        **{
            range_id: RangePaths(path)
            for range_id, path in _list_range_partitions(release, name).items()
        },
    }


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table with one row per ``key``; ``parts`` maps each key range to its active paths.

    Before the first write, ``parts`` is empty and the table consists of the rows of ``start``. Afterwards ``start``
    only provides the schema.
    """

    name: str
    key: str
    start: DataFrame
    parts: Mapping[int, RangePaths]

    @classmethod
    def open(
        cls,
        releases: Iterable[Release],
        name: str,
        key: str,
        start: Callable[[], DataFrame],
    ) -> Self:
        """Load the table from ``releases`` (newest first), falling back to ``start`` if none of them wrote to it.

        Raises ``FileNotFoundError`` if a range has deltas but the release with its snapshot is missing.
        """
        parts, delta_ranges, spark = {}, set(), None
        for release in reversed(list(releases)):
            parts = _apply_release(parts, release, name)
            spark = release.spark
            delta_ranges.update(
                _list_range_partitions(release, changes_table_name(name))
            )
        if orphaned_ranges := sorted(delta_ranges - parts.keys()):
            raise FileNotFoundError(
                f"No release holds a whole copy of {name} for the key ranges {orphaned_ranges}"
            )
        return cls(
            name,
            key,
            spark.read.parquet(parts[min(parts)].whole) if parts else start(),
            parts,
        )

    @property
    def rows(self) -> DataFrame:
        """The current contents of the table."""
        return self._read(self.parts) if self.parts else self.start

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``keys_df``, reading only the ranges of those keys."""
        keys_df = keys_df.select(self.key).distinct()
        df = self._read(self._sizes(keys_df)) if self.parts else self.start
        return self._by_keys(df, keys_df, "left_semi")

    def around(self, changes_df: DataFrame) -> DataFrame:
        """Return the existing rows needed for an upsert: those with matching keys, or all before the first write."""
        return self.matching(changes_df) if self.parts else self.start

    def write(self, release: Release, df: DataFrame) -> Self:
        """Upsert ``df`` by key and return the updated table.

        The first write must be a full load. Later writes store only new or changed rows.
        """
        if self.parts:
            changes_df = materialize(self._differing(df))
            self._write_changes(release, changes_df)
            drop_materialized(changes_df)
        else:
            self._write_ranges(release, self.name, df)
        return replace(self, parts=_apply_release(self.parts, release, self.name))

    def _differing(self, df: DataFrame) -> DataFrame:
        row_struct = struct(*map(quote, self.start.columns))
        stored_df = self.matching(df).select(
            col(self.key).alias("_key"), row_struct.alias("_stored")
        )
        return df.join(
            stored_df,
            (col(self.key) == col("_key")) & (row_struct == col("_stored")),
            "left_anti",
        )

    def _write_changes(self, release: Release, changes_df: DataFrame) -> None:
        incoming_counts = self._sizes(changes_df)
        to_compact = self._due_for_compaction(incoming_counts)
        needs_compaction = self._range().isin(to_compact)
        if to_compact:
            self._write_ranges(
                release,
                self.name,
                self._overlaid(
                    self._read(to_compact), changes_df.filter(needs_compaction)
                ),
            )
        if len(to_compact) < len(incoming_counts):
            delta_df = changes_df.filter(~needs_compaction).withColumn(
                _WRITTEN_BY, lit(release.number)
            )
            self._write_ranges(release, changes_table_name(self.name), delta_df)

    def _due_for_compaction(self, incoming_counts: Mapping[int, int]) -> list[int]:
        """Return the ranges that need a new snapshot, given their incoming row counts. Includes new ranges."""
        snapshot_counts, delta_counts = map(self._sizes, self._layers(incoming_counts))
        return [
            range_id
            for range_id, row_count in incoming_counts.items()
            if row_count + delta_counts.get(range_id, 0)
            > MAX_CHANGED_SHARE * snapshot_counts.get(range_id, 0)
            or len(self.parts[range_id].changes) >= MAX_CHANGE_SETS
        ]

    def _write_ranges(self, release: Release, name: str, df: DataFrame) -> None:
        with temporary_settings(release.spark, _UNSORTED_WRITES):
            release.write(
                name, df.withColumn(_RANGE, self._range()), partition_by=[_RANGE]
            )

    def _read(self, range_ids: Iterable[int]) -> DataFrame:
        """Read the given ranges and merge their deltas. Ranges without deltas are a plain scan and skip the join."""
        stored_ranges = [range_id for range_id in range_ids if range_id in self.parts]
        unchanged_df, _ = self._layers(
            range_id for range_id in stored_ranges if not self.parts[range_id].changes
        )
        if not (
            delta_ranges := [
                range_id for range_id in stored_ranges if self.parts[range_id].changes
            ]
        ):
            return unchanged_df
        snapshot_df, delta_df = self._layers(delta_ranges)
        latest_df = latest_per_key(delta_df, [self.key], [_WRITTEN_BY]).drop(
            _WRITTEN_BY
        )
        return unchanged_df.unionByName(self._overlaid(snapshot_df, latest_df))

    def _layers(self, range_ids: Iterable[int]) -> tuple[DataFrame, DataFrame]:
        """Return the snapshot rows and the subsequent delta rows of the given ranges."""
        spark = self.start.sparkSession
        parts = [
            self.parts[range_id] for range_id in range_ids if range_id in self.parts
        ]
        versioned_df = self.start.withColumn(_WRITTEN_BY, lit(0))
        return (
            spark.read.schema(self.start.schema).parquet(
                *[part.whole for part in parts]
            ),
            spark.read.schema(versioned_df.schema).parquet(
                *[path for part in parts for path in part.changes]
            ),
        )

    def _overlaid(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._by_keys(base_df, changes_df, "left_anti").unionByName(changes_df)

    def _by_keys(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            keys_df.select(col(self.key).alias("_key")),
            col(self.key) == col("_key"),
            how,
        )

    def _sizes(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._range()).count().collect())

    def _range(self) -> Column:
        return call_function("div", col(self.key), lit(KEYS_PER_RANGE))
