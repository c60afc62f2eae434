"""Atomic publishing of versioned job outputs.

Each job run writes its tables to a new numbered *release* under the job's output directory,
then marks it as published. Readers use the latest published release, so a rerun replaces
all tables atomically and an incomplete run has no visible effect. Nothing is ever deleted:
expiring old releases is left to the storage retention policy. Each directory supports one writer at a time.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.session import run_concurrently
from wardlens.sources import files
from wardlens.sources.formats import save_table
from wardlens.sources.scratch import new_scratch_path

PUBLISHED_MARKER = "_PUBLISHED"
RELEASE_NAME = re.compile(r"release-(\d{9})-[0-9a-f]{8}")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The set of named tables written by one job run."""

    spark: SparkSession
    path: str

    @property
    def number(self) -> int:
        """The release's 1-based sequence number within its output directory."""
        return int(RELEASE_NAME.fullmatch(self.path.rpartition("/")[2])[1])

    def has(self, name: str) -> bool:
        """Return whether the release contains a table or marker with this name."""
        return files.exists(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the release."""
        return self.spark.read.parquet(f"{self.path}/{name}")

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table to the release and return a DataFrame backed by the written files."""
        return save_table(df, f"{self.path}/{name}", fmt, partition_by)

    def write_all(
        self, tables: Mapping[str, DataFrame], fmt: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames backed by the written files."""
        written = run_concurrently(
            self.spark,
            [partial(self.write, name, df, fmt) for name, df in tables.items()],
        )
        return dict(zip(tables, written, strict=True))

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently; like :meth:`write_all`, for builders that trigger Spark jobs."""

        def build(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(build, name) for name in builders]
                ),
                strict=True,
            )
        )


def _list_release_names(spark: SparkSession, folder: str) -> list[re.Match]:
    return [
        match
        for name in files.list_dir(spark, folder)
        if (match := RELEASE_NAME.fullmatch(name))
    ]


@contextmanager
def publish(spark: SparkSession, folder: str | None) -> Iterator[Release]:
    """Yield a new release and publish it if the block succeeds. Uses a scratch path if no ``folder`` is given."""
    folder = folder or new_scratch_path(spark)
    number = 1 + max(
        (int(match[1]) for match in _list_release_names(spark, folder)), default=0
    )
    release = Release(spark, f"{folder}/release-{number:09d}-{uuid.uuid4().hex[:8]}")
    yield release
    files.touch(spark, f"{release.path}/{PUBLISHED_MARKER}")
    log.info("Published %s", release.path)


def history(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Iterate over the published releases in ``folder``, newest first."""
    releases = (
        Release(spark, f"{folder}/{match[0]}")
        for match in reversed(_list_release_names(spark, folder))
    )
    return (release for release in releases if release.has(PUBLISHED_MARKER))


def find_latest(spark: SparkSession, folder: str | None) -> Release | None:
    """Return the latest published release, or ``None`` if there is none."""
    return next(history(spark, folder), None) if folder else None


def require_latest(spark: SparkSession, folder: str) -> Release:
    """Return the latest published release, or raise ``FileNotFoundError`` if there is none."""
    release = find_latest(spark, folder)
    if release is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return release


def run_resumable_stage(
    spark: SparkSession, folder: str, inputs: object, build: Callable[[Release], object]
) -> Release:
    """Run ``build`` and publish its output, or reuse the latest release if it was built from the same inputs.

    ``inputs`` can be any object whose ``repr`` changes when the stage must be rerun.
    """
    marker = f"_INPUTS_{hashlib.sha256(repr(inputs).encode()).hexdigest()}"
    latest = find_latest(spark, folder)
    if latest and latest.has(marker):
        log.info("Reusing %s", latest.path)
        return latest
    with publish(spark, folder) as release:
        build(release)
        files.touch(spark, f"{release.path}/{marker}")
    return release
