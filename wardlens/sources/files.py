"""File utilities that work on any Hadoop-compatible file system Spark can resolve."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

_TEXT_FILE = re.compile(
    r"[^._].*\.(csv|txt)(\.(gz|bz2|deflate))?", re.IGNORECASE | re.DOTALL
)
_METADATA_FILE = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)


@dataclass(frozen=True)
class PathStats:
    """File count, total size and modification time of a file or directory."""

    files: int
    bytes: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create a new empty file and any missing parent directories."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def list_text_files(
    spark: SparkSession, directory: str, output_dir: str | None = None
) -> list[str]:
    """Return glob-escaped paths of the CSV and text files in a directory, including compressed files.

    Raises on any other entry except metadata files and the job's ``output_dir``, so no input is silently skipped.
    """
    names = [
        name
        for name in list_dir(spark, directory)
        if not _METADATA_FILE.fullmatch(name)
    ]
    names = [
        name
        for name in names
        if f"{directory.rstrip('/')}/{name}" != (output_dir or "").rstrip("/")
    ]
    if unsupported := [name for name in names if not _TEXT_FILE.fullmatch(name)]:
        raise ValueError(
            f"{directory} holds entries that cannot be read as CSV: {', '.join(unsupported)}"
        )
    if not names:
        raise FileNotFoundError(f"No CSV files in {directory}")
    return [escape_glob(f"{directory}/{name}") for name in names]


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    """Return a path's recursive file count and size, and its modification time."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathStats(
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Register a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
