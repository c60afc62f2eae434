"""Splittable reader for multiline CSV records.

A line break ends a record unless it is inside quotes, which depends on all preceding input. Spark's CSV reader
therefore reads each multiline file in a single task. This module instead reads plain lines from byte-range splits.
Each line's ending quote state is computed for both possible start states: outside and inside quotes. A prefix scan
propagates both through each split, and a second scan, over one row per split, resolves each split's actual start state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from wardlens.sources.scratch import drop_materialized, materialize

# An unclosed quote would merge the rest of the file into one record. Lines past this limit become separate records.
MAX_RECORD_LINES = 10_000

# Match a line that ends inside quotes. Quoting opens only at the start of a field; a doubled quote does not close it.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_OPEN = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_WAYS = ("from_outside", "from_inside")
_RANGE = ["file_name", "range_start"]


def read_records(
    spark: SparkSession, paths: Sequence[str], full_names: bool = False
) -> DataFrame:
    """Read unparsed CSV records as ``file_name``, ``line_no`` and ``line_text``.

    File names must be unique; with ``full_names`` they include the directory.

    Record boundaries match Python's ``csv`` module, and ``line_no`` is the record's 1-based starting line. Lines may
    end in LF, CRLF or CR, and line breaks within a record are preserved. Splits begin after an LF, so a CR-only file
    is read by a single task, as is a file with non-splittable compression.
    """
    lines = materialize(read_physical_lines(spark, paths, full_names))
    split_window = Window.partitionBy(*_RANGE).orderBy("order")
    scanned = _scan_quote_state(
        lines.withColumn("place", row_number().over(split_window)), split_window
    )

    resolved = scanned.join(_compute_split_start_states(scanned), _RANGE)
    resolved = resolved.withColumns(
        {
            "line": col("lines_before") + col("place"),
            "is_open": _select_by_start_state(*_WAYS),
        }
    )
    last_record_end = F.max(when(~col("is_open"), col("line"))).over(
        _preceding_rows_window(split_window)
    )
    resolved = resolved.withColumn(
        "line_no", 1 + coalesce(last_record_end, "end_before")
    )
    is_single_line = (col("line") == col("line_no")) & ~col("is_open")
    is_single_line |= col("line") - col("line_no") >= MAX_RECORD_LINES

    sorted_lines = sort_array(collect_list(struct("line", "text")))["text"]
    multiline = (
        resolved.filter(~is_single_line)
        .groupBy("file_name", "line_no")
        .agg(array_join(sorted_lines, "").alias("text"))
    )
    records = multiline.union(
        resolved.filter(is_single_line).select("file_name", "line", "text")
    )
    result = materialize(
        records.select(
            "file_name", "line_no", rtrim("text", lit("\r\n")).alias("line_text")
        )
    )
    drop_materialized(lines)
    return result


def read_physical_lines(
    spark: SparkSession, paths: Sequence[str], full_names: bool = False
) -> DataFrame:
    """Read each line's ``text`` (with terminator), split, ``order`` within it, and both possible end quote states."""
    raw_lines = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path" if full_names else "_metadata.file_name").alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("range_start"),
        concat("value", lit("\n")).alias("text"),
    )
    text = col("text")
    cr_split_lines = when(text.contains("\r"), split(text, r"(?<=\r)(?!\n)")).otherwise(
        array(text)
    )
    has_quote = text.contains('"')
    return raw_lines.select(
        *_RANGE, explode_outer(cr_split_lines).alias("text")
    ).withColumns(
        {
            "order": monotonically_increasing_id(),
            "from_outside": has_quote & text.rlike(_ENDS_OPEN),
            "from_inside": ~has_quote | concat(lit('"'), text).rlike(_ENDS_OPEN),
        }
    )


def _scan_quote_state(transitions: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Replace each row's two end quote states with the cumulative states up to and including that row.

    A transition whose two end states are equal resets the state. Any other preserves or flips it, so only the parity
    of the flips since the last reset matters.
    """
    running_window = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens_quote = col("from_outside").cast("long")
    flips_before_reset = when(
        col("from_outside") == col("from_inside"), col("flips") - opens_quote
    )
    with_flips = transitions.withColumn(
        "flips", F.sum(opens_quote).over(running_window)
    ).withColumn("void", F.max(flips_before_reset).over(running_window))
    flips = {
        state: col("flips") + coalesce(-col("void"), lit(parity))
        for parity, state in enumerate(_WAYS)
    }
    return with_flips.withColumns(
        {state: flips[state] % 2 == 1 for state in _WAYS}
    ).drop("flips", "void")


def _compute_split_start_states(scanned: DataFrame) -> DataFrame:
    """Compute each split's ``starts_open`` state, ``lines_before`` offset and last preceding record end line."""
    splits = scanned.groupBy(*_RANGE).agg(
        count("*").alias("lines"),
        *[max_by(state, "place").alias(state) for state in _WAYS],
        *[
            F.max(when(~col(state), col("place"))).alias(f"end_{state}")
            for state in _WAYS
        ],
    )
    file_window = Window.partitionBy("file_name").orderBy("range_start")
    start_columns = {
        "starts_open": lag("from_outside", default=False).over(file_window),
        "lines_before": coalesce(
            F.sum("lines").over(_preceding_rows_window(file_window)), lit(0)
        ),
    }
    last_record_end = col("lines_before") + _select_by_start_state(
        *[f"end_{state}" for state in _WAYS]
    )
    end_before = coalesce(
        F.max(last_record_end).over(_preceding_rows_window(file_window)), lit(0)
    ).alias("end_before")
    return (
        _scan_quote_state(splits, file_window)
        .withColumns(start_columns)
        .select(*_RANGE, *start_columns, end_before)
    )


def _select_by_start_state(outside_col: str, inside_col: str) -> Column:
    return when(col("starts_open"), col(inside_col)).otherwise(col(outside_col))


def _preceding_rows_window(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, -1)
