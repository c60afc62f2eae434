"""Parse the clinicians' sheets into the registry schema, tracking rejected lines and unparseable cells.

Each file has its own header, so sheets may have reordered, missing or extra columns. Lines are validated whole and
split into cells only on output, because materializing the cells costs more than splitting the lines.
"""

import csv
import io
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.dates import parse_timestamp
from wardlens.functions.numbers import parse_decimal
from wardlens.operators.joins import lookup_join
from wardlens.operators.ordering import row_numbers
from wardlens.operators.vectors import as_matrix
from wardlens.registry import CASE_COLUMNS, CASE_ID, DATE_COLUMNS, MEASURES
from wardlens.sources.scratch import materialize
from wardlens.sources.sheets import CSV_FIELD, column_names
from wardlens.sources.small import collect_at_most, create_local_df

DAY_FIRST_DATE_FORMAT = "d/M/yyyy"
MAX_HEADERS = 10_000

_LINE_KEY_COLUMNS = ("file_name", "line_no")
_CONTENT_COLUMNS = ("header", "line_text")
_UNREADABLE_COUNT_COLUMNS = ("column_name", "unreadable")


class ImportedSheets(NamedTuple):
    """Import result: typed cases, rejected lines with their ``reason``, and ``unreadable`` cell counts per column."""

    cases: DataFrame
    rejected_lines: DataFrame
    unreadable_cells: DataFrame


def import_sheets(
    lines: DataFrame, date_format: str = DAY_FIRST_DATE_FORMAT
) -> ImportedSheets:
    """Parse sheet lines into typed registry columns, appending any extra columns as strings.

    Headers and blank lines are skipped. A line is rejected if its file's header matches fewer than half of the
    registry's columns, its quoting is malformed, its field count differs from the header's, or its case ID is invalid
    or duplicates an earlier line's. Timestamps must be in ISO format or ``date_format``; unparseable timestamps and
    numbers become null and are counted. Sheets without case IDs are assigned new ones after the highest existing ID.
    """
    headers = lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("text"), count("*").alias("n")
    )
    headers = materialize(headers.withColumn("header", xxhash64("text")))
    layouts, columns = _resolve_header_layouts(headers)
    with_layout = lookup_join(lines, headers, ["file_name"], "header").join(
        broadcast(layouts), "header"
    )
    validated = materialize(_validate_lines(with_layout))

    by_case_id = validated.where(
        col("reason").isNull() & col(CASE_ID).isNotNull()
    ).groupBy(CASE_ID)
    duplicate_ids = by_case_id.agg(
        F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"), count("*").alias("n")
    ).where(col("n") > 1)
    duplicate_reason = when(
        struct(*_LINE_KEY_COLUMNS) != col("first"), "repeated case number"
    )
    with_reason = lookup_join(validated, duplicate_ids, [CASE_ID], "first").withColumn(
        "reason", coalesce("reason", duplicate_reason)
    )

    accepted = _assign_case_ids(with_reason.where(col("reason").isNull())).join(
        broadcast(layouts), "header"
    )
    column_indices = {
        name: index for index, name in enumerate(columns) if name != CASE_ID
    }
    parse_exprs = {name: parse_decimal(col(name)) for name in MEASURES}
    parse_exprs |= {
        name: parse_timestamp(col(name), date_format) for name in DATE_COLUMNS
    }
    failure_counts = [
        count_if(col(name).isNotNull() & expr.isNull()).alias(name)
        for name, expr in parse_exprs.items()
    ]
    return ImportedSheets(
        _extract_cells(accepted, column_indices).withColumns(parse_exprs),
        with_reason.where(col("reason").isNotNull()).select(
            "file_name", "reason", "line_text"
        ),
        _extract_cells(accepted, {name: column_indices[name] for name in parse_exprs})
        .agg(*failure_counts)
        .unpivot([], None, *_UNREADABLE_COUNT_COLUMNS),
    )


def _resolve_header_layouts(headers: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return each distinct ``header`` with its ``width`` and column positions (``places``), plus all column names."""
    texts = sorted(
        text
        for (text,) in collect_at_most(
            headers.select("text").distinct(), MAX_HEADERS, "sheet headers"
        )
    )
    parsed_headers = [
        column_names(
            next(csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")), [])
        )
        for text in texts
    ]
    columns = list(
        dict.fromkeys(
            [*CASE_COLUMNS, *[name for header in parsed_headers for name in header]]
        )
    )
    rows = []
    for text, header in zip(texts, parsed_headers, strict=True):
        positions = {name: index for index, name in enumerate(header)}
        rows.append(
            (
                text,
                len(header),
                len(positions.keys() & CASE_COLUMNS),
                [positions.get(name) for name in columns],
            )
        )
    layouts = create_local_df(
        headers.sparkSession,
        rows,
        "text string, width int, known int, places array<int>",
    )
    return layouts.withColumn("header", xxhash64("text")).drop("text"), columns


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank data line with its ``header``, case ID and rejection ``reason`` (null if valid)."""
    text = col("line_text")
    case_id_index = col("places")[0]
    unquoted = regexp_replace(text, '"[^"]*+"', "")
    field_count = (
        1 + octet_length("unquoted") - octet_length(replace("unquoted", lit(",")))
    )
    case_id_pattern = concat(
        lit(rf"\A(?:{CSV_FIELD},){{"),
        case_id_index,
        lit(r'}("?+) *([0-9]{1,18}) *\1(?:,|\z)'),
    )
    case_id = call_function("regexp_extract", text, case_id_pattern, lit(2)).try_cast(
        "bigint"
    )
    reason = (
        when(2 * col("known") < len(CASE_COLUMNS), "unknown header")
        .when(~text.rlike(rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z"), "broken quotes")
        .when(field_count != col("width"), "wrong number of fields")
        .when(case_id_index.isNotNull() & col(CASE_ID).isNull(), "invalid case number")
    )
    return (
        lines.where((xxhash64(text) != col("header")) & text.rlike(r"[^,\s]"))
        .withColumns({"unquoted": unquoted, CASE_ID: case_id})
        .select(*_LINE_KEY_COLUMNS, *_CONTENT_COLUMNS, CASE_ID, reason.alias("reason"))
    )


def _extract_cells(accepted: DataFrame, column_indices: Mapping[str, int]) -> DataFrame:
    """Return the case ID and the string columns selected by their index in ``places``. Empty strings become null."""
    names = [CASE_ID, *[f"_cell_{index}" for index in column_indices.values()]]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fields, row_offsets = _fields(batch["text"])
            positions = as_matrix(batch["places"]).T[list(column_indices.values())]
            yield pa.record_batch(
                [
                    batch[CASE_ID],
                    *[
                        fields.take(_to_nullable_int_array(row_offsets + pos))
                        for pos in positions
                    ],
                ],
                names,
            )

    lines = accepted.select(
        CASE_ID, make_valid_utf8("line_text").alias("text"), "places"
    )
    schema = ", ".join([f"{CASE_ID} bigint", *[f"{name} string" for name in names[1:]]])
    return lines.mapInArrow(parse_batches, schema).toDF(CASE_ID, *column_indices)


def _to_nullable_int_array(indices: np.ndarray) -> pa.Array:
    return pa.array(indices, pa.int64(), from_pandas=True)


def _fields(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split well-formed CSV lines; return a flat array of unquoted fields and the index of each line's first field."""
    terminated = pc.binary_join_element_wise(lines.cast(pa.string()), "", ",")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    text_bytes = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
    is_quote = text_bytes == ord('"')
    # A comma is a field delimiter if it is preceded by an even number of quotes.
    delimiters = np.flatnonzero(
        (text_bytes == ord(",")) & ~np.logical_xor.accumulate(is_quote)
    )
    field_starts = np.append(0, delimiters[:-1] + 1)
    value_starts = field_starts + is_quote[field_starts]
    value_ends = delimiters - is_quote[field_starts]
    # Segments alternate between field values and the delimiters and quotes that separate them.
    bounds = np.column_stack([value_starts, value_ends]).ravel().astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), terminated.buffers()[2]],
    )
    fields = segments.take(
        pa.array(np.arange(0, len(bounds), 2), mask=value_starts == value_ends)
    )
    return pc.replace_substring(fields, '""', '"'), np.searchsorted(
        field_starts, offsets[:-1]
    )


def _assign_case_ids(accepted: DataFrame) -> DataFrame:
    """Return each accepted line's case ID and content, generating IDs for sheets that have none."""
    max_id, all_have_ids = accepted.agg(
        F.max(CASE_ID), count(CASE_ID) == count("*")
    ).first()
    with_id = accepted.where(col(CASE_ID).isNotNull()).select(
        CASE_ID, *_CONTENT_COLUMNS
    )
    if all_have_ids:
        return with_id
    without_id = row_numbers(
        accepted.where(col(CASE_ID).isNull()).select(
            *_LINE_KEY_COLUMNS, *_CONTENT_COLUMNS
        ),
        [],
        _LINE_KEY_COLUMNS,
    )
    new_id = col("position") + (-1 if max_id is None else max_id)
    return with_id.unionByName(
        without_id.select(new_id.alias(CASE_ID), *_CONTENT_COLUMNS)
    )
