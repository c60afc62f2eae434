"""Jobs that ingest data into the registry and export subsets and snapshots of it."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nanvl, struct

from wardlens import registry
from wardlens.functions.clinical import derived_measure_expr, add_derived_columns
from wardlens.functions.flags import is_yes
from wardlens.operators.imputation import coerce_numeric
from wardlens.operators.joins import lookup_join
from wardlens.operators.merging import latest_values, upsert
from wardlens.operators.ordering import latest_per_key
from wardlens.operators.reshape import union_all
from wardlens.operators.selection import flag_subsets
from wardlens.registry import CASE_ID, FOLLOW_UP_FLAGS
from wardlens.sources.csv_records import read_records
from wardlens.sources.files import list_text_files
from wardlens.sources.releases import Release, history, publish
from wardlens.sources.scratch import materialize, releasing_scratch, new_scratch_path
from wardlens.sources.sheet_import import DAY_FIRST_DATE_FORMAT, import_sheets
from wardlens.sources.stores import RangePartitionedTable
from wardlens.sources.tables import (
    EXPORT_LINES,
    FOLLOWUP_CALLS,
    SHEET_LINES,
    SURGICAL_CASES,
    read_cases,
)
from wardlens.sources.ward_exports import (
    EXPORT_FIELDS,
    parse_export_lines,
    read_export_files,
    rejected_lines,
)

# Matches the file name in a data directory, so a release can be the input of any job that reads only the registry.
STORED_REGISTRY = "surgical_cases.parquet"
MERGED_CASES = "merged_cases"
MERGED_CALLS = "merged_calls"
MERGE_LOG = "merge_log"
REJECTED_CALLS = "rejected_calls"
# Metadata columns stored with each case so that batches can arrive out of order: the export line that last
# updated the case, and its original follow-up flags before any calls were merged.
LAST_EXPORT = "last_export"
OWN_ANSWERS = "own_answers"


def _load_lines(lines: DataFrame, out_dir: str | None) -> DataFrame:
    parsed = materialize(parse_export_lines(lines))
    with publish(lines.sparkSession, out_dir) as release:
        accepted = parsed.filter(col("accepted")).drop("accepted", "line_text")
        release.write_all(
            {"accepted_cases": accepted, "rejected_lines": rejected_lines(parsed)}
        )
    return parsed


def load_registry_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ward export CSV lines into typed columns, rejecting malformed lines without failing the batch.

    Writes ``accepted_cases``, and ``rejected_lines`` with the file name and raw text for the ward to correct.
    Returns every non-empty, non-header line with its ``accepted`` flag and 16 fields.
    """
    lines = EXPORT_LINES.read(spark, data_dir, spread=True)
    return _load_lines(lines, out_dir).select("line_id", "accepted", *EXPORT_FIELDS)


def load_export_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of raw CSV export files in the same way as ``load_registry_export``.

    Files may be compressed. Any entry that is not a CSV or text file fails the job with an error naming it.
    """
    lines = read_export_files(spark, list_text_files(spark, data_dir, out_dir))
    return _load_lines(lines, out_dir).select("file_name", "accepted", *EXPORT_FIELDS)


def coerce_export_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and impute the numeric export fields for analyses that cannot handle missing values.

    Returns one row per accepted line. Values that are not finite decimals are imputed with the exact median of the
    parsed values, and ``filled`` counts the imputed fields per line. Parsed values are kept even if implausible.
    """
    numeric_cols = [name for name in EXPORT_FIELDS if name in registry.MEASURES]
    parsed = parse_export_lines(
        EXPORT_LINES.read(spark, data_dir, spread=True), as_text=numeric_cols
    )
    accepted = parsed.filter(col("accepted")).select("line_id", CASE_ID, *numeric_cols)
    return coerce_numeric(accepted, numeric_cols, count_as="filled")


def _import_lines(lines: DataFrame, out_dir: str | None, date_format: str) -> DataFrame:
    cases, rejected, parse_failures = import_sheets(lines, date_format)
    with publish(lines.sparkSession, out_dir) as release:
        tables = {
            STORED_REGISTRY: cases,
            "rejected_lines": rejected,
            "unreadable_cells": parse_failures,
        }
        return release.write_all(tables)[STORED_REGISTRY]


@releasing_scratch
def import_sheet_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = DAY_FIRST_DATE_FORMAT,
) -> DataFrame:
    """Parse the clinicians' sheet lines into the registry schema using each sheet's header, and write the registry.

    Also writes ``rejected_lines`` with a rejection reason per line, and ``unreadable_cells``: for each numeric and
    timestamp column, the number of cells whose text failed to parse and became null.
    """
    return _import_lines(
        SHEET_LINES.read(spark, data_dir, spread=True), out_dir, date_format
    )


@releasing_scratch
def import_registry_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_format: str = DAY_FIRST_DATE_FORMAT,
) -> DataFrame:
    """Import a directory of raw CSV sheets in the same way as ``import_sheet_lines``.

    Files may be compressed. Any entry that is not a CSV or text file fails the job with an error naming it.
    """
    return _import_lines(
        read_records(spark, list_text_files(spark, data_dir, out_dir)),
        out_dir,
        date_format,
    )


def _is_merge_release(release: Release) -> bool:
    return not release.has(STORED_REGISTRY)


def _load_stored_cases(
    spark: SparkSession, data_dir: str, store: str
) -> RangePartitionedTable:
    """Load the registry as of the last merge, initializing it from the latest full snapshot or else the input table."""
    releases = list(history(spark, store))
    merges = list(takewhile(_is_merge_release, releases))

    def load_initial_cases() -> DataFrame:
        source_dir = (
            releases[len(merges)].path if len(merges) < len(releases) else data_dir
        )
        null_export = lit(None).cast(
            "struct<exported_at: timestamp_ntz, line_id: bigint>"
        )
        cases = SURGICAL_CASES.read(spark, source_dir, spread=True)
        return cases.withColumns(
            {LAST_EXPORT: null_export, OWN_ANSWERS: struct(*FOLLOW_UP_FLAGS)}
        )

    return RangePartitionedTable.open(merges, MERGED_CASES, CASE_ID, load_initial_cases)


@releasing_scratch
def upsert_registry_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected cases from the ward exports into the registry stored in ``out_dir``.

    The most recently exported line for a case sets all its export fields, regardless of arrival order. Writes the
    changed cases, ``rejected_lines`` and a ``merge_log`` of the applied lines. Returns every case's
    export fields with this run's merge action: ``inserted``, ``updated`` or ``kept``.
    """
    out_dir = out_dir or new_scratch_path(spark)
    parsed = materialize(
        parse_export_lines(EXPORT_LINES.read(spark, data_dir, spread=True))
    )
    accepted = parsed.filter(col("accepted")).select(
        "exported_at", "line_id", *EXPORT_FIELDS
    )
    order_cols = ["exported_at", "line_id"]
    changes = latest_per_key(accepted, [CASE_ID], order_cols).withColumn(
        LAST_EXPORT, struct(*order_cols)
    )
    cases = _load_stored_cases(spark, data_dir, out_dir)
    merged, applied = upsert(cases.around(accepted), changes, CASE_ID, LAST_EXPORT)
    reports = {
        "rejected_lines": rejected_lines(parsed),
        MERGE_LOG: applied.select(CASE_ID, "merge_action", "line_id"),
    }
    with publish(spark, out_dir) as release:
        cases, merge_log = (
            cases.write(release, merged),
            release.write_all(reports)[MERGE_LOG],
        )
    null_lit = lit(None)
    fields = [
        nanvl(name, null_lit).alias(name) if name in registry.MEASURES else name
        for name in EXPORT_FIELDS[1:]
    ]
    joined = cases.rows.join(merge_log, CASE_ID, "left")
    return joined.select(
        CASE_ID,
        coalesce("merge_action", lit("kept")).alias("merge_action"),
        "line_id",
        *fields,
    )


def _flag_rejected_calls(calls: DataFrame, cases: DataFrame) -> DataFrame:
    """Add ``is_rejected``, which is true for calls with no timestamp or no matching case."""
    has_required_fields = col("called_at").isNotNull() & col(CASE_ID).isNotNull()
    call_counts = (
        calls.filter(has_required_fields).groupBy(CASE_ID).agg(count("*").alias("n"))
    )
    unmatched = call_counts.join(cases, CASE_ID, "left_anti").withColumn(
        "is_unknown", lit(True)
    )
    joined = lookup_join(calls, unmatched, [CASE_ID], "is_unknown")
    return joined.select(
        *calls.columns,
        (col("is_unknown").isNotNull() | ~has_required_fields).alias("is_rejected"),
    )


def _apply_followup_answers(cases: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Set each follow-up flag from the merge log, falling back to the case's original value."""
    joined = cases.join(
        merge_log.select(CASE_ID, struct(*FOLLOW_UP_FLAGS).alias("called")),
        CASE_ID,
        "left",
    )
    answers = {
        name: coalesce(f"called.{name}", f"{OWN_ANSWERS}.{name}")
        for name in FOLLOW_UP_FLAGS
    }
    return joined.withColumns(answers).drop("called")


def _get_calls_to_validate(
    calls: RangePartitionedTable, incoming: DataFrame, store: str
) -> DataFrame:
    """Return the stored calls in the incoming batch, plus previously rejected calls whose case may now exist.

    If the registry was reinitialized from a full snapshot, no calls have been applied to it yet, so all are returned.
    """
    for release in takewhile(_is_merge_release, history(incoming.sparkSession, store)):
        if release.has(REJECTED_CALLS):
            return calls.matching(
                incoming.select("call_id").union(
                    release.read(REJECTED_CALLS).select("call_id")
                )
            )
    return calls.rows


@releasing_scratch
def merge_followup_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge answered follow-up calls into the post-discharge columns of the registry stored in ``out_dir``.

    A correction replaces the original call, and each flag takes the latest non-null answer. The store keeps the
    latest record per call, so a correction can also retract an answer merged by an earlier run, and a call that
    arrives before its case is applied once the case exists. Each run recomputes only the affected cases.

    Writes the changed calls and cases, all ``rejected_calls`` (no timestamp or no matching case) and a ``merge_log``
    of the affected cases' answers. Returns every case's follow-up flags with its ``calls_used`` count.
    """
    out_dir = out_dir or new_scratch_path(spark)
    incoming = FOLLOWUP_CALLS.read(spark, data_dir)
    cases = _load_stored_cases(spark, data_dir, out_dir)
    calls = RangePartitionedTable.open(
        history(spark, out_dir), MERGED_CALLS, "call_id", lambda: incoming.limit(0)
    )
    existing = calls.matching(incoming)
    with publish(spark, out_dir) as release:
        calls = calls.write(
            release,
            latest_per_key(
                existing.unionByName(incoming), ["call_id"], ["received_at"]
            ),
        )
        pending = _get_calls_to_validate(calls, incoming, out_dir)
        referenced_ids = pending.select(CASE_ID).union(existing.select(CASE_ID))
        affected_ids = materialize(cases.matching(referenced_ids).select(CASE_ID))
        answered = calls.rows.filter(
            col("called_at").isNotNull() & is_yes("answered_call")
        )
        answers = latest_values(
            answered, CASE_ID, ["called_at", "call_id"], FOLLOW_UP_FLAGS
        )
        reports = {
            # With few affected cases, Spark pushes this join below the aggregate, so other calls are not shuffled.
            MERGE_LOG: answers.join(affected_ids, CASE_ID, "left_semi"),
            REJECTED_CALLS: _flag_rejected_calls(pending, affected_ids)
            .filter(col("is_rejected"))
            .drop("is_rejected"),
        }
        merge_log = release.write_all(reports)[MERGE_LOG]
        cases = cases.write(
            release, _apply_followup_answers(cases.around(affected_ids), merge_log)
        )
    return cases.rows.join(answered.groupBy(CASE_ID).count(), CASE_ID, "left").select(
        CASE_ID,
        coalesce("count", lit(0)).alias("calls_used"),
        *FOLLOW_UP_FLAGS,
        derived_measure_expr("follow_up_available").alias("follow_up_available"),
    )


def export_analysis_subsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Export the cases with a complete lab panel or any follow-up, dropping identity and sparse columns.

    Labs and outcomes are never imputed, so analyzing them requires cases with observed values. Writes
    ``pre_labs``, ``post_labs``, ``discharge_labs`` and ``followup`` as Parquet or CSV, and returns
    the case IDs in each subset.
    """
    flags = registry.SUBSET_FLAGS
    cases = add_derived_columns(read_cases(spark, data_dir), *flags.values())
    excluded_cols = (
        *registry.IDENTITY_COLUMNS,
        *registry.SPARSE_COLUMNS,
        *flags.values(),
    )
    subsets = {
        name: subset.drop(*excluded_cols)
        for name, subset in flag_subsets(cases, flags).items()
    }
    with publish(spark, out_dir) as release:
        written = release.write_all(subsets, fmt)
    return union_all(
        table.select(lit(name).alias("subset"), CASE_ID)
        for name, table in written.items()
    )


def snapshot_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write a full snapshot of the raw registry, or of the merged registry in ``store`` if given.

    The published release can serve as a backup, as the data directory of other jobs, or to initialize a new store.
    """
    if store:
        cases = _load_stored_cases(spark, data_dir, store).rows.drop(
            LAST_EXPORT, OWN_ANSWERS
        )
    else:
        cases = SURGICAL_CASES.read(spark, data_dir, spread=True)
    with publish(spark, out_dir) as release:
        return release.write(STORED_REGISTRY, cases)
