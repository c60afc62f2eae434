"""The registry's streaming jobs.

Each job processes the files added to its input table since its last run with the same ``out_dir``,
at most ``files_per_batch`` per micro-batch, and returns its output table. Given a trigger interval
``every``, it keeps running instead. No job uses a watermark, because late rows must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardlens.functions.dates import year_month
from wardlens.models import requests
from wardlens.plans import panels
from wardlens.plans.scoring import REQUEST_ORDER, load_model
from wardlens.registry import CASE_ID, FOLLOW_UP_FLAGS
from wardlens.sources.scratch import new_scratch_path
from wardlens.sources.tables import (
    FOLLOWUP_CALLS,
    RISK_REQUESTS,
    SURGICAL_CASES,
    nonfinite_to_null,
)
from wardlens.streaming.deliveries import deduplicate_stream
from wardlens.streaming.sinks import AppendSink, UpsertSink, OverwriteSink, run

FILES_PER_BATCH = 1000


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests and append each request's score to ``scores`` exactly once."""
    model = load_model(spark, data_dir, model_dir)
    scored_df = requests.score(
        RISK_REQUESTS.stream(spark, data_dir, files_per_batch), model
    )
    sink = AppendSink(
        deduplicate_stream(scored_df, "request_id"),
        f"{out_dir or new_scratch_path(spark)}/scores",
    )
    run(sink, every=every)
    return sink.read()


def validate_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming requests against the form's bounds and route each to ``valid`` or ``quarantine``.

    These are the two ``destination`` partitions of ``checked_requests``, written by a single query.
    """
    requests_df = deduplicate_stream(
        RISK_REQUESTS.stream(spark, data_dir, files_per_batch), "request_id"
    )
    destination = when(col("is_valid"), "valid").otherwise("quarantine")
    validated_df = requests.validate(requests_df).withColumn("destination", destination)
    sink = AppendSink(
        validated_df,
        f"{out_dir or new_scratch_path(spark)}/checked_requests",
        ["destination"],
    )
    run(sink, every=every)
    return sink.read().select("request_id", "is_valid", "broken")


def latest_case_risk_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the risk score of each case's most recently submitted request into ``case_risk``."""
    model = load_model(spark, data_dir, model_dir)
    requests_df = RISK_REQUESTS.stream(spark, data_dir, files_per_batch).filter(
        col(CASE_ID).isNotNull()
    )
    scored_df = requests.score(
        requests_df, model, [CASE_ID, "request_id", "submitted_at"]
    ).drop("prediction")
    sink = UpsertSink(
        scored_df,
        f"{out_dir or new_scratch_path(spark)}/case_risk",
        CASE_ID,
        REQUEST_ORDER,
    )
    run(sink, every=every)
    return sink.read()


def followup_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each case's latest call into ``latest_calls``; rows with no case ID or call time go to ``quarantine``."""
    out_dir = out_dir or new_scratch_path(spark)
    calls_df = FOLLOWUP_CALLS.stream(spark, data_dir, files_per_batch)
    is_valid = col(CASE_ID).isNotNull() & col("called_at").isNotNull()
    columns = [
        CASE_ID,
        "call_id",
        "called_at",
        "received_at",
        "answered_call",
        *FOLLOW_UP_FLAGS,
    ]
    order_by = ["called_at", "call_id", "received_at"]
    latest_sink = UpsertSink(
        calls_df.filter(is_valid).select(columns),
        f"{out_dir}/latest_calls",
        CASE_ID,
        order_by,
    )
    run(
        latest_sink,
        AppendSink(calls_df.filter(~is_valid), f"{out_dir}/quarantine"),
        every=every,
    )
    return latest_sink.read()


def monthly_overview_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Aggregate admissions and outcomes by month, refreshing ``monthly_overview`` as cases arrive."""
    cases_df = nonfinite_to_null(
        SURGICAL_CASES.stream(spark, data_dir, files_per_batch)
    )
    dated_df = cases_df.filter(col("admission_date").isNotNull()).withColumn(
        "admission_month", year_month("admission_date")
    )
    metrics_df = panels.key_figures(dated_df, ["admission_month"]).select(
        "admission_month",
        "patients",
        "complications",
        "deaths",
        "mean_age",
        "mean_stay",
        "complication_pct",
    )
    sink = OverwriteSink(
        metrics_df, f"{out_dir or new_scratch_path(spark)}/monthly_overview"
    )
    run(sink, every=every)
    return sink.read()
