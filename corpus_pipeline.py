"""Five-stage pipeline from raw documents to packed sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the columns of ``docs``, including extra ones.
Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the text that sorts last), processes
texts of any length without truncation, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from wardlens.llm.corpus import deduplicate_by_id
from wardlens.llm.decontamination import benchmark_leaks
from wardlens.llm.jaccard_join import near_duplicates
from wardlens.llm.line_dedup import drop_repeated_lines
from wardlens.llm.packing import (
    DOCUMENT_LIMITS,
    END_ID,
    TOKENIZER,
    pack_documents,
    get_tokenizer_path,
)
from wardlens.llm.quality import MIN_QUALITY, fit_quality_model
from wardlens.session import (
    SMALL_ARROW_BATCH_SETTINGS,
    build_session,
    temporary_settings,
)
from wardlens.sources import files
from wardlens.sources.releases import Release, run_resumable_stage
from wardlens.sources.scratch import materialize, new_scratch_path
from wardlens.sources.tables import repartition_if_needed


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by quality classifier score. Null or empty text is scored as a typical document."""
    docs = deduplicate_by_id(docs)
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(model.score(col("text")) >= MIN_QUALITY)


def remove_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents, recompute ``n_chars``, and drop documents that become blank.

    Documents with no lines removed, including those with null or empty text, pass through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    cleaned_df = drop_repeated_lines(nested_df, keep="last").filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_near_duplicate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Null or blank text never counts as a duplicate."""
    docs = deduplicate_by_id(docs)
    clusters = near_duplicates(docs, words_per_shingle=5, percent=80).classes
    # Materialize the IDs so Spark knows whether they are small enough to broadcast, which avoids shuffling the text.
    duplicate_ids = materialize(
        clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null or empty text never counts as contaminated."""
    docs = deduplicate_by_id(docs)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    contaminated_ids = materialize(
        benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "anti"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and pack them into sequences. Null text becomes one end token.

    :func:`wardlens.llm.packing.assemble_sequences` converts the result into padded sequences.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), DOCUMENT_LIMITS, END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_near_duplicate),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each result as Parquet for the next stage to read.

    Each stage publishes to its own subdirectory of ``out_dir``. A rerun reuses the output of completed stages if the
    input tables are unchanged.
    """

    def write_stage_output(stage: Callable, docs: DataFrame, release: Release) -> None:
        with temporary_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
            stage(spark, docs, data_dir).write.parquet(f"{release.path}/result")

    out_dir = out_dir or new_scratch_path(spark)
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    table_paths = [
        f"{data_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    inputs = {path: files.get_path_stats(spark, path) for path in table_paths}
    for name, stage in STAGES:
        release = run_resumable_stage(
            spark, f"{out_dir}/{name}", inputs, partial(write_stage_output, stage, docs)
        )
        docs, inputs = spark.read.parquet(f"{release.path}/result"), release.path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out_dir", help="folder in which each stage publishes its result"
    )
    run(build_session(), **vars(parser.parse_args()))
