"""Classify text quality by comparing how well two Zstandard dictionaries compress it.

One dictionary is trained on good documents and the other on bad ones. A text's *margin* is the number of bytes the
good dictionary saves over the bad one, per byte of text. Platt scaling converts the margin into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    octet_length,
    row_number,
    sequence,
    split,
    substring,
    xxhash64,
)

from wardlens.llm.corpus import as_bytes, in_fold, get_document_texts
from wardlens.sources.scratch import drop_materialized, materialize
from wardlens.sources.tables import repartition_if_needed

DICTIONARY_BYTES = 32 << 10
# Keep fragments short so that a dictionary captures writing style rather than whole passages.
FRAGMENT_BYTES = 16
# Compress block by block; otherwise long texts would mostly match their own content instead of the dictionary.
BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
# Smooth each margin with this many pseudo-bytes of typical text, since short texts give noisy estimates.
TYPICAL_BYTES = 64
NEWTON_STEPS = 50
MIN_QUALITY = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries, a prior margin, and the linear coefficients that map margin to log-odds."""

    good: bytes = b""
    bad: bytes = b""
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def saved_bytes(self, text: Column) -> Column:
        """Return the total bytes saved by compressing the text with the good dictionary instead of the bad one."""

        def compute_saved_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_good = _make_compressor(self.good).compress
            compress_bad = _make_compressor(self.bad).compress
            for texts in batches:
                savings = [
                    sum(
                        len(compress_bad(block)) - len(compress_good(block))
                        for block in _split_blocks(data)
                    )
                    for data in as_bytes(texts)
                ]
                yield pa.array(savings, pa.int64())

        return arrow_udf(compute_saved_bytes, "long")(text)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Null or empty text is scored at the typical margin."""
        size = coalesce(octet_length(text), lit(0)).cast("long")
        margin = _smoothed_margin(self.saved_bytes(text), size, self.typical_margin)
        return 1 / (1 + exp(-(self.intercept + self.slope * margin)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 20_000,
    max_dictionary_blocks: int = 4096,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Up to ``sample_documents`` documents are sampled by id hash. Half of each class supplies up to
    ``max_dictionary_blocks`` blocks to train its dictionary, and the other half calibrates the score. Null labels,
    other values and documents with conflicting labels are ignored. Input rows are handled as in
    :func:`~wardlens.llm.corpus.get_document_texts`. If either class has fewer than two sampled documents, the model
    always predicts the smoothed fraction of good labels.
    """
    texts = get_document_texts(docs)
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max("quality").alias("highest"))
        .filter(col("good") == col("highest"))
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        consistent_labels.join(texts, "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(sample_documents)
    )
    is_calibration = (
        row_number().over(Window.partitionBy("good").orderBy(*sample_order)) % 2 == 0
    )
    sampled_labels = sampled_labels.select(
        "doc_id", "good", is_calibration.alias("calibrates")
    )
    sample = materialize(texts.join(broadcast(sampled_labels), "doc_id"))

    n_good, n_bad = sample.agg(
        count_if(col("good") == 1), count_if(col("good") == 0)
    ).first()
    if min(n_good, n_bad) < 2:
        model = QualityModel(intercept=float(np.log((n_good + 1) / (n_bad + 1))))
    else:
        training_sets = (
            sample.filter((col("good") == label) & ~col("calibrates"))
            for label in (1, 0)
        )
        good_dict, bad_dict = (
            _build_dictionary(df, max_dictionary_blocks) for df in training_sets
        )
        model = _calibrate_model(
            QualityModel(good_dict, bad_dict), sample.filter(col("calibrates"))
        )
    drop_materialized(sample)
    return model


def _smoothed_margin[T: (Column, np.ndarray)](
    saved_bytes: T, size: T, typical_margin: float
) -> T:
    return (saved_bytes + TYPICAL_BYTES * typical_margin) / (size + TYPICAL_BYTES)


def _split_blocks(data: bytes) -> Iterator[bytes]:
    return (
        data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)
    )


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _build_dictionary(texts: DataFrame, max_blocks: int) -> bytes:
    """Train a dictionary on lines split into blocks, deduplicating lines so that boilerplate does not dominate."""
    lines = (
        texts.select(explode(split("text", "\n")).alias("line"))
        .filter(col("line") != "")
        .distinct()
    )
    starts = explode(sequence(lit(1), octet_length("line"), lit(BLOCK_BYTES))).alias(
        "start"
    )
    block_col = substring(col("line").cast("binary"), col("start"), BLOCK_BYTES)
    all_blocks = lines.select("line", starts).select(block_col.alias("block"))
    blocks = [
        bytes(block)
        for (block,) in all_blocks.orderBy(xxhash64("block"), "block")
        .limit(max_blocks)
        .collect()
    ]
    try:
        zstd_dict = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=FRAGMENT_BYTES, d=6, level=COMPRESSION_LEVEL
        )
        return zstd_dict.as_bytes()
    except zstandard.ZstdError:
        # Too few blocks to train on, so fall back to using them as a raw-content dictionary.
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _calibrate_model(model: QualityModel, labelled_docs: DataFrame) -> QualityModel:
    """Fit the logistic curve with Newton's method, using Platt's smoothed targets to keep the coefficients finite."""
    calibration_data = labelled_docs.select(
        model.saved_bytes(col("text")), octet_length("text"), "good"
    )
    saved_bytes, size, labels = np.array(sorted(calibration_data.collect()), float).T
    typical_margin = float(np.median(saved_bytes / np.maximum(size, 1)))
    features = np.column_stack(
        [np.ones(len(labels)), _smoothed_margin(saved_bytes, size, typical_margin)]
    )
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )

    def log_loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, features @ coefs) - targets * (features @ coefs)).sum()

    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        step = np.linalg.lstsq(
            (features.T * probs * (1 - probs)) @ features,
            features.T @ (targets - probs),
        )[0]
        coefs = min(
            (coefs + step_size * step for step_size in (1, 1 / 4, 1 / 16, 0)),
            key=log_loss,
        )
    return replace(
        model,
        typical_margin=typical_margin,
        intercept=float(coefs[0]),
        slope=float(coefs[1]),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each document's probability of being good, holding out one third of the documents from training.

    If ``out_dir`` is set, the scores are written there.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = in_fold(1, 3)
    model = fit_quality_model(docs, labels.filter(~is_held_out))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    scored = scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    if out_dir:
        scored.write.parquet(f"{out_dir}/quality.parquet")
        scored = spark.read.parquet(f"{out_dir}/quality.parquet")
    return scored
