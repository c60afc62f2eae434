"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using its letter n-grams. The Viterbi algorithm
then finds the most likely language for every word in a text, with a penalty for each language switch.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.corpus import (
    COUNTING_BATCH_BYTES,
    lengths_to_offsets,
    in_fold,
    split_batches,
    run_starts,
    split_words,
)
from wardlens.sources.small import PortableBroadcast, collect_at_most
from wardlens.sources.tables import repartition_if_needed

UNDETERMINED = "und"
MAX_LANGUAGES = 512
NGRAM_ORDERS = 4
FEATURE_BITS = 17
SMOOTHING = 1e-7
# A language is considered to use a script if at least this fraction of its letters are in that script.
MIN_SCRIPT_SHARE = 0.01
# Cap on the log-likelihood a single word can cost a candidate language, since it may be a name or a loanword.
MAX_WORD_EVIDENCE = 5.0
RULED_OUT = -1000.0
# Memory scales with text size times language count, so the batch size is this budget divided by the language count.
LOT_BYTES_TIMES_LANGUAGES = 24 << 20

# Code point ranges of widely used scripts; all other letters are assigned to a single fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}

_FEATURES = 1 << FEATURE_BITS
_SCRIPTS = len(SCRIPT_RANGES) + 1
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN),
    }
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted parameters for each language: a column of n-gram log-probabilities, its scripts and its log prior."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    log_priors: np.ndarray


class _LetterNgrams(NamedTuple):
    """Per-character features of words; word ``i`` spans ``lengths[i]`` positions, including an end-of-word marker."""

    lengths: np.ndarray
    features: list[np.ndarray]
    scripts: np.ndarray
    is_letter: np.ndarray


def _get_script(code_point: int) -> int:
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        if any(first <= code_point <= last for first, last in blocks):
            return script_id
    return _SCRIPTS - 1


def _extract_letter_ngrams(words: pa.Array) -> _LetterNgrams:
    """Normalize words to lowercase letters and combining marks, and hash the n-grams ending at each position."""
    joined = " ".join([*words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(
        unicodedata.normalize("NFC", joined.lower()).encode("utf-32-le"), np.uint32
    )
    keep_mask, is_letter, script_ids = np.zeros(
        (3, code_points.max(initial=0) + 1), np.int8
    )
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code_point))[0]
        keep_mask[code_point], is_letter[code_point], script_ids[code_point] = (
            category in "LM" or code_point == ord(" "),
            category == "L",
            _get_script(code_point),
        )
    code_points = code_points[keep_mask.view(bool)[code_points]]
    ends = np.flatnonzero(code_points == ord(" ")) + 1
    lengths = np.diff(ends, prepend=0)
    features = []
    prefix_hashes = np.zeros(len(code_points), np.uint32)
    for order in range(1, NGRAM_ORDERS + 1):
        hashes = (prefix_hashes + code_points) * np.uint32(0x9E3779B1)
        features.append(hashes >> np.uint32(32 - FEATURE_BITS))
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[ends - lengths] = order << 24
    return _LetterNgrams(
        lengths, features, script_ids[code_points], is_letter[code_points]
    )


def fit_language_profiles(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit profiles from letter n-gram and script counts over the full ``text`` of every row that has a ``lang``.

    Rows are not deduplicated. Feature hashing gives half a megabyte per language, which is broadcast.
    ``max_languages`` bounds the broadcast size; exceeding it raises an error rather than dropping languages.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    language_counts = sorted(
        collect_at_most(labelled.groupBy("lang").count(), max_languages, "languages")
    )
    languages = tuple(language for language, _ in language_counts)

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_FEATURES + _SCRIPTS))
        for batch in split_batches(batches, COUNTING_BATCH_BYTES):
            for language in batch["lang"].unique().to_pylist():
                words = split_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams = _extract_letter_ngrams(words.distinct)
                word_counts = np.bincount(words.codes, minlength=len(words.distinct))
                weights = np.repeat(word_counts.astype(float), ngrams.lengths)
                for features in ngrams.features:
                    counts[language][:_FEATURES] += np.bincount(
                        features, weights, _FEATURES
                    )
                counts[language][_FEATURES:] += np.bincount(
                    ngrams.scripts, weights * ngrams.is_letter, _SCRIPTS
                )
        for language, feature_counts in counts.items():
            nonzero = np.flatnonzero(feature_counts)
            yield pa.record_batch(
                {
                    "place": nonzero * len(languages) + languages.index(language),
                    "n": feature_counts[nonzero],
                }
            )

    totals = (
        labelled.mapInArrow(count_features, "place long, n double")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    count_matrix = np.zeros((_FEATURES + _SCRIPTS, len(languages)))
    count_matrix.reshape(-1)[totals["place"].to_numpy()] = totals["n"].to_numpy()
    ngram_freqs, script_freqs = (
        block / np.maximum(block.sum(axis=0), 1)
        for block in np.split(count_matrix, [_FEATURES])
    )
    doc_counts = np.array([n for _, n in language_counts], float)
    log_probabilities = np.log(ngram_freqs + SMOOTHING)
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageProfiles(
        languages,
        log_probabilities.astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
        log_priors.astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 8.0
) -> DataFrame:
    """Predict languages over each full text, returning one row per input row regardless of ``doc_id``.

    ``spans`` cover the text, each with ``start`` and ``end`` code point offsets and a ``lang``. ``lang_pred`` is
    the language with the most letters (ties go to the first by name), and ``score`` is its mean probability over
    the text's letters. A text that is null or has no letters is labelled ``und``, with score 0 and no spans, as is
    every text if ``profiles`` is empty. A word in a script that no language uses inherits its neighbours' language.
    """
    broadcast_profiles = PortableBroadcast(docs.sparkSession, profiles)
    batch_bytes = LOT_BYTES_TIMES_LANGUAGES // max(len(profiles.languages), 4)

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_profiles = broadcast_profiles.open()
        for batch in split_batches(batches, batch_bytes):
            rows = [
                {"doc_id": doc_id, "lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
                for doc_id in batch["doc_id"].to_pylist()
            ]
            for row_index, fields in (
                _detect_batch_languages(batch["text"], local_profiles, switch_penalty)
                if local_profiles.languages
                else ()
            ):
                rows[row_index].update(fields)
            yield pa.RecordBatch.from_pylist(rows, _RESULT)

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        predict_partition, from_arrow_schema(_RESULT)
    )


def _score_words(
    words: pa.Array, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return language-by-word log-likelihoods, relative to each word's best language, and per-word letter counts."""
    ngrams = _extract_letter_ngrams(words)
    starts = lengths_to_offsets(ngrams.lengths)[:-1]
    position_scores = sum(
        profiles.log_probabilities.take(features, axis=0)
        for features in ngrams.features
    )
    scores = (
        np.ascontiguousarray(np.add.reduceat(position_scores, starts).T) / NGRAM_ORDERS
    )
    is_candidate = profiles.uses_script.T[:, ngrams.scripts[starts]]
    best_scores = np.where(is_candidate, scores, -np.inf).max(axis=0)
    scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE), RULED_OUT
    )
    letter_counts = np.add.reduceat(ngrams.is_letter, starts, dtype=np.int64)
    return np.where(is_candidate.any(axis=0), scores, 0), letter_counts


def viterbi(
    scores: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
    priors: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Decode the most likely state path for each sequence, vectorized across sequences.

    The emission score at position ``i`` is ``scores[state, codes[i]]``, sequence ``k`` spans ``bounds[k]`` to
    ``bounds[k + 1]``, and each state change costs ``penalty``.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = bounds[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()
    # Path scores are relative to the best path and clipped at -penalty, below which switching from it is cheaper.
    path_scores = np.repeat(priors[:, None] - priors.max(), len(starts), axis=1)
    trellis = []
    for step, n in enumerate(active_counts):
        step_scores = path_scores[:, :n] + scores.take(codes[starts[:n] + step], axis=1)
        trellis.append(step_scores - step_scores.max(axis=0))
        path_scores = np.maximum(trellis[-1], -penalty)
    states = np.empty(len(codes), np.int64)
    current_states = np.zeros(len(starts), np.int64)
    sequence_indices = np.arange(len(starts))
    n_continuing = 0
    for step, n in reversed(list(enumerate(active_counts))):
        path_scores = trellis.pop()
        path_scores[
            current_states[:n_continuing], sequence_indices[:n_continuing]
        ] += penalty
        states[starts[:n] + step] = current_states[:n] = path_scores.argmax(axis=0)
        n_continuing = n
    return states


def _detect_batch_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> Iterator[tuple[int, dict]]:
    """Yield the row index and result fields for each text that contains at least one letter."""
    words = split_words(texts)
    languages = profiles.languages
    scores, letter_counts = _score_words(words.distinct, profiles)
    alpha_word_indices = np.flatnonzero((letter_counts > 0)[words.codes])
    codes = words.codes[alpha_word_indices]
    bounds = np.searchsorted(alpha_word_indices, words.bounds)
    states = viterbi(scores, codes, bounds, profiles.log_priors, penalty)
    probabilities = np.exp(scores) / np.exp(scores).sum(axis=0)
    for row_index in np.flatnonzero(np.diff(bounds)).tolist():
        doc_slice, text = (
            slice(bounds[row_index], bounds[row_index + 1]),
            texts[row_index].as_py(),
        )
        weights, span_starts = letter_counts[codes[doc_slice]], run_starts(
            states[doc_slice]
        )
        dominant_state = np.bincount(states[doc_slice], weights).argmax()
        span_offsets = [
            0,
            *_get_word_offsets(
                text,
                alpha_word_indices[doc_slice][span_starts[1:]]
                - words.bounds[row_index],
            ),
            len(text),
        ]
        spans = list(
            zip(
                span_offsets,
                span_offsets[1:],
                [languages[state] for state in states[doc_slice][span_starts]],
                strict=False,
            )
        )
        score = min(
            1.0,
            float(
                probabilities[dominant_state, codes[doc_slice]]
                @ weights
                / weights.sum()
            ),
        )
        yield row_index, {
            "lang_pred": languages[dominant_state],
            "score": score,
            "spans": spans,
        }


def _get_word_offsets(text: str, word_indices: np.ndarray) -> list[int]:
    """Return the starting code point offsets of the words at ``word_indices``, which must be in ascending order."""
    starts, position = [], 0
    for words_to_skip in np.diff(word_indices, prepend=0).tolist():
        position = (
            re.compile(rf"\s*+(?:\S++\s++){{{words_to_skip}}}+", re.ASCII)
            .match(text, position)
            .end()
        )
        starts.append(position)
    return starts


def document_languages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's dominant language and span count, holding out one of five folds from training.

    Every row gets a result, including rows with a duplicate or null id, and empty input gives empty output. Only the
    id, text and language columns are read. If ``out_dir`` is given, the full spans are written there.
    """
    docs = repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    if out_dir:
        predictions.write.parquet(f"{out_dir}/languages.parquet")
        predictions = spark.read.parquet(f"{out_dir}/languages.parquet")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )
