"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.sources.small import create_local_df

type Rows = Sequence[tuple[int | None, str | None]]

LONG_TEXT_WORD_COUNT = 40_000
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "size",
    "score",
    "shard",
    "n_lines",
    "row",
    "doc",
    "lines",
    "place",
    "start",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, n_words: int, alphabet: str = "abdegiklmnorstuv"
) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int) -> Rows:
    """Return null, empty, blank, non-Latin and very long texts, a null ID, a duplicate row and an ID with two texts."""
    unicode_text = "Ünï ÇÖDÉ 字 😀 no\u00a0break\x0bend"
    texts = [
        None,
        "",
        " \t\r\n",
        unicode_text,
        generate_text("long", LONG_TEXT_WORD_COUNT),
        generate_text("twice", 60),
        "a",
        "",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (first_id + 6, "b"),
        (None, generate_text("no id", 60)),
        (-(1 << 62), "far"),
        (1 << 62, "far"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that are null or have conflicting names."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    with_nulls_df = df.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    return with_nulls_df.select(
        "*", *[lit("other").alias(name) for name in CONFLICTING_COLUMNS]
    )


def get_text_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID to its text, resolving duplicate IDs to the text that sorts last."""
    text_by_id = {}
    for doc_id, text in rows:
        if doc_id is not None:
            text_by_id[doc_id] = max(text or "", text_by_id.get(doc_id, ""))
    return text_by_id


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
