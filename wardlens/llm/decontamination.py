"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Each text has two kinds of view: its literal words, and a *template* that replaces each run of numbers, names or units
with one typed placeholder, a *slot*. Sliding windows over both views are hash-joined. A match counts only if its slots
are consistent: where the item repeats a value, the document must repeat one too. Windows shared by many items, such as
boilerplate instructions, do not identify an item and are excluded from the join. The implementation uses only
DataFrame functions and scans the documents once.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.corpus import get_document_texts
from wardlens.sources.scratch import drop_materialized, materialize

log = logging.getLogger(__name__)

# Broadcast benchmark windows up to this many bytes; larger benchmarks use a sort-merge join.
BROADCAST_BYTES = 64 << 20
# Items with fewer tokens than this would match by chance throughout a corpus.
MIN_ITEM_TOKENS = 3
# A modified copy must retain this many distinct words of the item, or any table of numbers would match it.
MIN_KEPT_WORDS = 3

# English numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent
""".split()

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"
_TOKEN = (
    r"[a-z[\p{L}\p{M}&&[^"
    + _UNSPACED
    + r"]]]+|\p{L}\p{M}*|\p{Nd}+(?:[.,]\p{Nd}+)*+|[$€£¥%]"
)


def tokenize(text: Column) -> Column:
    """Extract words, numbers, and currency and percent signs verbatim. Unspaced scripts yield one token per letter."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def build_template(tokens: Column, values: Column, with_names: bool = True) -> Column:
    """Return the lowercased token ``values`` with slots replaced by typed placeholders.

    Every capitalized word counts as a name, so a token's type does not depend on its position.
    """

    def normalize_token(token: Column, value: Column) -> Column:
        # No digit sorts between "a" and the Arabic-Indic zero, so most words can skip the regex.
        is_non_digit = (value >= "a") & (value < "\u0660")
        placeholder = when(
            value.isin(NUMBER_WORDS) | (~is_non_digit & value.rlike(r"^\p{Nd}")),
            "<number>",
        )
        placeholder = placeholder.when(value.isin(UNIT_WORDS), "<unit>")
        if with_names:
            placeholder = placeholder.when(
                (token != value) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), "<name>"
            )
        return placeholder.otherwise(value)

    return zip_with(tokens, values, normalize_token)


def _literal_view(length: Column) -> Column:
    """Build a view with one cell per token and windows of ``length`` cells."""
    return _build_token_view("values", sequence(lit(0), size("values")), length)


def _template_view(col_name: str, window_size: int) -> Column:
    """Build a view of a template column that collapses each run of same-type slots into one cell."""

    def is_cell_start(position: Column) -> Column:
        symbol = get(col_name, position)
        return coalesce(
            (symbol != get(col_name, position - 1)) | ~symbol.startswith("<"), lit(True)
        )

    return _build_token_view(
        col_name,
        F.filter(sequence(lit(0), size(col_name)), is_cell_start),
        lit(window_size),
    )


def _build_token_view(symbols: str, starts: Column, length: Column) -> Column:
    """Build a view of the ``symbols`` column. ``starts`` holds each cell's token offset, then the final end offset."""
    fields = {
        "reading": lit(symbols),
        "symbols": col(symbols),
        "starts": starts,
        "length": length,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _build_windows(
    texts: DataFrame, views: Sequence[Column], window_size: int
) -> DataFrame:
    """Explode each view into windows with a position (``place``), join ``key``, cell ``bounds`` and ``words``."""
    tokenized = texts.withColumn("tokens", tokenize(col("text"))).drop("text")
    lowercased = tokenized.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    templates = {
        "template": build_template(col("tokens"), col("values")),
        "nameless": build_template(col("tokens"), col("values"), with_names=False),
    }
    with_views = lowercased.withColumns(templates).withColumn("readings", array(*views))
    position = col("place")
    starts = col("starts")
    length = col("length")
    positions = when(size(starts) > length, sequence(lit(0), size(starts) - length - 1))
    cells = [
        when(length > offset, get("symbols", get(starts, position + offset)))
        for offset in range(window_size)
    ]
    span = starts[position] + 1, starts[position + length] - starts[position]
    window_cols = {
        "key": xxhash64(col("reading") == "values", *cells),
        "bounds": F.slice(starts, position + 1, length + 1),
        "words": F.slice("values", *span),
        "pattern": F.slice("symbols", *span),
    }
    return (
        with_views.select("*", inline_outer("readings"))
        .withColumn("place", explode(positions))
        .withColumns(window_cols)
    )


def get_too_short_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` and ``text`` of items with too few tokens to search for."""
    return benchmark.select("item_id", "text").filter(_token_count() < MIN_ITEM_TOKENS)


def _token_count() -> Column:
    return size(tokenize(coalesce("text", lit(""))))


def _build_benchmark_index(
    benchmark: DataFrame, window_size: int, max_item_frequency: int
) -> tuple[DataFrame, DataFrame]:
    """Return items with their distinctive token positions (``own``), and the windows covering any (all if none)."""
    texts = benchmark.select(
        col("item_id").cast("long"), "text", _token_count().alias("size")
    ).distinct()
    # Hash the text too, so different items that share an id stay separate.
    texts = texts.filter(col("size") >= MIN_ITEM_TOKENS).withColumn(
        "item", xxhash64("item_id", "text")
    )
    # The template without name slots detects changed numbers in all-uppercase or all-lowercase copies.
    templates = [_template_view(name, window_size) for name in ("template", "nameless")]
    windows = _build_windows(
        texts, [_literal_view(least("size", lit(window_size))), *templates], window_size
    )
    covered = sequence(array_min("bounds"), array_max("bounds") - 1).alias("covered")
    index_cols = ["item", "reading", "key", "place", "bounds", "words", "pattern"]
    windows = materialize(windows.select(*index_cols, "item_id", "size", covered))

    # Items that differ only in slot values share a template, which is counted once.
    view_hashes = windows.groupBy("item", "reading").agg(
        bit_xor(xxhash64("place", "key")).alias("form")
    )
    by_key = windows.join(view_hashes, ["item", "reading"]).groupBy("reading", "key")
    frequencies = by_key.agg(count_distinct("form").alias("n"))
    shared_positions = flatten(
        collect_list(when(col("n") > max_item_frequency, col("covered")))
    )
    distinctive_positions = array_except(
        sequence(lit(0), col("size") - 1), shared_positions
    ).alias("own")
    items = materialize(
        windows.join(frequencies, ["reading", "key"])
        .groupBy("item", "item_id", "size")
        .agg(distinctive_positions)
    )
    should_index = (size("own") == 0) | arrays_overlap("own", "covered")
    item_windows = materialize(
        windows.join(items, "item").filter(should_index).select(index_cols)
    )
    drop_materialized(windows)
    return items, item_windows


def _alignments(matches: DataFrame) -> DataFrame:
    """Group matched ``cells`` by document, item, view and relative offset, keeping the words from both sides."""

    def get_cell_words(prefix: str) -> Column:
        bounds = col(f"{prefix}bounds")
        cell = col("cell")
        words = F.slice(
            f"{prefix}words",
            bounds[cell] - bounds[0] + 1,
            bounds[cell + 1] - bounds[cell],
        )
        return array_join(words, " ").alias(f"{prefix}words")

    start, end = (col("item_bounds")[col("cell") + i] for i in range(2))
    is_slot = (
        col("pattern")[start - col("item_bounds")[0]].startswith("<").alias("is_slot")
    )
    cell = struct(
        sequence(start, end - 1).alias("places"),
        is_slot,
        get_cell_words("item_"),
        get_cell_words(""),
    )
    cells = matches.withColumn("cell", explode(sequence(lit(0), size("bounds") - 2)))
    offset = col("place") - col("item_place")
    return cells.groupBy("doc_id", "item", "reading", offset).agg(
        collect_set(cell).alias("cells")
    )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    max_item_frequency: int = 3,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs in which the document leaks the benchmark item.

    Windows that match at the same relative offset form an *alignment*. Its consistency is the number of distinct values
    in the item's slots divided by the number of distinct (item value, document value) pairs. Alignments below
    ``min_consistency`` are dropped, as are modified ones that retain fewer than ``MIN_KEPT_WORDS`` distinct words.

    A token is *distinctive* if no window containing it occurs in more than ``max_item_frequency`` items. A pair is a
    leak if its alignments cover ``min_tokens`` distinctive tokens (all if there are fewer, or the whole item if there
    are none). Each pair has ``matched_tokens``, ``item_tokens`` and ``changed_slots`` (matched tokens that differ).

    Punctuation is ignored, and upper, lower and title case copies are detected. Items shorter than a window must match
    in full, word for word. Items from :func:`get_too_short_items`, including null ones, are skipped and counted in a
    warning. Null and empty texts match nothing, texts are never truncated, and the result is empty if either input is.
    Duplicate items count once, a null ``item_id`` is preserved, and other columns are ignored. Documents are
    deduplicated by :func:`~wardlens.llm.corpus.get_document_texts`.
    """
    if skipped_count := get_too_short_items(benchmark).count():
        log.warning(
            "%d benchmark items have under %d tokens and are not searched for",
            skipped_count,
            MIN_ITEM_TOKENS,
        )
    items, item_windows = _build_benchmark_index(
        benchmark, window_size, max_item_frequency
    )
    row_bytes = 2 * octet_length(array_join("words", "")) + 36 * size("words") + 128
    index_bytes, window_lengths = item_windows.agg(
        F.sum(row_bytes), collect_set(size("bounds") - 1)
    ).first()
    item_windows = item_windows.withColumnsRenamed(
        {name: f"item_{name}" for name in ("place", "bounds", "words")}
    )
    item_windows = (
        broadcast(item_windows)
        if (index_bytes or 0) <= BROADCAST_BYTES
        else item_windows.hint("merge")
    )

    views = [
        _template_view("template", window_size),
        *[_literal_view(lit(length)) for length in sorted(window_lengths)],
    ]
    doc_windows = _build_windows(get_document_texts(docs), views, window_size).select(
        "doc_id", "key", "place", "bounds", "words"
    )
    slots = F.filter("cells", lambda cell: cell["is_slot"])
    slot_mappings = array_distinct(arrays_zip(slots["item_words"], slots["words"]))
    unchanged = F.filter("cells", lambda cell: cell["item_words"] == cell["words"])
    alignments = _alignments(doc_windows.join(item_windows, "key")).filter(
        (
            size(array_distinct(slots["item_words"]))
            >= min_consistency * size(slot_mappings)
        )
        & (
            (size(unchanged) == size("cells"))
            | (size(array_distinct(unchanged["words"])) >= MIN_KEPT_WORDS)
        )
    )

    tokens = alignments.select("doc_id", "item", inline("cells")).withColumn(
        "place", explode("places")
    )
    pairs = tokens.groupBy("doc_id", "item").agg(
        collect_set("place").alias("matched"),
        collect_set(when(col("item_words") == col("words"), col("place"))).alias(
            "equal"
        ),
    )
    has_min_coverage = size(array_intersect("matched", "own")) >= least(
        lit(min_tokens), size("own")
    )
    is_leak = when(size("own") > 0, has_min_coverage).otherwise(
        size("matched") == col("size")
    )
    counts = {
        "matched_tokens": size("matched"),
        "item_tokens": col("size"),
        "changed_slots": size("matched") - size("equal"),
    }
    leaks = pairs.join(items, "item").filter(is_leak)
    return leaks.select(
        "doc_id",
        "item_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each document is contaminated, with counts of leaked items, matched tokens and changed slots.

    Returns one row per ``doc_id``, handling edge cases as in :func:`benchmark_leaks`. If ``out_dir`` is given, also
    writes the leaked document-item pairs and the items that are too short to search for.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = benchmark_leaks(docs, benchmark)
    if out_dir:
        get_too_short_items(benchmark).write.parquet(f"{out_dir}/skipped_items.parquet")
        leaks.write.parquet(f"{out_dir}/leaks.parquet")
        leaks = spark.read.parquet(f"{out_dir}/leaks.parquet")
    sums = [F.sum(name).alias(name) for name in ("matched_tokens", "changed_slots")]
    leak_counts = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), *sums)
    report = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_counts, "doc_id", "left")
        .fillna(0)
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return report.select(
        "doc_id", contaminated, "n_items", "matched_tokens", "changed_slots"
    )
