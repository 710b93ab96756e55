"""Detect and remove benchmark contamination in training text, using only built-in functions.

Words are runs of letters, digits and non-ASCII characters, compared after lowercasing A to Z. A
window is ``window`` consecutive words of a benchmark item, or all words of a shorter item.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ordertally.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    text_or_empty,
    left_join_by_key,
    anti_join_by_key,
)
from ordertally.llm.staging import keep, steps
from ordertally.workspace import unique_name

WINDOW = 13

# A document is contaminated if benchmark matches cover at least this percentage of its words.
MIN_PERCENT = 5

# Number of window hashes to broadcast per pass over the corpus. More windows require more passes.
MAX_BROADCAST_WINDOWS = 8_000_000

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add columns for each full text's overlap with ``benchmark`` (``item_id`` and ``text``).

    The columns are ``n_words``; ``hit_words``, the sorted zero-based positions of the words in any
    matched window; ``item_ids``, the matched items' ids as sorted strings; and ``contaminated``.
    Null and empty texts have no words: such documents are not contaminated, and such items produce
    no windows. Duplicate item ids are listed once. Items with a null id match but are not listed.
    """
    joined = left_join_by_key(
        docs, _find_benchmark_hits(docs, benchmark, window, broadcast_windows)
    )
    filled = joined.withColumns(
        {
            "n_words": zeroifnull("n_words").cast("long"),
            "hit_words": coalesce("hit_words", array()),
            "item_ids": coalesce("item_ids", array()),
        }
    )
    return filled.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    hits = _find_benchmark_hits(docs, benchmark, window, MAX_BROADCAST_WINDOWS)
    return anti_join_by_key(docs, hits.filter(_is_contaminated(min_percent)))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. Null texts stay null."""
    hits_col = unique_name("hit_words")
    hits = _find_benchmark_hits(docs, benchmark, window, MAX_BROADCAST_WINDOWS)
    joined = left_join_by_key(
        docs, hits.select(*DOC_KEY_COLUMNS, col("hit_words").alias(hits_col))
    )

    def concat_unmatched(tokens: Column) -> Column:
        unmatched = array_except(sequence(lit(0), size(tokens) - 1), col(hits_col))
        return array_join(transform(unmatched, lambda position: tokens[position]), "")

    prefix = regexp_extract("text", f"^{_GAP}", 0)
    words_with_separators = regexp_extract_all("text", lit(_WORD + _GAP), 0)
    # Wrap the tokens in a single-element array so they are computed once rather than once per word.
    cleaned = concat(
        prefix, transform(array(words_with_separators), concat_unmatched)[0]
    )
    text = when(col(hits_col).isNull(), col("text")).otherwise(cleaned)
    return joined.withColumn("text", text).drop(hits_col)


def _is_contaminated(min_percent: int) -> Column:
    n_hits = size("hit_words").cast("long")
    return (n_hits > 0) & (100 * n_hits >= min_percent * col("n_words").cast("long"))


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_windows: int
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, ``n_words``, ``hit_words`` and ``item_ids`` for docs with words."""
    if window < 1:
        raise ValueError("a window has at least one word")
    with steps(docs.sparkSession, "decontamination") as scratch:
        windows = scratch.store(_build_benchmark_windows(benchmark, window))
        n_shards = windows.count() // broadcast_windows + 1
        shards = (
            windows.filter(pmod("hash", lit(n_shards)) == i) for i in range(n_shards)
        )
        candidates = reduce(
            DataFrame.union, [scratch.store(_scan(docs, shard)) for shard in shards]
        )

        # Join on the words themselves to rule out hash collisions and look up the item ids.
        item_windows = windows.withColumn("reach", size("window") - 1)
        verified = candidates.join(item_windows, ["hash", "window"], "left")
        spans = transform("starts", lambda start: sequence(start, start + col("reach")))
        hits = verified.groupBy(*DOC_KEY_COLUMNS, "n_words").agg(
            flatten(collect_set(flatten(spans))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        sorted_hits = hits.withColumn(
            "hit_words", sort_array(array_distinct("hit_words"))
        )
        return keep(sorted_hits, "contamination")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` per ``item_id``, with its ``hash``."""
    items = benchmark.select(col("item_id").cast("string"), _tokenize().alias("words"))
    last_start = greatest(size("words") - window + 1, lit(1))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window).alias("window"))
        .distinct()
        .withColumn("hash", xxhash64("window"))
    )


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's word sequences that match a window by hash, with their ``starts``.

    Candidate window lengths are looked up by first word; most positions have zero or one. A
    document's first position always emits a row to carry ``n_words``, with a null window if there
    is no match.
    """
    lengths = windows.select(
        xxhash64(col("window")[0]).alias("opening"), size("window").alias("length")
    ).distinct()
    hashes = windows.select("hash").distinct()
    window = F.slice("words", col("start") + 1, "length")
    is_candidate = col("hash").isNotNull()
    return (
        docs.select(*key_columns(), _tokenize().alias("words"))
        # With plain posexplode, the optimizer would tokenize each text twice to filter empty ones.
        .select("*", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(lengths), xxhash64("word") == col("opening"), "left")
        .withColumns({"n_words": size("words"), "window": window})
        .join(broadcast(hashes), xxhash64("window") == col("hash"), "left")
        .filter(is_candidate | (col("start") == 0))
        .groupBy(
            *DOC_KEY_COLUMNS,
            "n_words",
            # Avoid skew: a null hash would send all rows without a window to one partition.
            coalesce("hash", xxhash64(*DOC_KEY_COLUMNS)).alias("hash"),
            when(is_candidate, col("window")).alias("window"),
        )
        .agg(collect_set("start").alias("starts"))
    )


def _tokenize() -> Column:
    text = text_or_empty()
    # For ASCII-only text, lower() is equivalent to translate() and many times faster.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)
