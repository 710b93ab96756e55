"""Cheaply find candidate duplicate word windows using winnowing (Schleimer et al., 2003).

A window's anchor is its minimum-hash n-gram, where n is half the window size. The anchor depends
only on the window's words, so if it is unique in the corpus, the window is unique too. Adjacent
windows usually share an anchor: 20-word windows need about one anchor per six words.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count

from ordertally.llm.batches import (
    deduplicate_batches,
    map_arrays,
    lengths_to_offsets,
    slice_batches,
    segment_indices,
)
from ordertally.llm.documents import DOC_KEY_COLUMNS
from ordertally.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_anchors(
    texts: DataFrame, window: int, num_partitions: int
) -> DataFrame:
    """Find the word positions of each text's anchors that occur more than once in the corpus.

    Return `DOC_KEY_COLUMNS` and ``anchors``. Texts without shared anchors are omitted.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in deduplicate_batches(slice_batches(batches), DOC_KEY_COLUMNS):
            yield build_anchor_rows(batch, window)

    schema_ddl = (
        "is_shared boolean, doc_key long, text_key long, meets_at long, start int"
    )
    return (
        map_arrays(texts, schema_ddl, extract_anchors)
        .repartition(num_partitions, "meets_at")
        .withColumn("occurrences", count("*").over(Window.partitionBy("meets_at")))
        .where(col("is_shared") | (col("occurrences") > 1))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list("start").alias("anchors"))
    )


def build_anchor_rows(batch: pa.RecordBatch, window: int) -> tuple:
    """Return each anchor's in-batch duplicate flag, `DOC_KEY_COLUMNS`, shuffle key and position.

    An anchor duplicated within a batch is already known to be shared. Its first occurrence is
    partitioned by anchor hash, to match occurrences in other batches. The rest are partitioned by
    document, so hot anchors don't cause skew.
    """
    row_indices, starts, hashes = _select_anchors(Words.of(batch["text"]), window)
    doc_keys, text_keys = (
        batch[key].to_numpy()[row_indices] for key in DOC_KEY_COLUMNS
    )
    hash_index = pd.Index(hashes)
    shuffle_keys = np.where(hash_index.duplicated(), doc_keys + text_keys, hashes)
    return hash_index.duplicated(keep=False), doc_keys, text_keys, shuffle_keys, starts


def contains_anchor(
    words: Words, anchors: pa.Array, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Check whether the window at each of ``window_starts`` contains any of its text's anchors."""
    row_indices, _ = segment_indices(pc.list_value_length(anchors).to_numpy())
    anchor_starts = words.bounds[row_indices] + anchors.flatten().to_numpy()
    prefix_counts = lengths_to_offsets(
        np.bincount(anchor_starts, minlength=len(words.starts))
    )
    return (
        prefix_counts[window_starts + _ngrams_per_window(window)]
        > prefix_counts[window_starts]
    )


def _select_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's row index, word position and hash. Tied n-grams are all selected."""
    n_words = len(words.starts)
    n_ngrams = _ngrams_per_window(window)
    word_hashes = np.pad(words.hashes(), (0, window))
    hashes = np.zeros(n_words + n_ngrams, np.uint64)
    for offset in range(window - n_ngrams + 1):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]

    row_indices, starts = segment_indices(words.counts)
    is_window_start = starts + window <= words.counts[row_indices]
    min_hashes = reduce(np.minimum, (hashes[i : i + n_words] for i in range(n_ngrams)))
    is_anchor = np.zeros(len(hashes), bool)
    for i in range(n_ngrams):
        is_anchor[i : i + n_words] |= is_window_start & (
            hashes[i : i + n_words] == min_hashes
        )
    selected = np.flatnonzero(is_anchor)
    return row_indices[selected], starts[selected], hashes[selected].view(np.int64)


def _ngrams_per_window(window: int) -> int:
    """Return the number of n-grams in a window, where n is half the window size, rounded up."""
    return window // 2 + 1
