"""Deduplicate substrings across a corpus using a partitioned suffix tree.

The tree covers every suffix of every document, truncated to ``window`` words: all suffixes under an
internal node at that depth share at least one full window. Each symbol is a 64-bit hash of a few
words, so a suffix is encoded as `TREE_DEPTH` symbols and shuffled without its text.

As in ERA (Mansour et al., 2011), the tree is partitioned by variable-length prefixes. A hot prefix
(one shared by too many suffixes) is extended one symbol at a time until its subtree fits in memory.
Subtrees are assigned to groups, and a single task builds each group's subtrees top-down. The
duplicate windows they report are merged into maximal spans per document.

Most suffixes would end as leaves, which yield no duplicates. Those that `ordertally.llm.anchors`
proves to be leaves are filtered out before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from ordertally.llm.anchors import contains_anchor, find_shared_anchors
from ordertally.llm.batches import (
    deduplicate_batches,
    map_arrays,
    run_bounds,
    slice_batches,
    segment_indices,
    with_arrow_columns,
)
from ordertally.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    text_or_empty,
    left_join_by_key,
)
from ordertally.llm.staging import keep, materialize_bucketed, steps
from ordertally.llm.words import Words, to_binary_array, splitmix64_finalize
from ordertally.workspace import Scratch, unique_name

WINDOW = 20

# Number of symbols that encode one window.
TREE_DEPTH = 4

# Target number of suffixes per group. A task needs about 150 bytes per suffix.
GROUP_SIZE = 1 << 19

# Size of a document bucket, in groups' worth of words (about 7 MB of text).
GROUPS_PER_BUCKET = 2

# Maximum tasks per wave, unless spark.sql.shuffle.partitions is higher. Beyond this, a task builds
# several groups sequentially, since Spark tracks a shuffle block for every map/reduce task pair.
MAX_TASKS = 1 << 14

# Maximum number of hot prefixes to broadcast, at 24 bytes each.
MAX_HOT_PREFIXES = 1 << 22

# Start location of a suffix. Field order is the sort order used to pick the first occurrence.
_LOCATION_DTYPE = np.dtype([("doc_key", "<i8"), ("text_key", "<i8"), ("start", "<i4")])

# Tree path of a suffix: its truncated prefix hash at each depth. Collisions between the short
# labels are resolved by the last one, which is the full hash of the entire window.
_PATH_DTYPE = np.dtype("<u4, <u2, <u2, <u8")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, group_size: int = GROUP_SIZE, waves: int = 3
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace
    and compared without normalisation. Adds the columns ``n_words``, ``n_removed``, ``kept_text``
    (the remaining words, joined by spaces) and ``repeats`` (the maximal removed spans, as
    zero-based, end-exclusive word offsets).

    A null text has no words, and nothing is removed from a text shorter than a window. Null ids
    sort last. Different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document, so they are not deduplicated against each other.

    The documents are shuffled once, into a materialized copy that backs the result, so pass only
    the columns you need. Each word adds about 4 bytes of shuffle, plus 30 if it may start a
    duplicate. Groups are built in ``waves`` passes, each of which rescans the candidate texts but
    holds only its share of those 30 bytes on disk.
    """
    if min(window, group_size, waves) < 1:
        raise ValueError("window, group_size and waves must be positive")
    texts = docs.select(text_or_empty(), *key_columns())
    with steps(docs.sparkSession, "suffix_tree") as scratch:
        partitioner = partition_tree(texts, window, group_size, waves, scratch)
        num_buckets = _clamp_partition_count(
            texts, partitioner.groups // GROUPS_PER_BUCKET
        )
        key_names = [unique_name(column) for column in DOC_KEY_COLUMNS]
        keyed_docs = docs.withColumns(dict(zip(key_names, key_columns(), strict=True)))
        bucketed_docs = materialize_bucketed(
            keyed_docs, "documents", num_buckets, key_names
        )

        texts = bucketed_docs.select(text_or_empty(), *key_names).toDF(
            "text", *DOC_KEY_COLUMNS
        )
        anchors = scratch.store(find_shared_anchors(texts, window, num_buckets))
        candidates = scratch.store(
            texts.join(anchors, DOC_KEY_COLUMNS).select(
                "text", *DOC_KEY_COLUMNS, "anchors"
            )
        )
        wave_results = [
            scratch.store(
                _later_occurrences(candidates, window, partitioner, wave, waves)
            )
            for wave in range(waves)
        ]
        starts_col = unique_name("starts")
        per_document = reduce(DataFrame.union, wave_results).groupBy(*DOC_KEY_COLUMNS)
        duplicates = keep(
            per_document.agg(collect_list("start").alias(starts_col)), "repeats"
        )

    output_schema = (
        "n_words long, n_removed long, kept_text string, "
        "repeats array<struct<start: long, end: long>>"
    )
    input_cols = [text_or_empty(), starts_col]
    joined = left_join_by_key(bucketed_docs, duplicates, key_names).drop(*key_names)
    return with_arrow_columns(
        joined, input_cols, output_schema, partial(_remove_passages, window=window)
    ).drop(starts_col)


class Suffixes:
    """The suffixes in a document batch that are at least one window long.

    If the batch has an ``anchors`` column, only suffixes whose window contains an anchor are kept.
    """

    def __init__(self, batch: pa.RecordBatch, window: int):
        words = Words.of(batch["text"])
        self._batch = batch
        row_idx, start = segment_indices(np.maximum(words.counts - window + 1, 0))
        if "anchors" in batch.schema.names:
            has_anchor = contains_anchor(
                words, batch["anchors"], words.bounds[row_idx] + start, window
            )
            row_idx = row_idx[has_anchor]
            start = start[has_anchor]
        self._row, self._start = row_idx, start
        self._first_word = words.bounds[row_idx] + start

        symbol_width = -(-window // TREE_DEPTH)
        self._offsets = np.minimum(
            np.arange(TREE_DEPTH) * symbol_width, window - symbol_width
        )
        hashes = np.pad(words.hashes(), (0, symbol_width))
        self._symbols = hashes[:-symbol_width]
        for i in range(1, symbol_width):
            self._symbols = (
                self._symbols * _HASH_MULTIPLIER + hashes[i : i - symbol_width]
            )

    def __len__(self) -> int:
        return len(self._start)

    def extend(
        self, prefixes: np.ndarray, indices: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the selected suffixes' prefix hashes, extended by the symbol at ``depth``."""
        return splitmix64_finalize(
            prefixes + self._symbols[self._first_word[indices] + self._offsets[depth]]
        )

    def paths(self, indices: np.ndarray) -> np.ndarray:
        paths = np.empty(len(indices), _PATH_DTYPE)
        prefixes = np.zeros(len(indices), np.uint64)
        for depth, field in enumerate(_PATH_DTYPE.names):
            prefixes = self.extend(prefixes, indices, depth)
            paths[field] = prefixes >> (64 - 8 * _PATH_DTYPE[field].itemsize)
        return paths

    def places(self, indices: np.ndarray) -> np.ndarray:
        locations = np.empty(len(indices), _LOCATION_DTYPE)
        for key in DOC_KEY_COLUMNS:
            locations[key] = self._batch[key].to_numpy()[self._row[indices]]
        locations["start"] = self._start[indices]
        return locations


@dataclass(frozen=True)
class SuffixPartitioner:
    """Partitions suffixes into ``groups`` groups by prefix hash.

    ``crowded`` holds the hashes of the hot prefixes, which must be extended. ``doc_keys`` and
    ``text_keys`` identify a document in which each hot prefix was sampled.
    """

    groups: int
    crowded: np.ndarray
    doc_keys: np.ndarray
    text_keys: np.ndarray

    def deal(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group id and whether it is a known duplicate.

        A suffix is assigned by its shortest prefix that is not hot. A hot full window cannot be
        split further, but its occurrences after the sampled document are known duplicates, so they
        can go to any group.
        """
        prefixes = np.zeros(len(suffixes), np.uint64)
        active = np.arange(len(suffixes))
        for depth in range(TREE_DEPTH):
            prefixes[active] = suffixes.extend(prefixes[active], active, depth)
            hot_idx = self._index.get_indexer(prefixes[active])
            active = active[hot_idx >= 0]
            hot_idx = hot_idx[hot_idx >= 0]

        locations = suffixes.places(active)
        is_after_sample = np.where(
            locations["doc_key"] == self.doc_keys[hot_idx],
            locations["text_key"] > self.text_keys[hot_idx],
            locations["doc_key"] > self.doc_keys[hot_idx],
        )
        is_known_duplicate = np.zeros(len(suffixes), bool)
        is_known_duplicate[active[is_after_sample]] = True
        combined_keys = (locations["doc_key"] + locations["text_key"])[is_after_sample]
        prefixes[is_known_duplicate] = splitmix64_finalize(
            combined_keys.view(np.uint64)
        )
        return (prefixes % self.groups).view(np.int64), is_known_duplicate

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.crowded.view(np.uint64))


def find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of ``paths`` level by level, pruning single-suffix branches as leaves.

    Returns the indices of the suffixes that reach a full-depth internal node, and their node ids.
    """
    active = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.int64)
    for field in _PATH_DTYPE.names:
        labels = paths[field][active]
        order = np.argsort(labels)
        order = order[np.argsort(node_ids[order], kind="stable")]
        active = active[order]
        branch_sizes = np.diff(run_bounds(node_ids[order], labels[order]))
        branch_ids = np.repeat(np.arange(len(branch_sizes)), branch_sizes)
        is_internal = branch_sizes[branch_ids] > 1
        active = active[is_internal]
        node_ids = branch_ids[is_internal]
    return active, node_ids


def partition_tree(
    texts: DataFrame, window: int, group_size: int, waves: int, scratch: Scratch
) -> SuffixPartitioner:
    """Build a partitioner by sampling one in ``stride`` suffixes to find hot prefixes.

    A prefix is hot if it would fill at least a quarter of a group. As in range partitioning, the
    sample affects only how suffixes are distributed, never the result.
    """
    stride = max(1, group_size // 64)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for suffixes in _iter_suffixes(batches, window):
            indices = np.flatnonzero(rng.random(len(suffixes)) * stride < 1)
            locations = suffixes.places(indices)
            prefixes = np.zeros(len(indices), np.uint64)
            for depth in range(TREE_DEPTH):
                prefixes = suffixes.extend(prefixes, indices, depth)
                yield prefixes.view(np.int64), locations["doc_key"], locations[
                    "text_key"
                ]

    samples = scratch.store(
        map_arrays(texts, "prefix long, doc_key long, text_key long", sample_prefixes)
    )
    hot_prefixes = (
        samples.groupBy("prefix")
        .agg(
            count("*").alias("draws"), F.min(struct(*DOC_KEY_COLUMNS)).alias("seen_in")
        )
        .where(col("draws") * stride * 4 >= group_size)
        .select("prefix", "seen_in.*")
        .limit(MAX_HOT_PREFIXES + 1)
        .toArrow()
    )
    if len(hot_prefixes) > MAX_HOT_PREFIXES:
        raise ValueError("too many prefixes overflow a group; raise group_size")
    num_groups = max(
        samples.count() // TREE_DEPTH * stride // group_size + 1,
        waves * _get_shuffle_partitions(texts),
    )
    return SuffixPartitioner(
        num_groups, *(column.to_numpy() for column in hot_prefixes.columns)
    )


def _later_occurrences(
    texts: DataFrame, window: int, partition: SuffixPartitioner, wave: int, waves: int
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and ``start`` for each duplicate window in this wave's groups."""

    def serialize_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for suffixes in _iter_suffixes(batches, window):
            group_ids, is_known_duplicate = partition.deal(suffixes)
            in_wave = group_ids % waves == wave
            for emit_known in (False, True):
                indices = np.flatnonzero(in_wave & (is_known_duplicate == emit_known))
                indices = indices[np.argsort(group_ids[indices], kind="stable")]
                bounds = run_bounds(group_ids[indices])
                locations = to_binary_array(suffixes.places(indices), bounds)
                if emit_known:
                    paths = pa.nulls(len(locations))
                else:
                    paths = to_binary_array(suffixes.paths(indices), bounds)
                yield group_ids[indices[bounds[:-1]]] // waves, locations, paths

    serialized = map_arrays(
        texts, "group int, places binary, paths binary", serialize_suffixes
    )
    num_partitions = _clamp_partition_count(texts, -(-partition.groups // waves))
    grouped = serialized.repartitionById(num_partitions, "group").groupBy("group")
    return grouped.applyInArrow(
        _find_group_duplicates, "doc_key long, text_key long, start int"
    )


def _clamp_partition_count(rows: DataFrame, requested: int) -> int:
    return max(min(requested, MAX_TASKS), _get_shuffle_partitions(rows))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_group_duplicates(parcels: pa.Table) -> pa.Table:
    """Return a group's known duplicates and all but the earliest suffix per full-depth node."""

    def deserialize(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype)

    is_known_duplicate = parcels["paths"].is_null()
    known_duplicates = deserialize(
        parcels["places"].filter(is_known_duplicate), _LOCATION_DTYPE
    )
    locations = deserialize(
        parcels["places"].filter(pc.invert(is_known_duplicate)), _LOCATION_DTYPE
    )
    indices, node_ids = find_full_depth_nodes(
        deserialize(parcels["paths"].drop_null(), _PATH_DTYPE)
    )

    locations = locations[indices]
    locations = locations[
        np.lexsort(
            (locations["start"], locations["text_key"], locations["doc_key"], node_ids)
        )
    ]
    bounds = run_bounds(node_ids)
    earliest = np.repeat(locations[bounds[:-1]], np.diff(bounds))
    duplicates = np.concatenate([locations[locations != earliest], known_duplicates])

    duplicates = duplicates[
        np.lexsort((duplicates["start"], duplicates["text_key"], duplicates["doc_key"]))
    ]
    duplicates = duplicates[run_bounds(duplicates)[:-1]]
    return pa.table({name: duplicates[name] for name in _LOCATION_DTYPE.names})


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    """Yield the suffixes of a partition, skipping duplicate rows."""
    for batch in deduplicate_batches(slice_batches(batches), DOC_KEY_COLUMNS):
        yield Suffixes(batch, window)


def _remove_passages(texts: pa.Array, starts: pa.Array, window: int) -> tuple:
    """Merge overlapping or adjacent windows into spans and remove them from the texts."""
    words = Words.of(texts)
    row_idx, _ = segment_indices(pc.list_value_length(starts).fill_null(0).to_numpy())
    window_starts = np.sort(words.bounds[row_idx] + starts.flatten().to_numpy())
    run_ids = np.cumsum(np.diff(window_starts, prepend=0) > window)
    bounds = run_bounds(row_idx, run_ids)
    row_idx = row_idx[bounds[:-1]]
    span_starts = window_starts[bounds[:-1]]
    span_ends = window_starts[bounds[1:] - 1] + window

    keep_mask = np.ones(len(words.starts), bool)
    span_idx, word_offsets = segment_indices(span_ends - span_starts)
    keep_mask[span_starts[span_idx] + word_offsets] = False
    n_removed = np.bincount(row_idx[span_idx], minlength=len(texts))
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[row_idx], span_ends - words.bounds[row_idx]],
        ["start", "end"],
    )
    repeats = pa.ListArray.from_arrays(
        row_idx.searchsorted(np.arange(len(texts) + 1)), spans
    )
    return words.counts, n_removed, words.joined(np.flatnonzero(keep_mask)), repeats
