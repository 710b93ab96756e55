"""Link 64-bit fingerprints within a small Hamming distance using a hierarchical Gray-code index.

Adjacent fingerprints in Gray order share many bits, even across a prefix boundary. Each index node
covers a contiguous range of that order and stores the bits common to all its members as the masks
``ones`` and ``zeros``. The number of conflicting bits between two nodes is a lower bound on the
distance between their members, and it never decreases at deeper levels. The search therefore
traverses node pairs top-down and prunes those that exceed the limit (based on Tang et al., 2015).

The masks alone prune little near the root of a large index. However, fingerprints within distance
``d`` match on at least one of ``d + 1`` bit blocks. The index is built once per block, with that
block rotated into the leading bits, and any conflict in the leading block also prunes the pair.
No links are missed.

Levels above a page of fingerprints are DataFrames joined by Spark, and levels within a page are
arrays local to a task. A dense cluster of similar fingerprints simply spans more pages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from ordertally.llm.batches import map_arrays, run_bounds
from ordertally.llm.graphs import merge_components
from ordertally.llm.words import to_binary_array
from ordertally.workspace import Scratch, session_settings

PAGE_SIZE = 1 << 16

# Maximum number of children per node above the page level.
FAN_OUT = 32

# Maximum number of node pairs that a task expands at once.
_FRONTIER_SIZE = 1 << 15


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the distinct ``fingerprint``s.

    The edges form the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    with session_settings(
        fingerprints.sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": page_size},
    ):
        stored_pages = scratch.store(
            _build_pages(fingerprints, max_distance, page_size)
        )
    max_partition, max_position = (
        stored_pages.agg(F.max("part"), F.max("place")).fillna(0).first()
    )
    pages = stored_pages.withColumn(
        "node", col("part") * (max_position + 1) + col("place")
    )
    pairs = _find_candidate_page_pairs(
        pages, (max_partition + 1) * (max_position + 1), max_distance
    )
    for side in ("left", "right"):
        members = pages.select(
            col("node").alias(side), col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(members.hint("merge"), side)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for shift, left, right in zip(*batch.columns, strict=True):
                edges = _connect_pages(
                    np.frombuffer(left.as_buffer(), np.uint64),
                    np.frombuffer(right.as_buffer(), np.uint64),
                    max_distance,
                )
                yield (edges >> shift.as_py() | edges << -shift.as_py() % 64).view(
                    np.int64
                )

    page_pairs = pairs.select("shift", "left_members", "right_members")
    return map_arrays(page_pairs, "a long, b long", find_edges)


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Rotate fingerprints left by each ``shift``, sort in Gray order and split into pages.

    Pages are ordered by partition id (``part``) and position within the partition (``place``).
    """
    shifts = [block * _block_bits(max_distance) for block in range(max_distance + 1)]
    ranked = fingerprints.withColumn("shift", explode(lit(shifts))).selectExpr(
        "shift",
        "shiftleft(fingerprint, shift) | shiftrightunsigned(fingerprint, -shift) AS code",
    )
    # A Gray code's rank is the prefix XOR of its bits. Flip the sign bit to sort it as unsigned.
    ranked = ranked.withColumn("rank", col("code"))
    for step in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {step})")
        )
    ranked = ranked.withColumn("rank", col("rank").bitwiseXOR(lit(-(2**63))))
    ordered = ranked.repartitionByRange("shift", "rank").sortWithinPartitions(
        "shift", "rank"
    )

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        n_pages = 0
        for batch in batches:
            partition, shift, code = (column.to_numpy() for column in batch.columns)
            bounds = run_bounds(shift, np.arange(len(code)) // page_size)
            starts = bounds[:-1]
            ones, zeros = np.bitwise_and.reduceat([code, ~code], starts, axis=1)
            positions = n_pages + np.arange(len(starts))
            n_pages += len(starts)
            yield partition[starts], positions, shift[
                starts
            ], ones, zeros, to_binary_array(code, bounds)

    schema = "part long, place long, shift int, ones long, zeros long, members binary"
    return map_arrays(
        ordered.select(spark_partition_id(), "shift", "code"), schema, paginate
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_node_ids: int, max_distance: int
) -> DataFrame:
    """Traverse the index from its roots and return the unpruned page pairs, ``left <= right``."""
    nodes, levels = pages, []
    while n_node_ids > 1:
        nodes = nodes.groupBy("shift", expr(f"node div {FAN_OUT}").alias("node")).agg(
            bit_and("ones").alias("ones"),
            bit_and("zeros").alias("zeros"),
            collect_list(struct("node", "ones", "zeros")).alias("children"),
        )
        levels.append(nodes)
        n_node_ids = -(-n_node_ids // FAN_OUT)

    pairs = nodes.selectExpr("shift", "node AS left", "node AS right")
    for level in reversed(levels):
        for side in ("left", "right"):
            children = level.select("shift", col("node").alias(side), "children")
            pairs = pairs.join(children, ["shift", side]).withColumn(
                side, explode("children")
            )
            pairs = pairs.drop("children")
        conflicts = expr("left.ones & right.zeros | left.zeros & right.ones")
        pairs = pairs.filter(
            (col("left.node") <= col("right.node"))
            & (bit_count(conflicts) <= max_distance)
            & (shiftrightunsigned(conflicts, 64 - _block_bits(max_distance)) == 0)
        ).selectExpr("shift", "left.node AS left", "right.node AS right")
    return pairs


def _connect_pages(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of edges from linked fingerprints to their component roots."""
    same_page = left[0] == right[0]
    members = left if same_page else np.concatenate([left, right])
    labels = np.arange(len(members))
    height = max(len(left), len(right)).bit_length()
    left_levels = _build_level_masks(left, height)
    right_levels = _build_level_masks(right, height)

    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            merge_components(labels, a, b + len(members) - len(right))
            continue
        (a_ones, a_zeros), (b_ones, b_zeros) = (
            left_levels[level - 1],
            right_levels[level - 1],
        )
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (a < len(a_ones)) & (b < len(b_ones)) & ((a <= b) | ~same_page)
        a, b = a[is_valid], b[is_valid]
        conflicts = a_ones[a] & b_zeros[b] | a_zeros[a] & b_ones[b]
        prefix_conflicts = conflicts >> (64 - _block_bits(max_distance))
        is_candidate = (np.bitwise_count(conflicts) <= max_distance) & (
            prefix_conflicts == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        for start in range(0, len(a), _FRONTIER_SIZE):
            stack.append(
                (
                    level - 1,
                    a[start : start + _FRONTIER_SIZE],
                    b[start : start + _FRONTIER_SIZE],
                )
            )

    non_roots = np.flatnonzero(labels != np.arange(len(members)))
    return members[np.stack([non_roots, labels[non_roots]])]


def _build_level_masks(page: np.ndarray, height: int) -> list[np.ndarray]:
    """Build the ``ones`` and ``zeros`` masks for the nodes at each level, from the leaves up."""
    levels = [np.stack([page, ~page])]
    while len(levels) < height:
        starts = np.arange(0, levels[-1].shape[1], 2)
        levels.append(np.bitwise_and.reduceat(levels[-1], starts, axis=1))
    return levels


def _block_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)
