"""Build an approximate nearest neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour, so each pass compares every node's
neighbours pairwise and keeps the most similar candidates per node. Neighbour lists are initialised
from random projection trees. A link is an edge with cosine similarity at or above the threshold.
When a neighbour list fills up with links, its capacity is doubled so that it can accept more.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)

from ordertally.llm.batches import (
    map_arrays,
    run_bounds,
    align_batches_by_key,
    with_arrow_columns,
)
from ordertally.llm.graphs import merge_components
from ordertally.llm.vectors import group_by_dimension
from ordertally.workspace import Scratch

# Required probability that two vectors exactly at the threshold share a leaf in at least one tree.
TARGET_COLLISION_PROBABILITY = 0.97

_MIN_TREES = 8

# Build trees in batches of this size to limit how often a vector is replicated in one shuffle.
_TREES_PER_STEP = 8

_EDGE_FIELDS = "node long, other long, cosine double"
_COSINE_SENTINEL = -2.0
_TREE_DEPTH = 62


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour list capacity starts at ``neighbours`` and can grow to ``max_neighbours``. Each pass
    compares up to ``sample`` neighbours per node. Initialisation uses ``trees`` trees (by default
    from `estimate_tree_count`) with leaves of ``leaf_size``. The search stops after ``max_passes``,
    or when a pass finds at most ``tolerance`` new links per linked node, excluding saturated nodes.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    sample: int = 20
    trees: int | None = None
    leaf_size: int = 256
    max_passes: int = 8
    tolerance: float = 0.001


def estimate_tree_count(node_count: int, threshold: float, leaf_size: int) -> int:
    """Estimate how many trees a pair at the threshold needs for `TARGET_COLLISION_PROBABILITY`.

    A random hyperplane separates two vectors with probability angle / pi and roughly halves the
    nodes. Unbalanced splits require 10% more hyperplanes. Leaves are split by size rather than
    along hyperplanes, which separates as many pairs as one additional hyperplane would.
    """
    n_planes = 1.1 * log2(max(node_count / leaf_size, 1)) + 1
    collision_prob = (1 - acos(threshold) / pi) ** n_planes
    if collision_prob >= TARGET_COLLISION_PROBABILITY:
        return _MIN_TREES
    return max(
        _MIN_TREES, ceil(log(1 - TARGET_COLLISION_PROBABILITY) / log1p(-collision_prob))
    )


class NeighbourGraph:
    """Nearest neighbour lists for a materialised DataFrame of nodes.

    Each row of ``nodes_df`` must have a unique ``node`` and a finite, non-zero ``vector``. Every
    step is checkpointed to ``scratch``, so executor loss only requires recomputing the current one.
    """

    def __init__(
        self,
        nodes_df: DataFrame,
        threshold: float,
        settings: NNDescentConfig,
        scratch: Scratch,
    ):
        self._nodes = nodes_df.select("node", "vector")
        self._threshold = threshold
        self._settings = settings
        self._scratch = scratch
        self._trees = settings.trees or estimate_tree_count(
            nodes_df.count(), threshold, settings.leaf_size
        )
        self._proposals: list[DataFrame] = []
        self._edges: DataFrame | None = None
        self._lists: DataFrame | None = None

    def seed(self) -> None:
        """Seed neighbour lists by comparing nodes that share a leaf. Each call uses new trees."""
        for n_built in range(0, self._trees, _TREES_PER_STEP):
            self._grow(min(_TREES_PER_STEP, self._trees - n_built))

    def _grow(self, trees: int) -> None:
        settings = self._settings
        threshold = self._threshold
        compute_paths = partial(_tree_paths, trees=trees, seed=len(self._proposals))
        paths_df = with_arrow_columns(
            self._nodes, ["vector"], "paths array<long>", compute_paths
        )
        exploded_df = paths_df.select(
            "node", "vector", posexplode("paths").alias("tree", "path")
        )
        # Leaves are consecutive chunks in this order, so a path with many vectors spans many leaves.
        sort_keys = ["tree", size("vector"), "path", "node"]
        sorted_df = exploded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        compare = partial(
            _compare_within_leaves, threshold=threshold, settings=settings
        )
        self._merge(map_arrays(sorted_df, _EDGE_FIELDS, compare))

    def descend(self) -> None:
        """Compare neighbours of neighbours until convergence, for at most ``max_passes`` passes."""
        for _ in range(self._settings.max_passes):
            nodes_df = self._nodes.join(self._lists.select("node", "floor"), "node")
            # Shuffle both sides so Spark can split partitions skewed by high-degree nodes.
            joined_df = self._neighbourhoods().join(nodes_df.hint("rebalance"), "node")
            sorted_df = joined_df.repartition("pivot").sortWithinPartitions("pivot")
            compare = partial(_compare_pivot_neighbours, threshold=self._threshold)
            self._merge(map_arrays(sorted_df, _EDGE_FIELDS, compare))
            n_new_links, n_linked_nodes = (
                self._lists.filter("NOT saturated")
                .selectExpr("coalesce(sum(new_links), 0)", "count_if(links > 0)")
                .first()
            )
            if n_new_links <= self._settings.tolerance * n_linked_nodes:
                break

    def links(self) -> DataFrame:
        """Return all distinct proposed links as ``a < b``, even those no neighbour list retained."""
        candidates_df = reduce(DataFrame.union, self._proposals)
        links_df = candidates_df.filter(col("cosine") >= self._threshold)
        return links_df.selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b"
        ).distinct()

    def saturated(self) -> DataFrame:
        """Return each ``node`` that has reached ``max_neighbours`` links and may be missing some."""
        return self._lists.filter("saturated").select("node")

    def _neighbourhoods(self) -> DataFrame:
        """Sample forward and reverse neighbours for each ``pivot`` that has a ``fresh`` edge."""
        forward_df = self._edges.selectExpr("node AS pivot", "other AS node", "fresh")
        undirected_df = forward_df.union(forward_df.select("node", "pivot", "fresh"))
        by_pivot = Window.partitionBy("pivot")
        sample_key = xxhash64("pivot", "node", lit(len(self._proposals)))
        return (
            undirected_df.groupBy("pivot", "node")
            .agg(F.max("fresh").alias("fresh"))
            .withColumn(
                "rank", row_number().over(by_pivot.orderBy(desc("fresh"), sample_key))
            )
            .filter(col("rank") <= self._settings.sample)
            .withColumn("has_news", F.max("fresh").over(by_pivot))
            .filter("has_news")
            .select("pivot", "node", "fresh")
        )

    def _merge(self, candidates_df: DataFrame) -> None:
        """Merge candidate edges with existing edges, keeping the most similar for each node."""
        settings = self._settings
        self._proposals.append(self._scratch.store(candidates_df))
        edges_df = self._proposals[-1].withColumn("is_new", lit(True))
        if self._edges is not None:
            edges_df = edges_df.union(
                self._edges.select("node", "other", "cosine", lit(False))
            )

        by_node = Window.partitionBy("node")
        is_link = col("cosine") >= self._threshold
        n_links = count_if(is_link).over(by_node)
        doublings = floor(F.log2(greatest(2 * n_links / settings.neighbours, lit(1.0))))
        capacity = least(
            settings.neighbours * F.pow(2.0, doublings), lit(settings.max_neighbours)
        )
        # A sample covers only part of an expanded neighbour list, so its edges always stay fresh.
        is_expanded = col("room") > settings.neighbours
        self._edges = self._scratch.store(
            edges_df.groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new"))
            .withColumn(
                "rank", row_number().over(by_node.orderBy(desc("cosine"), "other"))
            )
            .filter(col("rank") <= settings.max_neighbours)
            .withColumn("room", capacity)
            .filter(col("rank") <= col("room"))
            .withColumn("fresh", col("is_new") | is_expanded)
        )
        is_full = count("*") >= F.max("room")
        self._lists = self._edges.groupBy("node").agg(
            when(is_full, F.min("cosine")).otherwise(_COSINE_SENTINEL).alias("floor"),
            count_if(is_link).alias("links"),
            count_if(is_link & col("is_new")).alias("new_links"),
            (count_if(is_link) >= settings.max_neighbours).alias("saturated"),
        )


def _tree_paths(vectors: pa.Array, trees: int, seed: int) -> list[pa.Array]:
    """Compute each vector's path in each tree, encoded as one sign bit per random hyperplane."""
    paths = np.empty((len(vectors), trees), np.int64)
    for rows, unit_vectors in group_by_dimension(vectors):
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            planes = rng.standard_normal((unit_vectors.shape[1], _TREE_DEPTH))
            paths[rows, tree] = (unit_vectors @ planes > 0) @ (
                1 << np.arange(_TREE_DEPTH)
            )
    return [
        pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * trees, paths.ravel())
    ]


def _compare_within_leaves(
    batches: Iterator[pa.RecordBatch], threshold: float, settings: NNDescentConfig
) -> Iterator[tuple]:
    for batch in batches:
        for rows, unit_vectors in group_by_dimension(batch["vector"]):
            nodes = batch["node"].to_numpy()[rows]
            trees = batch["tree"].to_numpy()[rows]
            leaf_bounds = run_bounds(trees, np.arange(len(rows)) // settings.leaf_size)
            for start, stop in pairwise(leaf_bounds):
                cosines = _pairwise_cosines(unit_vectors[start:stop])
                top_k = np.argsort(-cosines, axis=1)[:, : settings.max_neighbours]
                within_capacity = np.arange(top_k.shape[1]) < settings.neighbours
                is_link = np.take_along_axis(cosines, top_k, axis=1) >= threshold
                is_candidate = np.zeros(cosines.shape, bool)
                np.put_along_axis(
                    is_candidate, top_k, within_capacity | is_link, axis=1
                )
                yield _proposals(nodes[start:stop], cosines, is_candidate, threshold)


def _compare_pivot_neighbours(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[list]:
    for batch in align_batches_by_key(batches, "pivot"):
        candidates = []
        for rows, unit_vectors in group_by_dimension(batch["vector"]):
            pivots, nodes, min_cosines, is_fresh = (
                np.asarray(batch[name])[rows]
                for name in ("pivot", "node", "floor", "fresh")
            )
            for start, stop in pairwise(run_bounds(pivots).tolist()):
                pivot_rows = slice(start, stop)
                cosines = _pairwise_cosines(unit_vectors[pivot_rows])
                cosines[~(is_fresh[pivot_rows, None] | is_fresh[pivot_rows])] = (
                    _COSINE_SENTINEL
                )
                is_candidate = cosines > min_cosines[pivot_rows, None]
                candidates.append(
                    _proposals(nodes[pivot_rows], cosines, is_candidate, threshold)
                )
        yield [np.concatenate(column) for column in zip(*candidates, strict=True)]


def _pairwise_cosines(unit_vectors: np.ndarray) -> np.ndarray:
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, _COSINE_SENTINEL)
    return cosines


def _proposals(
    nodes: np.ndarray, cosines: np.ndarray, is_candidate: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate edges, plus one bridging link per pair of components where one exists.

    Without bridges, two dense clusters that fill their own neighbour lists would never connect.
    """
    is_link = cosines >= threshold
    if (is_link > is_candidate).any():
        components = np.arange(len(nodes))
        merge_components(components, *np.nonzero(is_link & is_candidate))
        left, right = np.nonzero(is_link & (components[:, None] < components))
        _, bridges = np.unique(
            components[left] * len(nodes) + components[right], return_index=True
        )
        is_candidate[left[bridges], right[bridges]] = True
    left, right = np.nonzero(is_candidate)
    return nodes[left], nodes[right], cosines[left, right]
