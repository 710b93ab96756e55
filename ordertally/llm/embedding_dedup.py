"""Group near-duplicate embeddings using a nearest-neighbour graph, and audit its recall."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import acos, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordertally.llm.batches import map_arrays, with_arrow_columns
from ordertally.llm.nn_descent import NNDescentConfig, NeighbourGraph
from ordertally.llm.staging import keep, steps
from ordertally.llm.vectors import group_by_dimension, l2_normalise
from ordertally.operators.joins import join_lookup, with_group_aggregates
from ordertally.operators.linking import connected_components
from ordertally.workspace import Scratch

SIMILARITY_THRESHOLD = 0.9

# Approximate number of vectors per block in exact pairwise comparisons.
BLOCK = 1024

# Before averaging, each vector is quantized to this many steps of its largest absolute value.
_CENTROID_QUANTIZATION_STEPS = 4096

# Added to a cluster's angular search radius so that rounding errors never prune a true link.
_ANGLE_MARGIN = 1e-6

# Maximum number of sample buckets held in memory during one audit scan.
_SAMPLES_PER_SCAN = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the recall audit.

    A sample of about ``size`` vectors is compared with all others by brute force. The sample grows
    until it contains ``min_linked`` linked vectors outside dense clusters, or all vectors. Links in
    dense clusters are counted exactly and would mask misses elsewhere, so recall is measured
    separately inside and outside them.

    While either recall is below ``min_recall``, the graph is reseeded and refined, up to
    ``attempts`` times in total, after which a warning is logged. Linked vectors are less likely to
    share a tree leaf in larger datasets, so each attempt doubles the number of trees.
    """

    size: int = 2048
    min_recall: float = 0.97
    attempts: int = 4
    min_linked: int = 100


def embedding_groups(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    descent: NNDescentConfig | None = None,
    audit: AuditConfig | None = None,
) -> DataFrame:
    """Link rows whose ``embedding``s have a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. The search may miss links, but has no false
    positives. The result has one row per input row, with these columns:

    - ``vec_id``: the row's id.
    - ``n_links``: the number of other rows found to link to it.
    - ``component_id``: the smallest id in its connected component.
    - ``kept``: whether ``vec_id`` equals ``component_id``.
    - ``audit_recall``: the mean recall of the audited vectors inside or outside dense clusters,
      whichever is lower; 1 if brute force finds no link in the whole table.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never link. Nor do
    vectors of different dimensions. Identical valid vectors always link, including duplicate rows.
    A row with a null id can link, but never supplies a ``component_id`` and is not kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    descent = descent or NNDescentConfig()
    audit = audit or AuditConfig()
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        when(_is_valid_vector(col("embedding")), xxhash64("embedding")).alias("node"),
    )
    with steps(vectors.sparkSession, "nn_descent") as scratch:
        # Deduplicate identical vectors so that each becomes a single graph node.
        nodes = scratch.store(
            rows.dropna(subset="node")
            .groupBy("node", "vector")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        audit_sample = _sample_audit_nodes(
            nodes, threshold, audit, descent.max_neighbours, scratch
        )
        graph = NeighbourGraph(nodes, threshold, descent, scratch)
        for attempt in range(audit.attempts):
            for _ in range(2**attempt):
                graph.seed()
            graph.descend()
            linked = scratch.store(_find_linked_nodes(nodes, graph, threshold, scratch))
            node_recall = coalesce("links", lit(0)) / col("true_links")
            recalls = (
                audit_sample.join(linked, "node", "left")
                .groupBy("crowded")
                .agg(avg(node_recall))
            )
            recall = min((mean for _, mean in recalls.collect()), default=1.0)
            if recall >= audit.min_recall:
                break
        else:
            _log.warning("the neighbour graph reached a recall of only %.3f", recall)

        duplicates = scratch.store(
            nodes.join(linked, "node", "left")
            .select(
                "node",
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
                coalesce("component_id", "first_id").alias("component_id"),
            )
            .filter("n_links > 0")
        )
        component_id = coalesce("component_id", "vec_id")
        result = join_lookup(
            rows.drop("vector"), duplicates, ["node"], duplicates.count(), "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
            lit(recall).alias("audit_recall"),
        )
        return keep(result, "embedding_groups")


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _find_linked_nodes(
    nodes: DataFrame, graph: NeighbourGraph, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return each linked ``node`` with its ``component_id`` and neighbour row count (``links``)."""
    links = scratch.store(graph.links())
    members = scratch.store(
        nodes.join(connected_components(links, scratch), "node")
        .join(graph.saturated().withColumn("saturated", lit(True)), "node", "left")
        .fillna(False, "saturated")
    )
    saturated = members.filter("saturated")
    unsaturated = members.filter("NOT saturated")
    # Use the neighbour lists only for links between unsaturated nodes. Count all others exactly.
    symmetric_links = links.union(links.select("b", "a")).toDF("node", "other")
    partial_counts = (
        symmetric_links.join(unsaturated.selectExpr("node AS other", "copies"), "other")
        .join(unsaturated.select("node"), "node")
        .selectExpr("node", "copies AS links")
    )
    labels = members.select("node", "component")
    if not saturated.isEmpty():
        external = scratch.store(
            _count_external_cluster_links(nodes, saturated, threshold, scratch)
        )
        internal = _count_internal_cluster_links(saturated, threshold, scratch)
        partial_counts = partial_counts.union(internal).union(
            external.select("node", "links")
        )
        edges = labels.union(external.select("node", "component")).toDF("a", "b")
        labels = connected_components(edges, scratch)
    link_counts = partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = scratch.store(nodes.select("node", "first_id").join(labels, "node"))
    min_id = F.min("first_id").alias("component_id")
    component_ids = with_group_aggregates(labelled, ["component"], "node", min_id)
    return component_ids.select("node", "component_id").join(link_counts, "node")


def with_core_flag(members: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Add ``in_core``: whether ``vector`` is within half the threshold angle of its centroid.

    The centroid is the mean direction of the ``component``. Members are closer to it than to each
    other, so it covers clusters twice as wide, in cosine distance, as any single member would.
    """
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-9
    with_centroids = _with_centroids(members, scratch)
    in_core = col("closeness") >= half_angle_cosine
    return with_centroids.withColumn("in_core", in_core).drop("centre", "closeness")


def _with_centroids(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the component centroid (``centre``) and its cosine with ``vector`` (``closeness``)."""
    # Integer sums are order-independent, so the centroid is deterministic across attempts.
    max_abs = array_max(transform("vector", F.abs)).alias("peak")
    axis_sums = scratch.store(
        members.select("component", "vector", max_abs)
        .select("component", "peak", posexplode("vector").alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(
            expr(f"sum(bigint(value / peak * {_CENTROID_QUANTIZATION_STEPS})) AS total")
        )
    )
    centroid = sort_array(collect_list(struct("axis", "total")))["total"]
    centroids = axis_sums.groupBy("component").agg(centroid.alias("centre"))

    def compute_similarities(
        vectors: pa.Array, centroids: pa.Array
    ) -> list[np.ndarray]:
        cosines = np.empty(len(vectors))
        # A zero centroid has no defined cosine, leaving an empty core and an unbounded radius.
        with np.errstate(invalid="ignore"):
            for rows, unit_vectors in group_by_dimension(vectors):
                cosines[rows] = (unit_vectors * l2_normalise(centroids.take(rows))).sum(
                    axis=1
                )
        return [np.nan_to_num(cosines, nan=-1.0).clip(-1, 1)]

    joined = join_lookup(members, centroids, ["component"], axis_sums.count())
    return with_arrow_columns(
        joined, ["vector", "centre"], "closeness double", compute_similarities
    )


def _count_external_cluster_links(
    nodes: DataFrame, clusters: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return exact partial counts of the ``links`` between each cluster and all nodes outside it.

    A cluster consists of the saturated nodes of a ``component``. Both endpoints of a link are
    reported under that component.
    """
    candidates = (
        _find_cluster_candidates(nodes, clusters, threshold, scratch)
        .join(clusters.selectExpr("node", "component AS home"), "node", "left")
        # A link between two clusters is a candidate from both sides, so count it only once.
        .filter("home IS NULL OR home < component")
        .join(nodes, "node")
    )
    columns = ["component", "node", "vector", "copies"]

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = l2_normalise(tile["vector"].combine_chunks())
        is_member = tile["is_host"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_link = unit_vectors[is_member] @ unit_vectors[~is_member].T >= threshold
        links = np.zeros(len(tile), np.int64)
        links[is_member], links[~is_member] = (
            is_link @ copies[~is_member],
            copies[is_member] @ is_link,
        )
        counts = pa.table(
            {"component": tile["component"], "node": tile["node"], "links": links}
        )
        return counts.filter(links > 0)

    tiles = _group_block_pairs(
        clusters.select(columns), scratch.store(candidates.select(columns)), "component"
    )
    return tiles.applyInArrow(count_links, "component long, node long, links long")


def _find_cluster_candidates(
    nodes: DataFrame, clusters: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Pair each cluster's ``component`` with every ``node`` within its centroid's search radius."""
    search_radius = F.acos(F.min("closeness")) + acos(threshold) + _ANGLE_MARGIN
    centroids = scratch.store(
        _with_centroids(clusters, scratch)
        .groupBy(col("component").alias("node"))
        .agg(
            first("centre").cast("array<double>").alias("vector"),
            search_radius.alias("reach"),
        )
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        is_centroid = tile["is_host"].to_numpy()
        with np.errstate(invalid="ignore"):
            unit_vectors = l2_normalise(tile["vector"].combine_chunks())
        radii = tile["reach"].to_numpy()[is_centroid, None]
        cluster, node = np.nonzero(
            (radii >= np.pi)
            | (
                unit_vectors[is_centroid] @ unit_vectors[~is_centroid].T
                >= np.cos(radii)
            )
        )
        return pa.table(
            {"component": ids[is_centroid][cluster], "node": ids[~is_centroid][node]}
        )

    all_nodes = nodes.select("node", col("vector").cast("array<double>"))
    left, right = (
        df.withColumn("width", F.size("vector")) for df in (centroids, all_nodes)
    )
    return _group_block_pairs(left, right, "width").applyInArrow(
        find_candidates, "component long, node long"
    )


def _group_block_pairs(left: DataFrame, right: DataFrame, key: str) -> GroupedData:
    """Group each block of ``left`` with each block of ``right`` that has the same ``key``.

    ``left`` must already be materialised. Its rows are flagged with ``is_host``.
    """
    rows = left.withColumn("is_host", lit(True)).unionByName(
        right.withColumn("is_host", lit(False)), allowMissingColumns=True
    )
    with_block_counts = with_group_aggregates(
        rows,
        [key],
        "node",
        ceil(count_if("is_host") / BLOCK).alias("host_blocks"),
        ceil(count_if(~col("is_host")) / BLOCK).alias("guest_blocks"),
    )
    block_expr = "pmod(node, if(is_host, host_blocks, guest_blocks))"
    paired_blocks_expr = (
        "explode(sequence(0, if(is_host, guest_blocks, host_blocks) - 1))"
    )
    return (
        with_block_counts.filter("host_blocks > 0 AND guest_blocks > 0")
        .selectExpr("*", f"{block_expr} AS block", f"{paired_blocks_expr} AS to")
        .selectExpr(
            *rows.columns,
            "if(is_host, block, to) AS host_block",
            "if(is_host, to, block) AS guest_block",
        )
        .groupBy(key, "host_block", "guest_block")
    )


def _count_internal_cluster_links(
    members: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return exact partial counts of the ``links`` among the saturated nodes of each component.

    By the triangle inequality, all core nodes link to each other, so they are counted without
    comparison. Non-core (rim) nodes are compared with the whole cluster, block by block.
    """
    flagged = with_core_flag(members, threshold, scratch)
    with_block_counts = with_group_aggregates(
        scratch.store(
            flagged.select("component", "node", "vector", "copies", "in_core")
        ),
        ["component"],
        "node",
        expr("sum(if(in_core, copies, 0))").alias("core_rows"),
        ceil(count_if("in_core") / BLOCK).alias("core_blocks"),
        ceil(count_if(~col("in_core")) / BLOCK).alias("rim_blocks"),
    )
    core_links = with_block_counts.filter("in_core").selectExpr(
        "node", "core_rows - copies AS links"
    )

    def count_links(tile: pa.Table) -> pa.Table:
        unit_vectors = l2_normalise(tile["vector"].combine_chunks())
        blocks = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (blocks == tile[side][0].as_py() for side in ("low", "high"))
        is_link = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if (left == right).all():
            np.fill_diagonal(is_link, False)
        links = np.zeros(len(tile), np.int64)
        links[left], links[right] = is_link @ copies[right], copies[left] @ is_link
        return pa.table({"node": tile["node"], "links": links})

    # Non-core blocks are numbered before core blocks.
    block_expr = (
        "if(in_core, rim_blocks + pmod(node, core_blocks), pmod(node, rim_blocks))"
    )
    paired_blocks_expr = (
        "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1))"
    )
    tiles = (
        with_block_counts.filter("rim_blocks > 0")
        .selectExpr("*", f"{block_expr} AS block", f"{paired_blocks_expr} AS to")
        .withColumns({"low": least("block", "to"), "high": greatest("block", "to")})
        .select("component", "low", "high", "block", "node", "vector", "copies")
        .groupBy("component", "low", "high")
    )
    return core_links.union(tiles.applyInArrow(count_links, "node long, links long"))


def _sample_audit_nodes(
    nodes: DataFrame,
    threshold: float,
    audit: AuditConfig,
    min_dense_degree: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample nodes and return the linked ones with their exact link count (``true_links``).

    Nodes with at least ``min_dense_degree`` neighbours are flagged as ``crowded``.
    """
    n_buckets = nodes.count() // audit.size + 1
    bucket = pmod("node", lit(n_buckets))
    is_dense = (col("partners") >= min_dense_degree).alias("crowded")
    samples, next_bucket, n_linked = [], 0, 0
    while not samples or (next_bucket < n_buckets and n_linked < audit.min_linked):
        buckets_to_scan = min(max(next_bucket, 1), _SAMPLES_PER_SCAN)
        sample = nodes.filter(
            bucket.between(next_bucket, next_bucket + buckets_to_scan - 1)
        )
        counts = _count_links_brute_force(
            nodes, sample.select("node", "vector").toArrow(), threshold
        )
        samples.append(scratch.store(counts.select("node", "true_links", is_dense)))
        next_bucket = next_bucket + buckets_to_scan
        n_linked = n_linked + samples[-1].filter("NOT crowded").count()
    return reduce(DataFrame.union, samples)


def _count_links_brute_force(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each sampled node's neighbours (``partners``) and their rows (``true_links``).

    The sample is compared with all ``nodes``. Sampled nodes without links are omitted.
    """
    ids = sample["node"].to_numpy()
    queries_by_dim = {
        vectors.shape[1]: (rows, vectors)
        for rows, vectors in group_by_dimension(sample["vector"].combine_chunks())
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        degrees, links = np.zeros((2, len(ids)), np.int64)
        blocks = (
            batch.slice(i, BLOCK)
            for batch in batches
            for i in range(0, len(batch), BLOCK)
        )
        for block in blocks:
            for rows, unit_vectors in group_by_dimension(block["vector"]):
                query_rows, queries = queries_by_dim.get(
                    unit_vectors.shape[1], (rows[:0], unit_vectors[:0])
                )
                for start in range(0, len(query_rows), BLOCK):
                    is_link = (
                        queries[start : start + BLOCK] @ unit_vectors.T >= threshold
                    )
                    query, neighbour = np.nonzero(is_link)
                    query = query_rows[start + query]
                    neighbour = rows[neighbour]
                    not_self = ids[query] != block["node"].to_numpy()[neighbour]
                    np.add.at(degrees, query, not_self.astype(np.int64))
                    np.add.at(
                        links, query, not_self * block["copies"].to_numpy()[neighbour]
                    )
        yield ids[links > 0], degrees[links > 0], links[links > 0]

    schema = "node long, partners long, links long"
    partial_counts = map_arrays(
        nodes.select("node", "vector", "copies"), schema, count_links
    )
    return partial_counts.groupBy("node").agg(
        F.sum("partners").alias("partners"), F.sum("links").alias("true_links")
    )
