from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertally.llm import embedding_dedup
from ordertally.llm.embedding_dedup import AuditConfig, embedding_groups
from ordertally.llm.nn_descent import NNDescentConfig, NeighbourGraph
from ordertally.workspace import Scratch
from tests.llm.corpus import collect_by_id, reference_connected_components


def table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id long, embedding array<double>"
    )


def true_links(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def test_link_counts_are_exact_for_clusters_larger_than_neighbour_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    noise = np.random.default_rng(0).standard_normal
    centres = noise((40, 32))
    nearby_centre = centres[0] + 0.3 * noise(32)
    sizes = [300, 40, 12, *[2] * 37, 200]
    clusters = np.repeat([*centres, nearby_centre], sizes, axis=0) + 0.02 * noise(
        (sum(sizes), 32)
    )
    matrix = np.vstack([noise((200, 32)), clusters, clusters[:5], 3 * clusters[-2:]])
    links = true_links(matrix)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(links).tolist()
    )
    assert components[len(matrix) - 1] == 200
    rows = collect_by_id(embedding_groups(table(spark, matrix)))
    for vec_id, component in components.items():
        assert rows[vec_id] == (
            vec_id,
            links[vec_id].sum(),
            component,
            vec_id == component,
            1.0,
        )


def test_merges_similar_clusters_that_never_share_a_leaf(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 100)
    centres = np.zeros((2, 16))
    centres[:, :2] = [[1, 0], [0.91, np.sqrt(1 - 0.91**2)]]
    matrix = np.repeat(centres, NNDescentConfig().leaf_size, axis=0)
    matrix += 1e-6 * np.random.default_rng(6).standard_normal(matrix.shape)
    rows = embedding_groups(table(spark, matrix)).collect()
    assert {(row.n_links, row.component_id) for row in rows} == {(len(matrix) - 1, 0)}


def test_finds_border_node_links_missing_from_neighbour_lists(spark):
    noise = np.random.default_rng(7).standard_normal
    axes = np.eye(16)
    cluster = axes[0] + 0.01 * noise((200, 16))
    matrix = np.vstack([cluster, 0.893 * axes[0] + np.sqrt(1 - 0.893**2) * axes[1:]])
    counts = true_links(matrix).sum(axis=1)
    assert (
        0 < counts[200:].min() and counts[200:].max() < NNDescentConfig().max_neighbours
    )
    with Scratch(spark, "test") as scratch:
        nodes = scratch.store(
            table(spark, matrix).selectExpr(
                "vec_id AS node",
                "embedding AS vector",
                "1L AS copies",
                "vec_id AS first_id",
            )
        )
        graph = NeighbourGraph(
            nodes.filter("node < 205"), 0.9, NNDescentConfig(), scratch
        )
        graph.seed()
        linked = embedding_dedup._find_linked_nodes(
            nodes, graph, 0.9, scratch
        ).collect()
    assert sorted(linked) == [(node, 0, count) for node, count in enumerate(counts)]


def test_link_counts_are_exact_for_core_and_non_core_members(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    noise = np.random.default_rng(4).standard_normal
    matrix = 1 + np.linspace(0.1, 0.4, 240)[:, None] * noise((240, 64))
    members = table(spark, matrix).selectExpr(
        "vec_id AS node", "embedding AS vector", "0L AS component", "2L AS copies"
    )
    with Scratch(spark, "test") as scratch:
        assert (
            64
            < embedding_dedup.with_core_flag(members, 0.9, scratch)
            .filter("in_core")
            .count()
            < 176
        )
        link_counts = embedding_dedup._count_internal_cluster_links(
            members, 0.9, scratch
        )
        links = dict(link_counts.groupBy("node").sum("links").collect())
    assert links == dict(enumerate(2 * true_links(matrix).sum(axis=1)))


def test_core_includes_entire_wide_cluster_and_excludes_opposite_vectors(spark):
    rng = np.random.default_rng(5)
    cluster = (1 + 0.19 * rng.standard_normal((200, 512))) * 10.0 ** rng.integers(
        -9, 9, (200, 1)
    )
    unit_vectors = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    assert np.triu(unit_vectors @ unit_vectors.T, 1).max() < np.cos(np.arccos(0.9) / 2)
    members = table(spark, np.vstack([cluster, cluster[0], -cluster[0]])).selectExpr(
        "embedding AS vector", "vec_id div 200 AS component"
    )
    with Scratch(spark, "test") as scratch:
        flagged = embedding_dedup.with_core_flag(members, 0.9, scratch)
        assert set(flagged.select("component", "in_core").collect()) == {
            (0, True),
            (1, False),
        }


def test_nn_descent_finds_links_missed_by_seeding(spark):
    matrix = np.random.default_rng(1).standard_normal((600, 5))
    expected = {(a, b) for a, b in np.argwhere(true_links(matrix)).tolist() if a < b}
    with Scratch(spark, "test") as scratch:
        nodes = scratch.store(table(spark, matrix).toDF("node", "vector"))
        graph = NeighbourGraph(
            nodes, 0.9, NNDescentConfig(trees=2, leaf_size=6), scratch
        )
        graph.seed()
        seeded = set(graph.links().collect())
        graph.descend()
        refined = set(graph.links().collect())
    assert seeded < refined <= expected
    assert len(seeded) < 0.6 * len(expected) and len(refined) > 0.98 * len(expected)


def test_audit_measures_recall_and_warns_when_low(spark, caplog):
    matrix = np.random.default_rng(2).standard_normal((300, 5))
    weak_config = NNDescentConfig(trees=1, leaf_size=4, max_passes=0)
    rows = embedding_groups(
        table(spark, matrix), descent=weak_config, audit=AuditConfig(attempts=1)
    ).collect()
    counts = true_links(matrix).sum(axis=1)
    recalls = [row.n_links / counts[row.vec_id] for row in rows if counts[row.vec_id]]
    assert max(recalls) <= 1
    assert np.isclose(rows[0].audit_recall, np.mean(recalls))
    assert "recall of only" in caplog.text


def test_failed_audit_retries_with_enough_trees_for_isolated_pairs(spark, caplog):
    noise = np.random.default_rng(3).standard_normal
    matrix = np.repeat(noise((1000, 64)), 2, axis=0) + 0.26 * noise((2000, 64))
    weak_config = NNDescentConfig(trees=2, leaf_size=16, max_passes=0)
    audit = AuditConfig(min_recall=0.9, attempts=2)
    rows = embedding_groups(
        table(spark, matrix), descent=weak_config, audit=audit
    ).collect()
    assert sum(row.n_links for row in rows) >= 0.9 * true_links(matrix).sum()
    assert "recall of only" not in caplog.text


def test_tree_count_scales_with_table_size_to_find_pairs_at_threshold(spark):
    n_pairs = 3000
    axes, _ = np.linalg.qr(np.random.default_rng(8).standard_normal((n_pairs, 64, 2)))
    matrix = np.vstack([axes[..., 0], axes @ [0.901, np.sqrt(1 - 0.901**2)]])
    vectors = pa.table({"node": np.arange(2 * n_pairs), "vector": list(matrix)})
    with Scratch(spark, "test") as scratch:
        nodes = scratch.store(spark.createDataFrame(vectors))
        graph = NeighbourGraph(nodes, 0.9, NNDescentConfig(leaf_size=8), scratch)
        graph.seed()
        assert graph.links().count() >= 0.97 * n_pairs


def test_dense_cluster_does_not_inflate_audit_recall(spark, caplog):
    noise = np.random.default_rng(9).standard_normal
    pairs = np.repeat(noise((20, 64)), 2, axis=0) + 0.28 * noise((40, 64))
    matrix = np.vstack([pairs, noise((1000, 64)), noise(64) + 0.01 * noise((1500, 64))])
    weak_config = NNDescentConfig(trees=1, leaf_size=128, max_passes=0)
    audit = AuditConfig(attempts=1)
    rows = collect_by_id(
        embedding_groups(table(spark, matrix), descent=weak_config, audit=audit)
    )
    recall = sum(rows[vec_id].n_links for vec_id in range(40)) / true_links(pairs).sum()
    assert recall < 0.9
    assert np.isclose(rows[0].audit_recall, recall)
    assert "recall of only" in caplog.text


def test_audit_enlarges_sample_with_no_links(spark):
    noise = np.random.default_rng(10).standard_normal
    pairs = np.repeat(noise((4, 64)), 2, axis=0) + 0.26 * noise((8, 64))
    vectors = table(spark, np.vstack([pairs, noise((1000, 64))]))
    weak_config = NNDescentConfig(trees=1, leaf_size=4, max_passes=0)
    rows = embedding_groups(
        vectors, descent=weak_config, audit=AuditConfig(size=32, attempts=1)
    ).collect()
    recall = sum(row.n_links for row in rows) / true_links(pairs).sum()
    assert recall < 0.9
    assert np.isclose(rows[0].audit_recall, recall)


def test_dense_cluster_does_not_stop_nn_descent_early(spark):
    noise = np.random.default_rng(1).standard_normal
    matrix = noise((600, 5))
    cluster = table(spark, 1 + 0.01 * noise((6000, 6))).selectExpr(
        "vec_id + 600", "embedding"
    )
    # max_neighbours < leaf_size, so the cluster's neighbour lists are saturated from the start.
    config = NNDescentConfig(max_neighbours=10, trees=2, leaf_size=12, tolerance=0.5)
    with Scratch(spark, "test") as scratch:
        nodes = scratch.store(
            table(spark, matrix).union(cluster).toDF("node", "vector")
        )
        link_counts = []
        for input_nodes in (nodes.filter("node < 600"), nodes):
            graph = NeighbourGraph(input_nodes, 0.9, config, scratch)
            graph.seed()
            graph.descend()
            link_counts.append(graph.links().filter("b < 600").count())
    without_cluster, with_cluster = link_counts
    assert with_cluster > 0.98 * without_cluster


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
    ]
    rows += [
        (21, [1.0, 0.0, 0.0]),
        (22, [-1.0, 0.0]),
        (23, [-1.0, 0.49]),
        (24, [-1.0, -0.48]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert embedding_groups(vectors).drop("audit_recall").orderBy(
        "vec_id"
    ).collect() == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 2, 20, True)] * 2,
        (21, 0, 21, True),
        (22, 1, 22, True),
        (23, 0, 23, True),
        (24, 1, 22, False),
    ]
