"""Entity resolution: link the accounts that belong to the same person."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    translate,
    trim,
    when,
    xxhash64,
)

from ordertally.functions.items import document_amount
from ordertally.operators.joins import join_lookup, with_group_aggregates
from ordertally.workspace import Scratch

_IDENTITY_COLUMNS = ["first_name", "last_name", "pincode"]


def linked_totals(orders: DataFrame) -> DataFrame:
    """Return each customer with the lowest id, size and total spend of its linked account group.

    Accounts are linked if they share a name and postal code, directly or transitively.
    """
    spark = orders.sparkSession
    with Scratch(spark, "linking") as scratch:
        identity_totals = scratch.store(
            orders.filter(col("customer_id").isNotNull())
            .groupBy("customer_id", "customer_fname", "customer_lname", "pincode")
            .agg(F.sum(document_amount()).alias("amount"))
        )
        labels = connected_components(identity_links(identity_totals), scratch)
        customers = Scratch(spark, "linked").store(
            identity_totals.groupBy("customer_id")
            .agg(F.sum("amount").alias("amount"))
            .join(
                labels.withColumnRenamed("node", "customer_id"), "customer_id", "left"
            )
            .withColumn("component", coalesce("component", "customer_id"))
        )
    aggregates = [
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("amount").alias("group_amount"),
    ]
    grouped = with_group_aggregates(
        customers, ["component"], "customer_id", *aggregates
    )
    return grouped.drop("amount", "component")


def identity_links(orders: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each account to the lowest id with the same name and postal code.

    This star graph connects the same accounts as pairwise edges would, with one edge per account.
    """
    identities = orders.select(
        "customer_id",
        _normalise_name("customer_fname").alias("first_name"),
        _normalise_name("customer_lname").alias("last_name"),
        "pincode",
    ).filter(
        (col("first_name") != "")
        & (col("last_name") != "")
        & col("pincode").isNotNull()
    )
    min_customer_id = F.min("customer_id").alias("b")
    links = with_group_aggregates(
        identities, _IDENTITY_COLUMNS, "customer_id", min_customer_id
    )
    return links.select(col("customer_id").alias("a"), "b")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, using a member node as the label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its lowest-ranked neighbour and drops edges within a group. The first iteration ranks by
    id, which immediately contracts a star centred on its lowest node. Later ones rank by a new
    hash, which contracts any graph, including long chains, in a logarithmic number of iterations.
    """
    edges = scratch.store(_canonicalise_edges(edges))
    iterations = []
    while endpoint_count := 2 * edges.count():
        representatives = scratch.store(_select_representatives(edges, len(iterations)))
        iterations.append((representatives, endpoint_count))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, representatives, endpoint_count)
        edges = scratch.store(_canonicalise_edges(edges))

    labels, label_count = (
        iterations.pop() if iterations else (edges.toDF("node", "component"), 0)
    )
    for representatives, endpoint_count in reversed(iterations):
        labels = _relabel(representatives, "component", labels, label_count)
        label_count = endpoint_count
    return labels


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    rank_a, rank_b = (
        xxhash64(endpoint, lit(iteration)) if iteration else col(endpoint)
        for endpoint in "ab"
    )
    lower_endpoint = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    representative = min_by(lower_endpoint, least(rank_a, rank_b))
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    return endpoints.groupBy("node").agg(representative.alias("component"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    ordered = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.distinct()


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, label_count: int
) -> DataFrame:
    joined = join_lookup(
        rows, labels.toDF(column, "_label"), [column], label_count, "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)


def _normalise_name(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    trimmed = trim(column)
    # For ASCII-only strings, lower() is equivalent to translate() and much faster.
    return when(octet_length(trimmed) == length(trimmed), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
