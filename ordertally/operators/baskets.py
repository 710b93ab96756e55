"""Frequent itemset mining for products bought in the same order."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from ordertally.operators.joins import join_lookup
from ordertally.workspace import Scratch


def frequent_sets(
    items: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_support`` and ``min_baskets``.

    A basket is the distinct products of an order. Uses pattern growth, one itemset size per pass:
    each frequent itemset has *conditional baskets*, the products that follow it in the baskets that
    contain it. These are ordinary rows distributed across the cluster, whereas MLlib's FPGrowth
    would build a popular product's tree in a single task. Identical conditional baskets are merged
    into one weighted row. Baskets keep only frequent products, so however large an order is, its
    basket size is bounded by the average basket size divided by ``min_support``.
    """
    result_scratch = Scratch(items.sparkSession, "frequent_sets")
    with Scratch(items.sparkSession, "baskets") as scratch:
        basket_items = scratch.store(
            items.select("order_id", "product_id").dropna().distinct()
        )
        num_baskets = basket_items.select("order_id").distinct().count()
        min_count = max(
            min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets)
        )

        conditional_baskets, itemset_levels = (
            _build_initial_baskets(basket_items, min_count, scratch),
            [],
        )
        while True:
            conditional_baskets = scratch.store(_extend_prefixes(conditional_baskets))
            itemset_levels.append(
                result_scratch.store(
                    _find_frequent_extensions(conditional_baskets, min_count)
                )
            )
            num_itemsets = itemset_levels[-1].count()
            # Apriori property: a larger itemset needs len(itemset_levels) + 2 subsets at this level.
            if num_itemsets < len(itemset_levels) + 2:
                break
            conditional_baskets = _prune_infrequent(
                conditional_baskets, itemset_levels[-1], num_itemsets
            )

    product_ids = array_append("prefix", col("product_id"))
    return reduce(DataFrame.union, itemset_levels).select(
        product_ids.alias("product_ids"),
        size(product_ids).alias("set_size"),
        "basket_count",
        (col("basket_count") / max(num_baskets, 1)).alias("support"),
    )


def _build_initial_baskets(
    basket_items: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Build the empty prefix's conditional baskets: each order's frequent products, ascending."""
    counts = basket_items.groupBy("product_id").count()
    frequent_products = scratch.store(
        counts.filter(col("count") >= min_count).select("product_id")
    )
    return (
        join_lookup(
            basket_items, frequent_products, ["product_id"], frequent_products.count()
        )
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .select(
            array().cast("array<bigint>").alias("prefix"),
            "rest",
            lit(1).alias("weight"),
        )
    )


def _extend_prefixes(conditional_baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each product in ``rest``, keeping only the products after it."""
    return (
        conditional_baskets.select("*", posexplode("rest").alias("place", "product_id"))
        .filter(col("place") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("product_id")).alias("prefix"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _find_frequent_extensions(
    conditional_baskets: DataFrame, min_count: int
) -> DataFrame:
    return (
        conditional_baskets.select(
            "prefix", explode("rest").alias("product_id"), "weight"
        )
        .groupBy("prefix", "product_id")
        .agg(F.sum("weight").alias("basket_count"))
        .filter(col("basket_count") >= min_count)
    )


def _prune_infrequent(
    conditional_baskets: DataFrame, extensions: DataFrame, num_extensions: int
) -> DataFrame:
    """Drop products that are infrequent with the prefix, since no superset can be frequent."""
    allowed = extensions.groupBy("prefix").agg(
        collect_list("product_id").alias("allowed")
    )
    frequent_products = sort_array(array_intersect("rest", "allowed"))
    joined = join_lookup(conditional_baskets, allowed, ["prefix"], num_extensions)
    return joined.select("prefix", frequent_products.alias("rest"), "weight")
