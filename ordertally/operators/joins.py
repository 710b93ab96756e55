"""Join helpers for nullable or heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, explode, lit, pmod

# Maximum number of tasks that the rows of one hot key are distributed across.
NUM_SALT_BUCKETS = 1024

# Maximum row count for broadcasting a lookup table, assuming narrow rows.
BROADCAST_ROWS = 500_000


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on ``keys``, null-safe by default, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if match_nulls
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `BROADCAST_ROWS`.

    Assumes narrow rows. This triggers a count, so the input should be materialised or cached.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    A window over ``keys`` or a plain join back would suffer from that skew. Instead, rows are
    salted by ``salt_by``, and each group's aggregates are replicated only to its own salt buckets.
    The input is read twice, so materialise it if it is expensive to compute.
    """
    salted = _with_salt(rows, salt_by)
    groups = salted.groupBy(*keys).agg(*aggregates, collect_set("_salt").alias("_salt"))
    replicated = groups.withColumn("_salt", explode("_salt"))
    return join_on_keys(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_size: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup of at most ``lookup_size`` rows onto distinct rows that may share a hot key.

    A small lookup is broadcast. A large one uses a salted join, as in `with_group_aggregates`.
    """
    if lookup_size <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    salted = _with_salt(rows, *rows.columns)
    replicated = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, *salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(*salt_by), lit(NUM_SALT_BUCKETS)))
