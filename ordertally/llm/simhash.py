"""Group near-duplicate documents by the SimHash of their word shingles (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct

from ordertally.llm.batches import with_arrow_columns
from ordertally.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    semi_join_by_key,
    text_or_empty,
    anti_join_by_key,
)
from ordertally.llm.gray_index import PAGE_SIZE, link_fingerprints
from ordertally.llm.staging import keep, steps
from ordertally.operators.joins import join_lookup, with_group_aggregates
from ordertally.operators.linking import connected_components
from ordertally.workspace import unique_name

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, and ``component_id`` is
    the smallest id in the connected component. Text that is null or has no words gets fingerprint
    0 and is linked as usual. Rows with a null id are also linked, but ``component_id`` is null only
    if every id in the component is null.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, page_size)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each `simhash_groups` group, keeping the row with the smallest id (nulls last).

    Rows are returned unchanged. Ties on id are broken by a content hash.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance, PAGE_SIZE)
    is_canonical = struct(*DOC_KEY_COLUMNS) == col("first").dropFields("doc_id")
    key_counts = groups.groupBy(
        *DOC_KEY_COLUMNS, is_canonical.alias("is_first")
    ).count()
    duplicate_keys = keep(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "near_duplicates"
    )

    # Only rows tied for canonical (same id and text) need to be shuffled for ranking.
    rank_col = unique_name("rank")
    window = Window.partitionBy(*key_columns()).orderBy(
        F.hash(struct("*").cast("string"))
    )
    tied_docs = semi_join_by_key(docs, duplicate_keys.filter("is_first"))
    ranked = tied_docs.withColumn(rank_col, row_number().over(window))
    return anti_join_by_key(docs, duplicate_keys).union(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, ``doc_id``, ``fingerprint`` and ``first`` for every row.

    ``first`` is a struct with the key columns and ``doc_id`` of the group's canonical row.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_batch(texts: pa.Array) -> list:
        return [
            [
                simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    with steps(docs.sparkSession, "simhash") as scratch:
        texts = docs.select(*key_columns(), col("doc_id").cast("long"), text_or_empty())
        fingerprinted = with_arrow_columns(
            texts, ["text"], "fingerprint long", hash_batch
        )
        doc_hashes = scratch.store(fingerprinted.drop("text"))
        # Deduplicate fingerprints so that each is indexed only once.
        unique_hashes = scratch.store(
            doc_hashes.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
                count("*").alias("copies"),
            )
        )
        edges = link_fingerprints(
            unique_hashes.select("fingerprint"), max_distance, scratch, page_size
        )
        components = connected_components(edges, scratch).toDF(
            "fingerprint", "component"
        )
        duplicates = scratch.store(
            unique_hashes.join(components, "fingerprint", "left")
            .filter(col("component").isNotNull() | (col("copies") > 1))
            .selectExpr(
                "fingerprint",
                "coalesce(component, fingerprint) AS group",
                "first AS own",
            )
        )
        canonical = with_group_aggregates(
            duplicates, ["group"], "fingerprint", F.min("own").alias("first")
        )
        labelled = join_lookup(
            doc_hashes,
            canonical.select("fingerprint", "first"),
            ["fingerprint"],
            duplicates.count(),
            "left",
        )
        canonical_key = coalesce("first", struct(*DOC_KEY_COLUMNS, "doc_id"))
        return keep(labelled.withColumn("first", canonical_key), "simhash_groups")
