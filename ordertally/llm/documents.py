"""Join keys and helpers for joining separately computed results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from ordertally.operators.joins import broadcast_if_small
from ordertally.workspace import unique_name

# An id alone doesn't identify a text, because ids may be null or duplicated.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Build `DOC_KEY_COLUMNS`: the document id (nulls sort last) and a 64-bit hash of the text."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64(text_or_empty()).alias("text_key")]


def text_or_empty() -> Column:
    return coalesce(valid_utf8_text(), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string"))


def left_join_by_key(
    docs: DataFrame, results: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``results`` to ``docs`` on `DOC_KEY_COLUMNS`, which must be unique in ``results``.

    ``key_cols`` names the columns of ``docs`` that hold a precomputed join key. If ``docs`` is
    bucketed by those columns, no text is shuffled.
    """
    if key_cols:
        renamed = results.withColumnsRenamed(
            dict(zip(DOC_KEY_COLUMNS, key_cols, strict=True))
        )
        return docs.join(renamed, list(key_cols), "left")
    struct_col = unique_name("facts")
    new_cols = {
        column: col(struct_col)[column]
        for column in results.columns
        if column not in DOC_KEY_COLUMNS
    }
    return (
        _join_by_key(docs, results, struct_col, "left")
        .withColumns(new_cols)
        .drop(struct_col)
    )


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `DOC_KEY_COLUMNS` have no match in the materialized ``keys``.

    A small key set is broadcast to avoid shuffling the text.
    """
    return _join_by_key(
        docs,
        broadcast_if_small(keys.select(*DOC_KEY_COLUMNS)),
        unique_name("keys"),
        "left_anti",
    )


def semi_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that have a match in ``keys``: the complement of `anti_join_by_key`."""
    return _join_by_key(
        docs,
        broadcast_if_small(keys.select(*DOC_KEY_COLUMNS)),
        unique_name("keys"),
        "left_semi",
    )


def _join_by_key(
    docs: DataFrame, right_df: DataFrame, struct_col: str, how: str
) -> DataFrame:
    # Precompute the join key so the text is shuffled only if it is needed downstream.
    key_col = unique_name("key")
    keyed_docs = docs.withColumn(key_col, struct(*key_columns()))
    conditions = [col(key_col)[key] == col(struct_col)[key] for key in DOC_KEY_COLUMNS]
    return keyed_docs.join(
        right_df.select(struct("*").alias(struct_col)), conditions, how
    ).drop(key_col)
