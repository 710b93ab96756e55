"""Score documents with a hidden Markov language model trained on the same corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from ordertally.llm.batches import map_arrays, slice_batches, with_arrow_columns
from ordertally.llm.documents import text_or_empty
from ordertally.llm.hmm import SYMBOL, train_hmm
from ordertally.llm.staging import keep, steps
from ordertally.llm.words import Words, to_binary_array

NUM_STATES = 8
NUM_ITERATIONS = 4

# Minimum count for a token to get its own emission probabilities. Every task holds the model in
# memory, so the cutoff is raised just enough to keep the vocabulary within `MAX_SYMBOLS`.
MIN_COUNT = 8
MAX_SYMBOLS = 2**20

# Arbitrary sentinel hash for the end-of-sequence (EOS) token.
_EOS_HASH = 0x13198A2E03707344


def score_likelihood(
    docs: DataFrame,
    held_out: Column | None = None,
    states: int = NUM_STATES,
    iterations: int = NUM_ITERATIONS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Train on rows where ``held_out`` is not true, then score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and two log10 probabilities of the full text: ``unigram_score``, from token
    counts with add-0.5 smoothing, and ``score``, from the hidden Markov model.

    States emit frequent tokens directly. Rare tokens and a single unknown token share one symbol,
    whose probability is split in proportion to their smoothed counts. Rare token counts remain in
    a DataFrame and are looked up with a join.

    A null text is treated as empty and contains only EOS. Training rows are not deduplicated. With
    no training data, every token is unknown and both scores are 0.
    """
    if states < 1:
        raise ValueError("a model has at least one state")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = docs.select(text_or_empty(), "doc_id", is_held_out.alias("held_out"))

    with steps(docs.sparkSession, "likelihood") as scratch:
        counts_df = scratch.store(_count_tokens(texts_df.where(~col("held_out"))))
        n_distinct, n_train_tokens = (
            counts_df.agg(F.count("*"), F.sum("count")).fillna(0).first()
        )
        is_frequent = col("count") >= _find_count_cutoff(counts_df, min_count)
        frequent = counts_df.where(is_frequent).toArrow().sort_by("token")
        vocabulary = _Vocabulary(
            frequent["token"].to_numpy(), frequent["count"].to_numpy() + 0.5
        )
        total_mass = n_train_tokens + 0.5 * (n_distinct + 1)
        rare_mass = total_mass - vocabulary.masses.sum()

        schema = "symbols binary, n_tokens long, frequent_sum double, rare array<long>"
        encoded_df = with_arrow_columns(
            texts_df, ["text"], schema, vocabulary.encode
        ).drop("text")
        indexed_df = scratch.store(
            encoded_df.withColumn("row", monotonically_increasing_id())
        )
        frequencies = np.append(rare_mass, vocabulary.masses) / total_mass
        model = train_hmm(
            indexed_df.where(~col("held_out")), frequencies, states, iterations
        )

        rare_sums_df = (
            indexed_df.select("row", explode("rare").alias("token"))
            .join(counts_df.where(~is_frequent), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                expr("sum(log10(count + 0.5D)) AS found_sum"),
            )
        )
        scored_df = with_arrow_columns(
            indexed_df.withColumn("n_rare", size("rare")).drop("rare"),
            ["symbols"],
            "symbol_score double",
            lambda sequences: [model.log10_likelihoods(sequences)],
        )
        n_unknown = col("n_rare") - coalesce("n_found", lit(0))
        rare_sum = coalesce("found_sum", lit(0.0)) + n_unknown * log10(0.5)
        unigram_score = (
            col("frequent_sum") + rare_sum - col("n_tokens") * log10(total_mass)
        )
        result_df = scored_df.join(rare_sums_df, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_tokens") - n_unknown).alias("n_known"),
            lit(n_train_tokens).cast("long").alias("train_tokens"),
            unigram_score.alias("unigram_score"),
            (col("symbol_score") + rare_sum - col("n_rare") * log10(rare_mass)).alias(
                "score"
            ),
        )
        return keep(result_df, "likelihoods")


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens and their add-0.5 smoothed counts. Their symbol IDs start at 1."""

    tokens: np.ndarray
    masses: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def encode(self, texts: pa.Array) -> tuple:
        """Encode texts as sequences of symbol IDs.

        Returns, per text: the symbol IDs, the token count, the sum of log10 smoothed counts for
        frequent tokens, and the hashes of rare tokens.
        """
        tokens, bounds = _hash_tokens(texts)
        symbols = self._index.get_indexer(tokens) + 1
        log_masses = np.append(0.0, np.log10(self.masses))[symbols]
        rare_positions = np.flatnonzero(symbols == 0)
        return (
            to_binary_array(symbols.astype(SYMBOL), bounds),
            np.diff(bounds),
            np.add.reduceat(log_masses, bounds[:-1]),
            pa.ListArray.from_arrays(
                rare_positions.searchsorted(bounds), tokens[rare_positions]
            ),
        )


def _find_count_cutoff(counts_df: DataFrame, min_count: int) -> int:
    """Return the lowest cutoff >= ``min_count`` that keeps the vocabulary within `MAX_SYMBOLS`.

    One symbol is reserved for rare tokens.
    """
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram_df = (
        counts_df.where(col("count") >= min_count).groupBy("count").agg(F.count("*"))
    )
    n_symbols = 1
    for count, n_tokens in sorted(histogram_df.collect(), reverse=True):
        n_symbols += n_tokens
        if n_symbols > MAX_SYMBOLS:
            return count + 1
    return min_count


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            yield np.unique(_hash_tokens(batch["text"])[0], return_counts=True)

    batch_counts_df = map_arrays(
        texts_df.select("text"), "token long, count long", count_per_batch
    )
    return batch_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token hashes and per-text start offsets, ending with the total count."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _EOS_HASH)
    return tokens, words.bounds + np.arange(len(texts) + 1)
