"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) as a sharded table.

The model is stored so that a text's log probability is a plain sum over its n-grams. Each n-gram
contributes the log ratio of its last token's probability to the back-off estimate, plus its own
back-off weight as the context of the next token. Shards of the table can therefore be joined
independently, and no task needs the whole model or a document's n-grams in order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from ordertally.llm.batches import map_arrays, slice_batches, with_arrow_columns
from ordertally.llm.documents import text_or_empty
from ordertally.llm.staging import keep, steps
from ordertally.llm.words import Words

ORDER = 3

# Maximum number of frequent n-grams per order that are replicated to all tasks to avoid join skew.
MAX_HOT_NGRAMS = 1 << 20

# Most higher-order n-grams in unseen text are not in any shard. A fixed-size blocked Bloom filter
# of the shard keys (three bits per key in one 64-bit cell) drops nearly all of them before the
# shuffle.
SKETCH_CELLS = 1 << 21
_SKETCH_SHIFTS = (40, 48, 56)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Arbitrary sentinel hashes for the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_HASH_ROTATION_BITS = 21


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram language model.

    ``grams`` holds each n-gram's hash (``gram``), its log10 ``weight`` and its ``hot`` flag.
    ``floor`` is the log10 probability of an out-of-vocabulary word, the baseline for every token.
    """

    order: int
    floor: float
    grams: DataFrame


def train_ngrams(texts: DataFrame, order: int = ORDER) -> NgramModel:
    """Train an n-gram model on the ``text`` column.

    Texts are tokenised on ASCII whitespace without normalisation, and an EOS token is appended.
    Null texts are treated as empty, and duplicate rows are counted each time. With no input rows,
    the model assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    word_cols = [f"word_{lag}" for lag in reversed(range(order))]

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            tokens, starts = _hash_tokens(batch["text"])
            columns = [tokens]
            while len(columns) < order:
                columns.insert(0, _lag_tokens(columns[0], starts))
            yield [np.delete(column, starts).view(np.int64) for column in columns]

    with steps(texts.sparkSession, "ngram_counts") as scratch:
        schema = ", ".join(f"{word_col} long" for word_col in word_cols)
        raw_counts = (
            map_arrays(texts.select(text_or_empty()), schema, extract_ngrams)
            .groupBy(*word_cols)
            .count()
        )
        # For lower orders, `count` is the continuation count (number of distinct preceding words).
        counts = [scratch.store(raw_counts.withColumn("seen", col("count")))]
        for suffix_start in range(1, order):
            by_suffix = counts[0].groupBy(*word_cols[suffix_start:])
            aggregates = F.count("*").alias("count"), F.sum("seen").alias("seen")
            counts.insert(0, scratch.store(by_suffix.agg(*aggregates)))
        vocab_size, n_tokens = (
            counts[0].agg(F.count("*"), F.sum("seen")).fillna(0).first()
        )

        uniform_prob, lower_order, weights = 1 / (vocab_size + 1), None, []
        for n, order_counts in enumerate(counts, start=1):
            grams, contexts = _discount_counts(order_counts, word_cols[-n:])
            contexts = scratch.store(contexts)
            if lower_order is None:
                total, backoff = contexts.select("total", "backoff").first() or (1, 1.0)
                floor = log10(backoff * uniform_prob)
                constants = {"total": total, "backoff": backoff, "lower": uniform_prob}
                grams = grams.withColumns(
                    {name: lit(x) for name, x in constants.items()}
                )
            else:
                grams = grams.join(contexts.drop("seen"), "context").join(
                    lower_order, "suffix"
                )
                weights.append(contexts.selectExpr("context", "log10(backoff)", "seen"))
            backoff_prob = col("backoff") * col("lower")
            prob = col("discounted") / col("total") + backoff_prob
            log_ratio = F.log10(prob / backoff_prob).alias("weight")
            current_order = scratch.store(
                grams.select("gram", log_ratio, "seen", prob.alias("lower"))
            )
            weights.insert(0, current_order.drop("lower"))
            lower_order = current_order.select(col("gram").alias("suffix"), "lower")

        is_hot = F.max("seen") >= max(2, n_tokens // MAX_HOT_NGRAMS + 1)
        by_gram = reduce(DataFrame.union, weights).groupBy("gram")
        grams = by_gram.agg(F.sum("weight").alias("weight"), is_hot.alias("hot"))
        return NgramModel(order, floor, keep(grams, "ngram_model"))


def perplexities(
    docs: DataFrame, model: NgramModel, columns: Sequence[str], waves: int = 3
) -> DataFrame:
    """Return each row's ``columns`` with ``n_tokens`` (words plus EOS) and ``perplexity``.

    A null text is treated as empty and scored on EOS alone. Hot n-grams are looked up map-side,
    and the rest are shuffled to the model shard that may contain them. That join runs in ``waves``
    sequential batches of documents, so only one batch's shuffle data is on disk at a time.
    """
    with steps(docs.sparkSession, "ngram_scores") as scratch:
        shards = model.grams.where(~col("hot"))
        hot = model.grams.where("hot").toArrow()
        scorer = _LocalScorer(
            model.order,
            hot["gram"].to_numpy(),
            hot["weight"].to_numpy(),
            _build_sketch(shards),
        )
        texts = docs.select(struct(*columns).alias("carried"), text_or_empty())
        schema = "n_tokens long, hot_sum double, grams array<long>"
        local_scores = with_arrow_columns(texts, ["text"], schema, scorer.read).drop(
            "text"
        )
        rows = scratch.store(
            local_scores.withColumn("row", monotonically_increasing_id())
        )
        batches = (
            rows.where(col("row") % waves == batch_id) for batch_id in range(waves)
        )
        batch_sums = [
            scratch.store(_sum_shard_weights(batch, shards)) for batch in batches
        ]
        shard_sums = reduce(DataFrame.union, batch_sums)
        weight_sum = col("hot_sum") + coalesce("shard_sum", lit(0.0))
        perplexity = F.pow(10.0, -model.floor - weight_sum / col("n_tokens")).alias(
            "perplexity"
        )
        scored = rows.join(shard_sums, "row", "left").select(
            "carried.*", "n_tokens", perplexity
        )
        return keep(scored, "perplexities")


@dataclass(frozen=True)
class _LocalScorer:
    """Map-side scorer that sums hot n-gram weights and selects candidates for the shard join."""

    order: int
    hot_grams: np.ndarray
    hot_weights: np.ndarray
    sketch: np.ndarray

    @cached_property
    def _hot_index(self) -> pd.Index:
        return pd.Index(self.hot_grams)

    def read(self, texts: pa.Array) -> tuple:
        """Return each text's token count, hot n-gram weight sum and n-grams to find in shards."""
        tokens, starts = _hash_tokens(texts)
        by_order = [tokens]
        while len(by_order) < self.order:
            context = _lag_tokens(by_order[-1], starts)
            by_order.append(
                (context << _HASH_ROTATION_BITS | context >> 64 - _HASH_ROTATION_BITS)
                ^ tokens
            )
        grams = np.stack(by_order, axis=1).ravel().view(np.int64)
        bounds = np.append(starts, len(tokens))

        hot_indices = self._hot_index.get_indexer(grams)
        weights = np.append(self.hot_weights, 0.0)[hot_indices]
        misses = np.flatnonzero(hot_indices < 0)
        keys = grams[misses]
        masks = reduce(
            np.bitwise_or, (1 << (keys >> shift & 63) for shift in _SKETCH_SHIFTS)
        )
        candidates = misses[self.sketch[keys & SKETCH_CELLS - 1] & masks == masks]
        join_keys = pa.ListArray.from_arrays(
            candidates.searchsorted(bounds * self.order), grams[candidates]
        )
        return (
            np.diff(bounds) - 1,
            np.add.reduceat(weights, starts * self.order),
            join_keys,
        )


def _sum_shard_weights(rows: DataFrame, shards: DataFrame) -> DataFrame:
    candidates = rows.select("row", explode("grams").alias("gram"))
    return (
        candidates.join(shards, "gram")
        .groupBy("row")
        .agg(F.sum("weight").alias("shard_sum"))
    )


def _build_sketch(shards: DataFrame) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(gram >> {shift} & 63))" for shift in _SKETCH_SHIFTS
    )
    cell = col("gram").bitwiseAND(SKETCH_CELLS - 1).alias("cell")
    cell_masks = (
        shards.groupBy(cell).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    )
    sketch = np.zeros(SKETCH_CELLS, np.int64)
    sketch[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return sketch


def _discount_counts(
    counts: DataFrame, word_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return one order's n-grams with ``discounted`` counts and its contexts with ``backoff``."""
    counts_of_counts = dict(
        counts.where("count <= 4").groupBy("count").agg(F.count("*")).collect()
    )
    amounts = discounts([counts_of_counts.get(count, 0) for count in (1, 2, 3, 4)])
    discount = element_at(lit(list(amounts)), least("count", lit(3)).cast("int"))
    grams = counts.select(
        _ngram_hash(word_cols).alias("gram"),
        _ngram_hash(word_cols[:-1]).alias("context"),
        _ngram_hash(word_cols[1:]).alias("suffix"),
        (col("count") - discount).alias("discounted"),
        "seen",
    )
    contexts = counts.groupBy(_ngram_hash(word_cols[:-1]).alias("context")).agg(
        F.sum("count").alias("total"),
        (F.sum(discount) / F.sum("count")).alias("backoff"),
        F.sum("seen").alias("seen"),
    )
    return grams, contexts


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _ngram_hash(word_cols: Sequence[str]) -> Column:
    """Return the hash of an n-gram. This must match the hash that `_LocalScorer` computes."""
    gram = lit(0).cast("long")
    for word_col in word_cols:
        rotated = shiftleft(gram, _HASH_ROTATION_BITS).bitwiseOR(
            shiftrightunsigned(gram, 64 - _HASH_ROTATION_BITS)
        )
        gram = rotated.bitwiseXOR(col(word_col))
    return gram


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts, including BOS and EOS, and the index of each BOS."""
    words = Words.of(texts)
    sentinels = np.tile([_BEGIN, _END], len(texts))
    tokens = np.insert(words.hashes(), np.repeat(words.bounds, 2)[1:-1], sentinels)
    return tokens, words.bounds[:-1] + 2 * np.arange(len(texts))


def _lag_tokens(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one token within each text, padding with the value at its BOS position."""
    lagged = np.roll(values, 1)
    lagged[starts] = values[starts]
    return lagged
