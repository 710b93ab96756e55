"""Classify document quality by perplexity under a trusted-text model, with per-language cutoffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, log10, xxhash64

from ordertally.llm.documents import text_or_empty
from ordertally.llm.kneser_ney import ORDER, NgramModel, perplexities, train_ngrams
from ordertally.llm.staging import keep
from ordertally.operators.joins import broadcast_if_small, join_lookup

MAX_TRUSTED_DOCS = 4_000
KEEP_QUANTILE = 0.9

# Quantiles use all documents, with perplexities rounded up to this many bins per power of ten.
STEPS_PER_DECADE = 1_000


def train_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    max_trusted_docs: int | None = MAX_TRUSTED_DOCS,
) -> NgramModel:
    """Train an n-gram model on the full text of documents whose ``doc_id`` is in ``trusted_ids``.

    ``max_trusted_docs`` caps the sample, selecting the ids with the lowest hashes; None disables
    the cap. Null ids are dropped. Texts are deduplicated because duplicates would distort the
    counts used to estimate the discounts.
    """
    ids = trusted_ids.select("doc_id").dropna().distinct()
    if max_trusted_docs is not None:
        ids = ids.orderBy(xxhash64("doc_id")).limit(max_trusted_docs)
    ids = keep(ids, "trusted_ids")
    trusted_docs = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return train_ngrams(trusted_docs.select(text_or_empty()).distinct(), order)


def classify_quality(
    docs: DataFrame, model: NgramModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Flag each document for keeping based on its language's perplexity threshold.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` per row.

    The threshold is the ``keep_quantile`` of the language's perplexities. It is inclusive, so tied
    rows get the same result. A null ``lang`` forms its own group. Null text is scored as empty;
    rows without words are never kept and don't affect the threshold, which is null for a language
    that has only such rows.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    scored = perplexities(docs, model, ["doc_id", "lang"]).withColumns(
        {
            # Wrap in an array to make the join key null-safe.
            "language": array("lang"),
            "step": ceil(F.round(log10("perplexity") * STEPS_PER_DECADE, 6)),
        }
    )
    has_words = col("n_tokens") > 1
    # Tasks shuffle only histograms of the bins, which stay small even when languages are skewed.
    quantile = expr(f"percentile_disc({keep_quantile}D) WITHIN GROUP (ORDER BY step)")
    lang_quantiles = (
        scored.filter(has_words).groupBy("language").agg(quantile.alias("last_step"))
    )
    thresholds = keep(lang_quantiles, "quality_thresholds")
    return join_lookup(
        scored, thresholds, ["language"], thresholds.count(), "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        F.pow(10.0, col("last_step") / STEPS_PER_DECADE).alias("threshold"),
        (has_words & (col("step") <= col("last_step"))).alias("keep"),
    )
