"""Corpus-level reports, one per operator, each with the signature ``(spark, data_dir)``.

``data_dir`` contains ``<name>.parquet`` for the tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding). Long outputs are reported as SHA-256 digests so that runs can be compared.
A ``*_SQL`` constant next to a report is the equivalent DuckDB query, assuming unique ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ordertally.llm.decontamination import find_contamination
from ordertally.llm.embedding_dedup import embedding_groups
from ordertally.llm.language import identify_language, train_language_model
from ordertally.llm.licenses import scan_licenses
from ordertally.llm.likelihood import score_likelihood
from ordertally.llm.pieces import encode_documents, load_piece_model
from ordertally.llm.pii import find_pii
from ordertally.llm.quality import classify_quality, train_quality_model
from ordertally.llm.simhash import simhash_groups
from ordertally.llm.substrings import remove_duplicate_substrings

BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and keep flag, training on high-quality, non-toxic text."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return classify_quality(docs, train_quality_model(docs, trusted_ids))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for `BASE_PII_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        _sha256(_format_spans(filter_spans(*BASE_PII_KINDS), "kind")).alias(
            "base_sha256"
        ),
        _format_spans(col("pii_spans"), "kind").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in duplicate passages and a digest of the retained text."""
    deduped = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
starts AS (
    SELECT *, row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
              AND place + 19 <= size AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a hidden Markov model, with a 20% holdout."""
    scored = score_likelihood(
        read_table(spark, data_dir, "documents"), _in_fold(1, of=5)
    )
    return scored.withColumnRenamed("unigram_score", "base_score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most restrictive license and the spans of all its license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "terms",
        "coverage",
        size("notices").cast("long").alias("n_notices"),
        _format_spans(col("notices"), "license").alias("notices"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count and whether it is its group's canonical vector."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predicted = identify_language(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predicted.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark word overlap, matched items and contamination flag."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
starts AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, item_id, least(len(list), 13) AS size, unnest(list) AS word,
                 generate_subscripts(list, 1) AS place FROM texts)),
windows AS (SELECT item_id, size, ahead FROM starts WHERE doc_id IS NULL AND len(ahead) = size),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, sizes.size, ahead[:sizes.size] AS ahead
          FROM starts, (SELECT DISTINCT size FROM windows) sizes WHERE doc_id IS NOT NULL)
    JOIN windows USING (size, ahead))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(list) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, load_piece_model(), decode=True).select(
        "doc_id", *token_summary()
    )


REPORTS = (
    quality_verdicts,
    personal_data,
    repeated_passages,
    text_likelihoods,
    license_notices,
    near_duplicate_texts,
    near_duplicate_embeddings,
    predicted_languages,
    benchmark_overlap,
    token_digests,
)


def token_summary() -> list[Column]:
    """Build ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def _in_fold(fold_index: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold_index`` among ``of`` folds. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold_index)


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span[label_field], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
