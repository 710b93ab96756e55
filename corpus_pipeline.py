"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns and
pass extra columns through unchanged. Every stage reads texts without truncation, returns an empty
DataFrame for empty input, and preserves nulls in the columns it doesn't use. Duplicate rows are
kept or dropped together, except in `deduplicate`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordertally.llm.decontamination import drop_contaminated
from ordertally.llm.language import filter_by_language, train_language_model
from ordertally.llm.pieces import encode_documents, load_piece_model
from ordertally.llm.pii import mask_pii
from ordertally.llm.reports import read_table, token_summary
from ordertally.llm.simhash import drop_near_duplicates
from ordertally.llm.staging import keep, steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages.

    Texts that are null, empty or contain no letters are dropped. If no row has a label, all rows
    are dropped. A null ``lang`` is filled with the predicted language.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last, and ties are broken by content hash. Null and empty texts are treated as
    duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every text and recompute ``n_chars``. Null texts stay null."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as token ``ids``, with token and text digests. Null texts have no tokens."""
    encoded = encode_documents(docs, load_piece_model(), decode=True)
    return encoded.select("doc_id", *token_summary(), "lang", "source", "ids")


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask_personal_data),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with steps(spark, "corpus_stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), "corpus")
