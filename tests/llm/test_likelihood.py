from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ordertally.llm import hmm, likelihood
from ordertally.llm.likelihood import score_likelihood
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def pack_sequences(sequences: list[list[int]]) -> list[bytes]:
    return [np.array(sequence, hmm.SYMBOL).tobytes() for sequence in sequences]


@pytest.mark.parametrize("segment", [1, 2, 3, 1024])
def test_forward_backward_matches_sum_over_all_paths(monkeypatch, segment):
    monkeypatch.setattr(hmm, "SEGMENT", segment)
    dirichlet = np.random.default_rng(0).dirichlet
    model = hmm.Hmm(dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T)
    sequences = [[2, 0], [1], [3, 3, 0, 1, 2, 2, 1], [0, 1, 2, 3]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for sequence in sequences:
        weights = {
            path: model.start[path[0]]
            * prod(model.transition[state_pair] for state_pair in pairwise(path))
            * model.emission[sequence, path].prod()
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(weights.values()))
        for path, weight in weights.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, [*path, *path]), weight / likelihoods[-1])
    batch = pa.array(pack_sequences(sequences))
    assert model.log10_likelihoods(batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(batch) == pytest.approx(counts)


def test_training_increases_likelihood_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sequences = pack_sequences(
        [rng.integers(0, 3, 40) + 3 * (i % 2) for i in range(30)]
    )
    df = spark.createDataFrame(zip(sequences), "symbols binary")
    frequencies = np.full(6, 1 / 6)
    models = [
        hmm.train_hmm(df.coalesce(1), frequencies, 2, iterations)
        for iterations in (0, 1, 2)
    ]
    scores = [model.log10_likelihoods(pa.array(sequences)).sum() for model in models]
    assert scores[0] < scores[1] < scores[2]
    repartitioned_model = hmm.train_hmm(df.repartition(4), frequencies, 2, 2)
    assert repartitioned_model.emission == pytest.approx(models[2].emission)
    assert repartitioned_model.emission.sum(axis=0) == pytest.approx(1)


def test_counts_are_exact_and_single_state_hmm_matches_unigram_model(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150) for seed in range(30)),
        generate_text(99, 20_000),
    ]
    tokens = [[*split_words(text, lower=True), "end"] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 3
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = documents(spark, enumerate(texts))
    rows = collect_by_id(
        score_likelihood(docs, col("doc_id") % 3 == 0, states=1, iterations=1)
    )
    for doc_id, doc_tokens in enumerate(tokens):
        n_known = sum(token in counts for token in doc_tokens)
        assert rows[doc_id][:5] == (
            doc_id,
            doc_id % 3 == 0,
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        unigram_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        assert rows[doc_id].unigram_score == pytest.approx(unigram_score)
        assert rows[doc_id].score == pytest.approx(unigram_score, rel=0.03)


def test_hmm_outperforms_unigram_model_on_short_and_long_held_out_text(spark):
    syllable_sets = ["ka lo mi", "sch ein ü"]
    rows = [(i, generate_text(i, 200, syllable_sets[i % 2])) for i in range(60)]
    docs = documents(spark, [*rows, (60, generate_text(60, 300_000, syllable_sets[0]))])
    for row in score_likelihood(docs, col("doc_id") >= 50).filter("held_out").collect():
        assert row.unigram_score < row.score < 0


def test_word_at_min_count_stays_in_vocabulary_of_large_corpus(spark, monkeypatch):
    vocab_sizes = []

    def spy_train_hmm(sequences, frequencies, *args):
        vocab_sizes.append(len(frequencies))
        return hmm.train_hmm(sequences, frequencies, *args)

    monkeypatch.setattr(likelihood, "train_hmm", spy_train_hmm)
    filler = spark.range(1, 1001).selectExpr(
        "id AS doc_id", "repeat('a ', 9000) AS text"
    )
    docs = filler.union(spark.createDataFrame([(0, "eight " * 8 + "seven " * 7)]))
    score_likelihood(docs, states=1, iterations=0)
    # The vocabulary is the shared rare-word symbol, the end token, "a" and "eight".
    assert vocab_sizes == [4]


@pytest.mark.parametrize(
    ("room", "least"), [(7, 8), (6, 8), (5, 9), (4, 10), (3, 10), (2, 21)]
)
def test_count_cutoff_increases_only_until_vocabulary_fits(
    spark, monkeypatch, room, least
):
    monkeypatch.setattr(likelihood, "MAX_SYMBOLS", room)
    counts = spark.createDataFrame(
        enumerate([7, 8, 9, 9, 20, 3 * 10**9]), "token long, count long"
    )
    assert likelihood._find_count_cutoff(counts, 8) == least


def test_empty_training_set_gives_zero_scores(spark):
    (row,) = score_likelihood(
        documents(spark, [(1, "a b")]), lit(True), iterations=1
    ).collect()
    assert row[2:] == pytest.approx((3, 0, 0, 0, 0))
