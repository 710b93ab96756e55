import random
from collections import Counter, defaultdict
from math import ceil, log10

import pytest

from ordertally.llm import kneser_ney, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


class ReferenceKneserNey:
    """In-memory reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *kneser_ney.discounts([count_of_counts[n] for n in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ["begin"] * (self.order - 1) + split_words(text) + ["end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        total_discount = sum(discounts[min(n, 3)] for n in followers.values())
        return (count - discounts[min(count, 3)] + total_discount * backoff_prob) / sum(
            followers.values()
        )

    def perplexity(self, text: str | None) -> float:
        log_probs = [log10(self.probability(ngram)) for ngram in self.grams(text)]
        return 10 ** (-sum(log_probs) / len(log_probs))


def test_discounts_match_published_formula():
    assert kneser_ney.discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert kneser_ney.discounts([60, 20, 0, 0]) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.discounts([60, 1, 50, 1]) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 3, 4])
def test_distributed_perplexity_matches_reference(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, "ka lo mi") for seed in range(40)),
    ]
    texts = [
        *train_texts[:15],
        *(generate_text(seed, 60, "ka lo mi tu") for seed in range(100, 110)),
    ]
    reference = ReferenceKneserNey(train_texts, order)
    context = reference.grams(train_texts[-1])[9][:-1]
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = kneser_ney.train_ngrams(documents(spark, enumerate(train_texts)), order)
    assert model.grams.select("hot").distinct().count() == 2
    scored = collect_by_id(
        kneser_ney.perplexities(documents(spark, enumerate(texts)), model, ["doc_id"])
    )
    for doc_id, text in enumerate(texts):
        assert scored[doc_id].n_tokens == len(split_words(text)) + 1
        assert scored[doc_id].perplexity == pytest.approx(reference.perplexity(text))


def test_each_language_has_its_own_threshold(spark):
    syllables = {"aa": "ka lo mi", "bb": "ka lo mi sch ein", None: "ka lo mi tu"}
    languages = enumerate([*syllables] * 40)
    rows = [(i, generate_text(i, 100, syllables[lang]), lang) for i, lang in languages]
    # Synthetic low-quality text.
    low_quality_text = " ".join(
        f"{random.Random(seed).random()}$$$" for seed in range(50)
    )
    edge_case_rows = [
        (200, low_quality_text, "aa"),
        (201, None, "aa"),
        (202, "", "empty"),
    ]
    docs = documents(
        spark,
        [
            *rows,
            *edge_case_rows,
            (203, generate_text(999, 200_000, "ka lo mi"), "long"),
        ],
    )
    trusted = docs.filter("lang = 'aa' AND doc_id < 200")
    result = quality.classify_quality(
        docs, quality.train_quality_model(docs, trusted, 2, 20), 0.75
    )
    classified = collect_by_id(result)
    assert [classified[doc_id].keep for doc_id in range(200, 204)] == [
        False,
        False,
        False,
        True,
    ]
    assert classified[202].threshold is None
    for lang in syllables:
        lang_rows = [
            row for row in classified.values() if row.lang == lang and row.n_tokens > 1
        ]
        quantile = sorted(row.perplexity for row in lang_rows)[
            ceil(0.75 * len(lang_rows)) - 1
        ]
        for row in lang_rows:
            assert quantile <= row.threshold <= quantile * 1.003
            assert row.keep == (row.perplexity <= row.threshold)
