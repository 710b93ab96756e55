import re

import pytest

from ordertally.llm import decontamination
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PASSAGE = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (9, PASSAGE),
    (10, " ".join(PASSAGE.split()[5:20])),
    (10, "Short, item É!"),
    (10, "Short, item É!"),
    (11, "solo"),
    (None, "nameless item"),
    (12, "?!"),
    (13, None),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    PASSAGE.upper().replace(" ", " -_"),
    " ".join(PASSAGE.split()[:12]),
    f"{generate_text(2, 100_000)} {PASSAGE}",
    "short ITEM É. short item é short item",
    "nameless item",
    "solo " + generate_text(3, 19),
    "solo " + generate_text(3, 20),
    "solo " * 5000,
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None) -> tuple:
    words = split(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    sorted_item_ids = sorted(map(str, matched_item_ids - {None}))
    return (
        len(words),
        sorted(matched_positions),
        sorted_item_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "broadcast_windows", [decontamination.MAX_BROADCAST_WINDOWS, 10]
)
def test_contamination_matches_brute_force_in_single_or_multiple_passes(
    spark, items, broadcast_windows
):
    docs_df = documents(
        spark, [(None if i % 2 else 1, text) for i, text in enumerate(TEXTS * 2)]
    )
    result_df = decontamination.find_contamination(
        docs_df, items, broadcast_windows=broadcast_windows
    )
    rows = result_df.select(
        "text", "n_words", "hit_words", "item_ids", "contaminated"
    ).collect()
    assert len(rows) == 2 * len(TEXTS)
    for text, *metrics in rows:
        assert tuple(metrics) == brute_force_contamination(text)


def test_drop_contaminated_keeps_only_clean_rows(spark, items):
    clean_df = decontamination.drop_contaminated(
        documents(spark, enumerate(TEXTS)), items
    )
    assert set(collect_by_id(clean_df)) == {
        doc_id
        for doc_id, text in enumerate(TEXTS)
        if not brute_force_contamination(text)[-1]
    }


def test_remove_contaminated_spans_removes_only_matched_words(spark, items):
    texts = [f"  Before: {PASSAGE.title()}!\nAfter  É.", "SOLO", "clean,  text", None]
    cleaned_by_id = collect_by_id(
        decontamination.remove_contaminated_spans(
            documents(spark, enumerate(texts)), items
        )
    )
    assert [cleaned_by_id[doc_id].text for doc_id in range(4)] == [
        "  Before: After  É.",
        "",
        *texts[2:],
    ]
