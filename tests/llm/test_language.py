import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertally.llm import language
from tests.llm.corpus import documents, generate_text

SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "sch ü ein ko la", "cc": "да не ко ли ст"}


def make_labelled_docs(docs_per_language: int = 10) -> list[tuple]:
    languages = list(SYLLABLES.items()) * docs_per_language
    return [
        (i, generate_text(i, 200, syllables), lang)
        for i, (lang, syllables) in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, generate_text(0, 99), None),
        (91, None, "null"),
        (92, "123 ...", "digits"),
    ]
    return language.train_language_model(
        documents(spark, make_labelled_docs() + invalid_rows)
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_phrase_count_matches_greedy_parse(sample, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in sample
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    text_bytes = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert language.PhraseAutomaton(sample.encode()).count_phrases(
        text_bytes
    ).tolist() == [n_phrases]


def test_normalises_each_text_independently():
    blocks, text_indices = language.normalised_blocks(
        pa.array(["Ab,  1É", "", "c" * 600])
    )
    assert text_indices.tolist() == [0, 1, 2, 2]
    assert [block.tobytes().rstrip(b"\0").decode() for block in blocks[:2]] == [
        " ab é ",
        " ",
    ]


def test_predictions_use_full_text_and_ignore_other_columns(spark, model):
    expected = {
        generate_text(99, 30, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    expected[
        generate_text(1, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["bb"])
    ] = "bb"
    expected |= dict.fromkeys([None, "", "12 ?! 😀 ²"], "und")
    docs = documents(spark, [(None, text, "cc") for text in expected])
    rows = language.identify_language(docs, model).collect()
    assert {row.text: row.lang_pred for row in rows} == expected
    for row in rows:
        assert (
            row.lang_score == 0 if row.lang_pred == "und" else 0.5 < row.lang_score <= 1
        )


def test_filter_rejects_unknown_scripts_and_fills_null_labels(spark, model):
    rows = [
        (1, generate_text(77, 40, SYLLABLES["bb"]), None),
        (2, "漢字かな交じり文", "aa"),
        (3, None, "aa"),
    ]
    filtered = language.filter_by_language(documents(spark, rows), model)
    assert [(row.doc_id, row.lang) for row in filtered.collect()] == [(1, "bb")]
    assert language.filter_by_language(
        documents(spark, rows), model, languages=["aa"]
    ).isEmpty()


def test_filter_adds_missing_lang_column(spark, model):
    docs = documents(spark, [(1, generate_text(77, 40, SYLLABLES["bb"]))]).select(
        "doc_id", "text"
    )
    assert language.filter_by_language(docs, model).drop("text").collect() == [
        (1, "bb")
    ]


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark, model):
    assert list(model.samples) == list(SYLLABLES)
    small_model = language.train_language_model(
        documents(spark, make_labelled_docs()), 2048
    )
    assert small_model == language.train_language_model(
        documents(spark, make_labelled_docs()[::-1] * 3, 5), 2048
    )
    assert all(
        len(text.replace(b"\0", b"")) <= 2048 for text in small_model.samples.values()
    )
    with pytest.raises(ValueError, match="lower sample_bytes"):
        language.train_language_model(
            documents(spark, make_labelled_docs()), language.MAX_MODEL_BYTES
        )


def test_predicts_first_language_on_tie_and_und_for_empty_model():
    tied_model = language.LanguageModel({"aa": b" kalo ", "bb": b" kalo "})
    assert tied_model.predict(pa.array(["kalo"]))[0].tolist() == ["aa"]
    assert language.LanguageModel({}).predict(pa.array(["kalo"]))[0].tolist() == ["und"]
