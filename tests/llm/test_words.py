import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertally.llm import batches
from ordertally.llm.words import Words
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=2))
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(pa.array(texts, pa.string()).slice(1))
    expected = [split_words(text) for text in texts[1:]]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert words.joined(np.arange(len(all_words))).to_pylist() == list(
        map(b" ".join, expected)
    )
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_slice_batches_bounds_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    texts = ["abcd", None, "efgh", "ijkl", "m" * 50, "", "n"]
    slices = batches.slice_batches([pa.record_batch({"text": texts})])
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:4],
        texts[4:5],
        texts[5:],
    ]


def test_align_batches_keeps_equal_keys_in_one_batch():
    input_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3], [3])
    ]
    aligned_batches = batches.align_batches_by_key(input_batches, "key")
    assert [batch["key"].to_pylist() for batch in aligned_batches] == [
        [1],
        [2, 2, 2],
        [3, 3, 3],
    ]
