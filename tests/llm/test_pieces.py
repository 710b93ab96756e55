import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ordertally.llm import pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = pieces.load_piece_model()
ENCODER = pieces.Encoder(MODEL)
DECODER = pieces.Decoder(MODEL)

FRAGMENTS = (
    st.integers(0, len(MODEL.pieces) - 1).map(MODEL.pieces.__getitem__)
    | st.text(max_size=3)
    | st.builds(str.__mul__, st.sampled_from(" ▁-=.a\r\n0"), st.integers(1, 70))
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(
        map(REFERENCE_TOKENIZER.encode, texts)
    )


def test_encoding_matches_sentencepiece_for_all_pieces_and_repeated_spaces():
    texts = [f"\n{piece}" for piece in MODEL.pieces]
    texts += [
        " " * count + suffix for count in range(100) for suffix in ("", "the", "\n")
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 28705])),
        min_size=1,
    )
)
def test_decoding_matches_sentencepiece(id_lists):
    decoded = DECODER.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(REFERENCE_TOKENIZER.decode, id_lists))


def test_document_round_trip_matches_sentencepiece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> ▁literal </s>",
        generate_text(1, 50_000).replace(" ", ""),
        generate_text(2, 500_000),
    ]
    encoded = pieces.encode_documents(
        documents(spark, enumerate(texts)), MODEL, decode=True
    )
    for row in encoded.collect():
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "")
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_decodes_nulls_as_empty_and_out_of_range_ids_as_unknown(spark):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    rows = enumerate([None, [], [None, *word_ids], [*word_ids, -1, 10**6]])
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    decoded = collect_by_id(pieces.decode_documents(encoded, MODEL))
    expected = ["", "", "word", REFERENCE_TOKENIZER.decode([*word_ids, 0, 0])]
    assert [decoded[doc_id].decoded for doc_id in range(4)] == expected


def test_rejects_model_with_normalisation_enabled(tmp_path):
    model_proto = ModelProto.FromString(MODEL_PATH.read_bytes())
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="no plain BPE"):
        pieces.load_piece_model(tmp_path / "changed.model")
