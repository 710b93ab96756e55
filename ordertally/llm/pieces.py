"""Encode and decode text with a SentencePiece model of the merge (BPE) type.

A sequence of pieces is the encoding of its text exactly if every two neighbours are compatible:
merging their joined text gives the same two pieces again. So each prefix of a text has one possible
last piece, the one that is compatible with the last piece of the prefix before it. An Aho-Corasick
automaton proposes the pieces that end at each position, a table keeps the one that fits, and the
ids are read from the table backwards.
"""

import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ordertally.llm.batches import lengths_to_offsets, with_arrow_columns
from ordertally.llm.documents import text_or_empty
from ordertally.llm.words import to_binary_array, flatten_to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# How many words, and how many pairs of pieces, a task remembers the result for.
CACHE_SIZE = 1 << 18

_SPACE_MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = map(
    ModelProto.SentencePiece.Type.Value, ("NORMAL", "UNKNOWN", "CONTROL", "BYTE")
)
# Each byte that is no valid UTF-8 becomes a replacement character of its own.
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary, by id, with plain spaces in its pieces. It travels with the tasks."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    prefix: str
    unknown_text: str


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Read a model file, by default `DEFAULT_MODEL` in the folder that ``TOKENIZER_DIR`` names.

    The model must fall back to bytes, leave text unnormalised and have no user-defined pieces.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(path.read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    kinds = [piece.type for piece in model.pieces]
    if (
        trainer.model_type != TrainerSpec.BPE
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or not normaliser.escape_whitespaces
        or not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
    ):
        raise ValueError(f"{path} is no plain BPE model with byte fallback")
    return PieceModel(
        pieces=[piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces],
        scores=[piece.score for piece in model.pieces],
        kinds=kinds,
        prefix=" " if normaliser.add_dummy_prefix else "",
        unknown_text=trainer.unk_surface,
    )


def encode_documents(
    docs: DataFrame, model: PieceModel, *, decode: bool = False
) -> DataFrame:
    """Add ``ids``, the encoding of the whole ``text`` without begin or end ids.

    With ``decode``, also add what `decode_documents` makes of them, in the same pass. A null or
    empty text has no ids. Of merges with equal scores the leftmost comes first. Nothing is
    shuffled, and time is linear in the text even if it has no spaces.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if decode else [ids]

    fields = "ids array<int>, decoded string" if decode else "ids array<int>"
    return with_arrow_columns(docs, [text_or_empty()], fields, encode)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``ids``.

    Null lists and null ids give no text. An id outside the vocabulary reads as the unknown piece.
    """
    decoder = Decoder(model)
    return with_arrow_columns(
        encoded, ["ids"], "decoded string", lambda ids: [decoder.decode(ids)]
    )


class Encoder:
    """Encodes batches of texts. Its tables are built at first use, inside the task."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: pa.Array) -> pa.Array:
        """Cut texts wherever no piece can reach across, and encode each distinct segment once."""
        spaced = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(spaced, ""), "", self._model.prefix)
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(prefixes, spaced, "")
        )
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = self._can_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)

        segments = to_binary_array(data, cuts).dictionary_encode()
        encodings = list(map(self._table.encode, segments.dictionary.to_pylist()))
        ids = pa.array(encodings, pa.list_(pa.int32())).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(cuts.searchsorted(offsets)), ids.values
        )

    @cached_property
    def _table(self) -> "PrefixTable":
        return PrefixTable(self._model)

    @cached_property
    def _can_cut(self) -> np.ndarray:
        """For two bytes: whether the second starts a character, and no piece holds the two."""
        allowed = np.ones((256, 256), bool)
        allowed[:, 0x80:0xC0] = False
        joined = {
            pair for piece in self._table.ids for pair in pairwise(piece.encode())
        }
        for first, second in joined:
            allowed[first, second] = False
        return allowed.ravel()


class PrefixTable:
    """Encodes one segment by the last piece of each of its prefixes."""

    def __init__(self, model: PieceModel):
        numbered = list(enumerate(zip(model.pieces, model.kinds, strict=True)))
        self.ids = {
            piece: number for number, (piece, kind) in numbered if kind == _NORMAL
        }
        self._scores = {
            piece: model.scores[number] for piece, number in self.ids.items()
        }
        self._byte_ids = {
            _parse_byte_piece(piece): number
            for number, (piece, kind) in numbered
            if kind == _BYTE
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self.encode = lru_cache(CACHE_SIZE)(self._encode)
        self._fits = lru_cache(CACHE_SIZE)(self._compatible)
        self._history = lru_cache(CACHE_SIZE)(self._merge_history)

    def _encode(self, segment: bytes) -> tuple[int, ...]:
        text = segment.decode()
        # Where no longer piece fits, a prefix ends in its last character.
        last, settled, fits = list(text), -1, self._fits
        for end, (piece, length) in self._automaton.iter(text):
            if end != settled and fits(
                last[end - length] if end >= length else None, piece
            ):
                last[end], settled = piece, end

        ids, end = [], len(text)
        while end:
            piece = last[end - 1]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return tuple(reversed(ids))

    def _compatible(self, left: str | None, right: str) -> bool:
        """Replay the merges of both pieces, and see whether one across their border comes first."""
        right_steps = self._history(right)
        if left is None or right_steps is None:
            return right_steps is not None
        left_steps = self._history(left)
        at_left = 0
        at_right = 0
        while True:
            left_score, _, before = left_steps[at_left]
            right_score, after, _ = right_steps[at_right]
            across = self._scores.get(before + after, -inf)
            if across > left_score and across >= right_score:
                return False
            if right_score > left_score:
                at_right += 1
            elif left_score > -inf:
                at_left += 1
            else:
                return True

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece grows from its characters; None if merging never arrives at it.

        Each step has the score of the next merge, and the first and last symbol before it.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best = max(scores)
            if best == -inf:
                return None
            history.append((best, symbols[0], symbols[-1]))
            place = scores.index(best)
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
        return [*history, (-inf, piece, piece)]


class Decoder:
    """Decodes batches of id lists. Its tables are built at first use, inside the task."""

    def __init__(self, model: PieceModel):
        self._model = model

    def decode(self, id_lists: pa.Array) -> pa.Array:
        model, values = self._model, id_lists.flatten()
        bounds = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        bounds -= np.flatnonzero(values.is_null()).searchsorted(bounds)
        ids = values.drop_null().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(model.kinds)), ids, model.kinds.index(_UNKNOWN)
        )

        data, offsets = flatten_to_bytes(self._surfaces.take(ids))
        kinds = np.array(model.kinds, np.uint8)[ids].tobytes()
        texts = []
        for start, stop in pairwise(bounds.tolist()):
            # A control piece has no text, but bytes on its two sides don't form a character.
            parts, own_kinds = [], kinds[start:stop]
            for run in own_kinds.split(bytes([_CONTROL])):
                parts.append(
                    _decode_utf8(
                        data[offsets[start] : offsets[start + len(run)]].tobytes()
                    )
                )
                start += len(run) + 1
            has_prefix = own_kinds.lstrip(bytes([_CONTROL])).startswith(
                bytes([_NORMAL])
            )
            texts.append("".join(parts).removeprefix(model.prefix * has_prefix))
        return pa.array(texts, pa.string())

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes that each id stands for."""
        model = self._model
        fixed = {_UNKNOWN: model.unknown_text, _CONTROL: ""}
        surfaces = [
            (
                bytes([_parse_byte_piece(piece)])
                if kind == _BYTE
                else fixed.get(kind, piece).encode()
            )
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]
        return pa.array(surfaces, pa.large_binary())


def _parse_byte_piece(piece: str) -> int:
    """The value of a byte piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
