"""Vectorised word tokenisation, with words as offsets into one buffer and as 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertally.llm.batches import lengths_to_offsets, segment_indices

# Lookup tables that flag which byte values are word characters.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ASCII_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenise texts into maximal runs of ``word_bytes``. A null text has no words."""
        data, offsets = flatten_to_bytes(texts)
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word. Operators treat words with the same hash as equal."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

        lengths = self.ends - self.starts
        hash_sums = splitmix64_finalize(
            read_blocks(self.starts, self.ends)
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx, block_idx = segment_indices(extra_block_counts)
        blocks = read_blocks(
            self.starts[long_words][word_idx] + 8 * (block_idx + 1),
            self.ends[long_words][word_idx],
        )
        block_hashes = splitmix64_finalize(
            blocks ^ splitmix64_finalize((block_idx + 1).view(np.uint64))
        )
        hash_sums[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return splitmix64_finalize(hash_sums)

    def joined(self, indices: np.ndarray) -> pa.Array:
        """Join each text's selected words with spaces. ``indices`` must be in ascending order."""
        words_and_gaps = to_binary_array(
            self.data, np.c_[self.starts, self.ends].ravel()
        )
        words = words_and_gaps.take(2 * indices)
        words_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(indices, self.bounds), words
        )
        return pc.binary_join(words_per_text, pa.scalar(b" ", pa.large_binary()))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and start offsets, ending with the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values[offsets[i]:offsets[i + 1]]`` for each ``i``."""
    if len(offsets) == 0:
        return pa.array([], pa.large_binary())
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * row_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
