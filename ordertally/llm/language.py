"""Language identification using cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's sample text. The
phrase count times the log of the sample length estimates the encoding cost in bits, and the
language with the lowest cost is selected. A suffix automaton built from the sample finds the
longest matches with one table lookup per byte.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_set, dense_rank, lit, struct

from ordertally.llm.batches import (
    map_arrays,
    slice_batches,
    segment_indices,
    with_arrow_columns,
)
from ordertally.llm.documents import text_or_empty
from ordertally.llm.words import flatten_to_bytes

UNDETERMINED = "und"

# Prose in a trained language scores about 0.8; text in an unseen script scores about 0.
MIN_SCORE = 0.2

# Block size in bytes for vectorised parsing. Phrases never cross block boundaries.
BLOCK = 512

# Limit on total sample size. Every task gets all samples and uses about 300x their size in memory.
MAX_MODEL_BYTES = 4 << 20

_PADDING, _SPACE = 0, 32
_LETTERS_ONLY = bytes(
    b if b > 127 or bytes([b]).isalpha() else _SPACE for b in range(256)
)


class PhraseAutomaton:
    """A suffix automaton, stored as a dense transition table, that restarts on each mismatch.

    Each entry is twice the next state's row offset, plus 1 if the transition starts a new phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted({_PADDING, *sample})
        width = len(alphabet) + 1
        columns = np.full(256, len(alphabet), np.uint8)
        columns[alphabet] = range(len(alphabet))
        self._columns = columns.tobytes()

        transitions = _build_suffix_automaton(sample.translate(self._columns))
        state, _ = segment_indices(np.array([len(edges) for edges in transitions]))
        column = np.array([column for edges in transitions for column in edges])
        target = np.array(
            [target for edges in transitions for target in edges.values()]
        )
        restart_row = np.ones(width, np.int32)
        restart_row[column[state == 0]] += 2 * width * target[state == 0]
        table = np.tile(restart_row, (len(transitions), 1))
        table[state, column] = 2 * width * target + (state == 0)
        table[:, _PADDING] = 0
        self._table = table.ravel()

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        columns = np.frombuffer(
            byte_matrix.tobytes().translate(self._columns), np.uint8
        )
        entry, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for symbols in columns.reshape(byte_matrix.shape):
            entry = self._table.take((entry >> 1) + symbols)
            phrase_counts += entry & 1
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Normalised sample texts, keyed by language in alphabetical order."""

    samples: dict[str, bytes]

    @cached_property
    def _automata(self) -> list[PhraseAutomaton]:
        return [PhraseAutomaton(sample) for sample in self.samples.values()]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text. See `identify_language`."""
        if not self.samples:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        blocks, text_ids = normalised_blocks(texts)
        byte_matrix = np.ascontiguousarray(blocks.T)
        lengths = np.bincount(text_ids, np.count_nonzero(blocks, axis=1))
        phrase_counts = np.array(
            [
                np.bincount(text_ids, parser.count_phrases(byte_matrix))
                for parser in self._automata
            ]
        )
        phrase_bits = np.log2([[len(sample) + 1] for sample in self.samples.values()])
        costs = phrase_counts * (phrase_bits / phrase_bits.max())
        best = costs.argmin(axis=0)
        prob = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        fit = 1 - phrase_counts[best, np.arange(len(texts))] / lengths
        has_alpha = np.asarray(_has_letter(texts))
        labels = np.array(list(self.samples))
        return np.where(has_alpha, labels[best], UNDETERMINED), np.where(
            has_alpha, prob * fit, 0.0
        )


def train_language_model(
    labelled_df: DataFrame, sample_bytes: int = 1 << 16
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Samples up to ``sample_bytes`` per language by selecting the blocks with the lowest hashes,
    so the result is unaffected by row order or duplicate rows.
    """
    max_blocks = -(-sample_bytes // BLOCK)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            batch = batch.filter(_has_letter(batch["text"]))
            blocks, text_ids = normalised_blocks(batch["text"])
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, blocks), np.uint64).view(
                np.int64
            )
            languages = batch["lang"].dictionary_encode()
            block_lang_ids = languages.indices.to_numpy()[text_ids]
            for lang_id, language in enumerate(languages.dictionary.to_pylist()):
                indices = np.flatnonzero(block_lang_ids == lang_id)
                bottom_k = indices[
                    np.unique(hashes[indices], return_index=True)[1][:max_blocks]
                ]
                selected_blocks = [
                    blocks[index].tobytes().rstrip(b"\0") for index in bottom_k
                ]
                yield [language] * len(bottom_k), hashes[bottom_k], selected_blocks

    train_df = labelled_df.select(text_or_empty(), col("lang").cast("string")).dropna()
    max_languages = MAX_MODEL_BYTES // (max_blocks * BLOCK)
    samples = (
        map_arrays(train_df, "lang string, draw long, block binary", sample_blocks)
        .withColumn(
            "rank", dense_rank().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= max_blocks)
        .groupBy("lang")
        .agg(collect_set("block").alias("blocks"))
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(f"over {max_languages} languages need a lower sample_bytes")
    return LanguageModel(
        {lang: b"\0".join(sorted(blocks)) for lang, blocks in sorted(samples)}
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` based only on the full ``text``, without a shuffle.

    The score ranges from 0 to 1. It is the top softmax probability over the per-language phrase
    counts, times the fraction of bytes that extend a phrase, so it is low for both ambiguous text
    and text unlike any sample. Ties are broken alphabetically. The result is ``und`` with score 0
    if the text is null, the text has no letters, or the model has no languages.
    """
    schema = "lang_pred string, lang_score double"
    return with_arrow_columns(docs, [text_or_empty()], schema, model.predict)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that `identify_language` labels as one of ``languages`` with score >= ``min_score``.

    ``languages`` defaults to all languages in the model. A null or missing ``lang`` is filled with
    the prediction; all other values are unchanged.
    """
    if "lang" not in map(str.lower, docs.columns):
        docs = docs.withColumn("lang", lit(None).cast("string"))
    allowed = set(model.samples if languages is None else languages) - {UNDETERMINED}
    pred_df = identify_language(docs.select(struct("*").alias("doc"), "text"), model)
    valid_df = pred_df.filter(
        col("lang_pred").isin(*allowed) & (col("lang_score") >= min_score)
    )
    filled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return valid_df.select(filled_doc.alias("doc")).select("doc.*")


def normalised_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded rows of `BLOCK` bytes, and each row's source text index.

    Each text is lowercased and given one leading and one trailing space. Runs of non-letter ASCII
    characters are collapsed to a single space.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    letters = np.insert(letters, np.repeat(offsets, 2)[1:-1], _SPACE)
    text_starts = offsets[:-1] + 2 * np.arange(len(texts))
    mask = np.ones(len(letters), bool)
    mask[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    mask[text_starts] = True
    lengths = np.add.reduceat(mask, text_starts, dtype=np.int64)
    text_ids, block_pos = segment_indices(-(-lengths // BLOCK))
    blocks = np.zeros((len(block_pos), BLOCK), np.uint8)
    blocks[np.arange(BLOCK) < (lengths[text_ids] - BLOCK * block_pos)[:, None]] = (
        letters[mask]
    )
    return blocks, text_ids


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return per-state transitions. Paths from state 0 match exactly the substrings of ``text``."""
    transitions, suffix_link, length = [{}], [-1], [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        length.append(length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions
