"""Find license notices in documents by aligning them with templates."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    lit,
    struct,
    transform,
)

from ordertally.llm.batches import with_arrow_columns
from ordertally.llm.documents import text_or_empty
from ordertally.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from ordertally.llm.patience import align
from ordertally.llm.words import ASCII_ALPHANUMERIC, Words, flatten_to_bytes

MIN_COVERAGE = 0.8

# Minimum fraction of a notice's words that must match the template, to reject scattered matches.
MIN_DENSITY = 0.7

# Maximum words between a preamble and the license after it. Allows for an extra copyright line.
MAX_PREAMBLE_GAP = 12

_NOTICES_FIELD = (
    "notices "
    "array<struct<license: string, terms: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add all ``notices``, plus the primary notice's ``license``, ``terms`` and ``coverage``.

    Scans the full text without a shuffle. Words are case-insensitive runs of ASCII letters and
    digits. Coverage is the fraction of template words matched in order. Spans are end-exclusive
    code point offsets. Overlapping notices are resolved by best match score, then template order.
    The primary notice is selected by most restrictive terms, then highest coverage, then earliest
    position. Texts with no notices, including null or empty texts, get null ``license`` and
    ``terms`` and a coverage of 0.

    "All rights reserved" just before a license is part of its copyright line and is not reported.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    scanned_df = with_arrow_columns(
        docs, [text_or_empty()], _NOTICES_FIELD, scanner.scan
    )
    ranked_notices = transform(
        "notices",
        lambda notice: struct(
            array_position(lit(list(TERMS)), notice["terms"]),
            notice["coverage"],
            -notice["start"],
            notice.alias("notice"),
        ),
    )
    primary = array_max(ranked_notices)["notice"]
    coverage = coalesce(primary["coverage"], lit(0.0))
    return scanned_df.withColumns(
        {"license": primary["license"], "terms": primary["terms"], "coverage": coverage}
    )


class _Match(NamedTuple):
    """A template match spanning word indices ``first`` to ``last``, inclusive.

    ``fit`` is the match score: the number of aligned words minus missing and extra words.
    """

    template: LicenseTemplate
    fit: int
    coverage: float
    first: int
    last: int


class _LicenseScanner:
    """Matches texts against templates encoded as word IDs.

    Alignment runs only on windows around the anchors chosen by `_select_anchor_positions`.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._vocabulary = pd.Index(
            np.unique(_hash_words(" ".join(t.text for t in templates)))
        )
        self._templates = []
        for template in templates:
            words, keywords = (
                self._vocabulary.get_indexer(_hash_words(text)).tolist()
                for text in (template.text, template.marks)
            )
            if not words or not set(keywords) <= set(words):
                raise ValueError(
                    f"the marks of {template.license} must be words of its text"
                )
            min_words = max(1, ceil(min_coverage * len(words)))
            anchors = _select_anchor_positions(
                template.text, words, keywords, min_words
            )
            self._templates.append((template, words, keywords, min_words, anchors))

    def scan(self, texts: pa.Array) -> list:
        words = Words.of(pc.ascii_lower(texts), ASCII_ALPHANUMERIC)
        word_ids = self._vocabulary.get_indexer(words.hashes())
        matches_by_row = defaultdict(list)
        for row, match in self._matches(word_ids, words.bounds):
            matches_by_row[row].append(match)

        _, offsets = flatten_to_bytes(texts)
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        notices = [[] for _ in range(len(texts))]
        for row, candidates in matches_by_row.items():
            selected_matches = _drop_preambles(_drop_overlaps(candidates))
            for template, _, coverage, first, last in selected_matches:
                byte_pos = np.array(
                    [offsets[row], words.starts[first], words.ends[last]]
                )
                base, start, end = (
                    byte_pos - continuation_bytes.searchsorted(byte_pos)
                ).tolist()
                notice = (
                    template.license,
                    template.terms,
                    coverage,
                    start - base,
                    end - base,
                )
                notices[row].append(notice)
        return [notices]

    def _matches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, _Match]]:
        # Most words do not appear in any template, so exclude them from the search index.
        in_vocab = np.flatnonzero(word_ids >= 0)
        index = _WordIndex(in_vocab, word_ids[in_vocab], bounds, len(self._vocabulary))
        for template, words, keywords, min_words, anchors in self._templates:
            for row, start, stop in index.surroundings(words, anchors, min_words):
                pairs = align(word_ids[start:stop].tolist(), words)
                if len(pairs) < min_words or not set(keywords) <= {
                    words[pos] for _, pos in pairs
                }:
                    continue
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                length = last - first + 1
                if len(pairs) >= MIN_DENSITY * length:
                    score = (
                        len(pairs) - (len(words) - len(pairs)) - (length - len(pairs))
                    )
                    yield row, _Match(
                        template, score, len(pairs) / len(words), first, last
                    )


class _WordIndex(NamedTuple):
    """An index of the template words found in a batch of texts.

    ``places`` holds word positions, ``numbers`` their word IDs, and ``bounds`` the text boundaries.
    """

    places: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray
    vocabulary_size: int

    def surroundings(
        self, words: list[int], anchors: list[int], min_words: int
    ) -> list[list[int]]:
        """Return [row, start, stop] for anchor windows with at least ``min_words`` of ``words``."""
        hits = [self.places[self.numbers == words[anchor]] for anchor in anchors]
        if not any(map(len, hits)):
            return []
        hit_positions = np.concatenate(hits)
        expected_start = hit_positions - np.repeat(anchors, list(map(len, hits)))
        row = self.bounds.searchsorted(hit_positions, side="right") - 1
        max_extra_words = int(len(words) / MIN_DENSITY) - len(words)
        start = np.maximum(expected_start - max_extra_words, self.bounds[row])
        stop = np.minimum(
            expected_start + len(words) + max_extra_words, self.bounds[row + 1]
        )
        in_template = np.bincount(words, minlength=self.vocabulary_size) > 0
        positions = self.places[in_template[self.numbers]]
        is_candidate = (
            positions.searchsorted(stop) - positions.searchsorted(start) >= min_words
        )
        return np.unique(
            np.column_stack([row, start, stop])[is_candidate], axis=0
        ).tolist()


def _select_anchor_positions(
    text: str, words: list[int], keywords: list[int], min_words: int
) -> list[int]:
    """Select template positions such that every valid match includes at least one.

    Uses the positions of the first required keyword, if any. Otherwise selects one more position
    than a match may omit, preferring long, non-repeating words because they tend to be the rarest.
    """
    if keywords:
        return [pos for pos, word in enumerate(words) if word == keywords[0]]
    tokens = _tokenize(text)
    word_counts = Counter(words)
    lengths = (tokens.ends - tokens.starts).tolist()
    by_rarity = sorted(
        range(len(words)), key=lambda pos: (word_counts[words[pos]], -lengths[pos])
    )
    return by_rarity[: len(words) - min_words + 1]


def _drop_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: -match.fit):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _drop_preambles(matches: list[_Match]) -> list[_Match]:
    """Drop preambles that precede a license, either directly or through a chain of preambles."""
    selected, license_start = [], inf
    for match in reversed(matches):
        is_prefix = (
            match.template.preamble
            and license_start - match.last - 1 <= MAX_PREAMBLE_GAP
        )
        if not is_prefix:
            selected.append(match)
        if is_prefix or not match.template.preamble:
            license_start = match.first
    return selected[::-1]


def _tokenize(text: str) -> Words:
    return Words.of(pc.ascii_lower(pa.array([text])), ASCII_ALPHANUMERIC)


def _hash_words(text: str) -> np.ndarray:
    return _tokenize(text).hashes()
