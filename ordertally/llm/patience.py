"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of aligned words in ``text`` and ``template``, in ascending order.

    The anchors are the longest in-order sequence of words that are unique in both inputs. Gaps
    between anchors are aligned the same way, since more words become unique in a smaller range.
    Gaps with no unique words fall back to a longest common subsequence.
    """
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        lo, hi, tmpl_lo, tmpl_hi = gaps.pop()
        # Extend matches outwards from anchors, but not inwards from the unanchored ends of the text.
        while 0 < lo < hi and tmpl_lo < tmpl_hi and text[lo] == template[tmpl_lo]:
            aligned.append((lo, tmpl_lo))
            lo, tmpl_lo = lo + 1, tmpl_lo + 1
        while (
            lo < hi < len(text)
            and tmpl_lo < tmpl_hi
            and text[hi - 1] == template[tmpl_hi - 1]
        ):
            hi, tmpl_hi = hi - 1, tmpl_hi - 1
            aligned.append((hi, tmpl_hi))

        text_index, tmpl_index = _index_word_positions(
            text, lo, hi
        ), _index_word_positions(template, tmpl_lo, tmpl_hi)
        shared = [i for i in range(lo, hi) if text[i] in tmpl_index]
        unique = [
            i
            for i in shared
            if len(text_index[text[i]]) == len(tmpl_index[text[i]]) == 1
        ]
        anchors = longest_increasing_subsequence(
            [(i, j) for i in unique or shared for j in reversed(tmpl_index[text[i]])]
        )
        aligned += anchors
        if unique:
            for before, after in pairwise(
                [(lo - 1, tmpl_lo - 1), *anchors, (hi, tmpl_hi)]
            ):
                if after[0] - before[0] > 1 and after[1] - before[1] > 1:
                    gaps.append((before[0] + 1, after[0], before[1] + 1, after[1]))
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence with strictly increasing second elements by patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in range(start, stop):
        positions[words[i]].append(i)
    return positions
