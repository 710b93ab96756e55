"""Detect and mask PII using regex matching, validation and context-based scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ordertally.llm.batches import with_arrow_columns
from ordertally.llm.documents import text_or_empty, valid_utf8_text

MIN_SCORE = 0.5

# Context window size on each side of a span, and the score adjustments for keywords found in it.
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.25


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``pattern`` finds the leftmost non-overlapping matches; those that fail the ``confirm``
    validator are dropped without a retry. ``hint`` is an RE2 prefilter that skips most texts
    cheaply and must match part of every valid match. A ``support`` keyword near a match raises
    its ``score``, and a ``doubt`` keyword lowers it.

    A ``fallback`` recognizer finds matches that earlier ones miss when numbers are adjacent. Its
    pattern is tried at every position, and spans that are already fully covered are dropped.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirm: Callable[[str], bool] = bool
    support: str = ""
    doubt: str = ""
    fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text, overlapped=self.fallback):
            if self.confirm(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(regex.findall(r"\p{L}+", context.lower()))
        boosted = not context_words.isdisjoint(self.support.split())
        penalized = not context_words.isdisjoint(self.doubt.split())
        return round(
            min(
                1.0, self.score + CONTEXT_BOOST * boosted - CONTEXT_PENALTY * penalized
            ),
            2,
        )


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn (mod 10) checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = account.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _make_digit_validator(
    min_len: int, max_len: int, check: Callable[[str], bool] = bool
) -> Callable:
    def validate(match: str) -> bool:
        digits = regex.sub("[^0-9]", "", match)
        return min_len <= len(digits) <= max_len and check(digits)

    return validate


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    # Matches with fewer than three groups are usually slices or scoped names in source code.
    return sum(map(bool, match.split(":"))) >= 3


def _is_valid_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes keyed by their registered IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_REGISTERED_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OTHER_IBAN = (
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:(?: (?=[A-Z]{0,2}[0-9]))?[A-Z0-9]{1,3})?"
)

# Issuer (IIN) prefixes of 16-digit numbers from the major card networks.
_CARD_ISSUER_PREFIXES = "2[2-7]|35|4|5[1-5]|6[0245]"

_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone tel call mobile cell fax telefon téléphone teléfono"
_PRODUCT_CONTEXT_WORDS = "isbn sku serial tracking invoice order"

# (*SKIP) resumes the search after a run that failed to match, keeping it linear on long runs.
# The first five recognizers score high enough that context cannot drop them below `MIN_SCORE`.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        support="email mail contact write kontakt courriel correo",
        doubt="noreply placeholder",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]",
        score=0.75,
        confirm=_is_ipv4,
        support="ip address host server client login",
        doubt="version release build section",
    ),
    Recognizer(
        "card",
        _DIGIT_RUN,
        hint=r"[0-9](?:[ -]?[0-9]){15}",
        score=0.8,
        confirm=_make_digit_validator(16, 19, passes_luhn),
        support=_CARD_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.8,
        confirm=_make_digit_validator(8, 15),
        support=_PHONE_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_REGISTERED_IBAN}|{_OTHER_IBAN})\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.8,
        confirm=passes_mod_97,
        support="iban bank account transfer konto compte cuenta",
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirm=_is_ipv6,
        support="ip ipv address host server client login",
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.3,
        confirm=_make_digit_validator(13, 15, passes_luhn),
        support=_CARD_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-]?)\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![ .-]?[0-9])",
        hint=r"[0-9]{2}\)?[ ./-][0-9]{2}",
        score=0.3,
        confirm=_make_digit_validator(9, 12),
        support=_PHONE_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-",
        score=0.4,
        confirm=_is_valid_ssn,
        support="ssn social security taxpayer",
        doubt=_PRODUCT_CONTEXT_WORDS,
    ),
    Recognizer(
        "joined_card",
        rf"\b(?={_CARD_ISSUER_PREFIXES})[0-9]{{4}}([ -]?)[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}\b",
        hint=r"[0-9](?:[ -]?[0-9]){16}",
        score=0.55,
        confirm=_make_digit_validator(16, 16, passes_luhn),
        support=_CARD_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "joined_phone",
        r"(?<![\w+])\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}\b",
        hint=r"\+[0-9](?:[ ().-]*[0-9]){15}",
        score=0.55,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_PRODUCT_CONTEXT_WORDS,
        fallback=True,
    ),
)

_SPANS_FIELD = (
    "pii_spans array<struct<kind: string, start: long, end: long, score: double>>"
)


def find_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``pii_spans`` column with the validated spans scoring at least ``min_score``.

    Spans are ordered by recognizer, then by start. Offsets are in code points and end-exclusive.
    Spans of different kinds, or from a fallback, may overlap. Null or empty text has no spans.
    Long texts are scanned in full, in linear time. Requires no shuffle.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [_detect_spans(texts, recognizers, min_score)]

    return with_arrow_columns(docs, [text_or_empty()], _SPANS_FIELD, detect_batch)


def mask_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each `find_pii` span in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans merge into one placeholder, named after the span that starts first, with ties
    broken by recognizer order. Null text stays null, and other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        spans_by_row = _detect_spans(texts, recognizers, min_score)
        masked = [
            _mask_spans(texts[i].as_py(), spans)
            for i, spans in enumerate(spans_by_row)
            if spans
        ]
        has_spans = pa.array(map(bool, spans_by_row))
        return [pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))]

    return with_arrow_columns(docs, [valid_utf8_text()], "text string", mask_batch)


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        is_candidate = pc.match_substring_regex(texts, recognizer.hint).fill_null(False)
        for i in np.flatnonzero(is_candidate):
            text = texts[i].as_py()
            spans = [span for span in recognizer.spans(text) if span.score >= min_score]
            spans_by_row[i] += (
                _drop_covered_spans(text, spans, spans_by_row[i])
                if recognizer.fallback
                else spans
            )
    return spans_by_row


def _drop_covered_spans(
    text: str, spans: list[Span], existing_spans: list[Span]
) -> list[Span]:
    covered = np.zeros(len(text), bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
