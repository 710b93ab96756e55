import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordertally.llm import license_templates as wording
from ordertally.llm.licenses import scan_licenses
from ordertally.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


@given(st.lists(st.integers(0, 6), max_size=9))
def test_patience_sorting_finds_longest_increasing_subsequence(values):
    increasing_lengths = (
        size
        for size in range(len(values) + 1)
        for subsequence in combinations(values, size)
        if all(a < b for a, b in pairwise(subsequence))
    )
    assert len(longest_increasing_subsequence(list(enumerate(values)))) == max(
        increasing_lengths
    )


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignments_pair_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align(f"xx{template}yy", template)) == len(template)


def test_alignment_anchors_on_unique_words_then_aligns_gaps():
    assert align("aaaX", "Xaaa") == [(3, 0)]
    assert align("-a-X-a-", "+a+X+a+") == [(1, 1), (3, 3), (5, 5)]


def test_every_template_is_recognised_as_its_own_license(spark):
    texts = [
        f"{generate_text(1, 30)}. {template.text} {generate_text(2, 30)}"
        for template in wording.TEMPLATES
    ]
    rows = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, template in enumerate(wording.TEMPLATES):
        (notice,) = rows[doc_id].notices
        assert (notice.license, notice.coverage) == (template.license, 1)


def test_detects_edited_notices_and_ignores_incidental_keywords(spark):
    edited = (
        wording.MIT.replace("person", "entity")
        .replace("\n", "\n # ")
        .replace("merge, ", "")
    )
    expected = dict.fromkeys(EDGE_CASE_TEXTS) | {
        edited.upper(): "MIT",
        wording.MIT[:200]: None,
        " ".join(reversed(wording.MIT.split())): None,
        "all of these rights were never reserved, mit dem license": None,
        "GNU General Public License, version 1": None,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "MIT License. ISC License.": "MIT",
        f"{generate_text(0, 400_000)} Released under the MIT License.": "MIT",
    }
    rows = {
        row.text: row
        for row in scan_licenses(documents(spark, enumerate(expected))).collect()
    }
    assert {text: row.license for text, row in rows.items()} == expected
    assert 0.9 < rows[edited.upper()].coverage < 1
    assert (rows[None].notices, rows[None].terms, rows[None].coverage) == ([], None, 0)


def test_detects_long_licenses_with_any_single_word_corrupted(spark):
    texts = {
        "MIT": wording.MIT,
        "ISC": wording.ISC,
        "BSD-2-Clause": wording.BSD_2,
        "BSD-3-Clause": wording.BSD_3,
        "Unlicense": wording.UNLICENSE,
    }
    # Synthetic corruption: each word in turn is replaced or hyphenated across a line break.
    expected = {
        re.sub(rf"\b{word}\b", replacement, text): name
        for name, text in texts.items()
        for word in set(re.findall(r"\w{4,}", text))
        for replacement in ("changed", f"{word[:2]}-\n{word[2:]}")
    }
    rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.license for row in rows} == expected


def test_distinguishes_similar_licenses(spark):
    # These license variants are synthetic test data.
    disclaimer = (
        "This software is provided by the copyright holders and contributors as is."
    )
    format_notice = wording.GNU_NOTICE.format
    expected = {
        f"{wording.BSD_2} {disclaimer}": "BSD-2-Clause",
        f"{wording.BSD_3} {disclaimer}": "BSD-3-Clause",
        format_notice(title="General Public License", version=3): "GPL-3.0",
        format_notice(title="Lesser General Public License", version=3): "LGPL-3.0",
        format_notice(title="GNU General Public License", version=1): None,
        wording.MPL_2.replace("Mozilla", "Eclipse").replace("MPL", "EPL"): None,
    }
    rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.license for row in rows} == expected


def test_locates_all_notices_and_reports_most_restrictive_license(spark):
    text = "😀 É MIT License; All rights reserved. all rights reserved"
    row = collect_by_id(
        scan_licenses(documents(spark, [(0, "é" * 9), (1, text)], partitions=1))
    )[1]
    notice_texts = [text[notice.start : notice.end] for notice in row.notices]
    assert notice_texts == ["MIT License", "All rights reserved", "all rights reserved"]
    assert (row.license, row.terms) == ("All-Rights-Reserved", wording.RESTRICTED)


def test_detects_spelling_variants_of_creative_commons_conditions(spark):
    expected = {
        "Creative Commons Attribution-NoDerivs 3.0 Unported": "CC-BY-ND-3.0",
        "Creative Commons Attribution-Share Alike 3.0": "CC-BY-SA-3.0",
        "Creative Commons Attribution Non-Commercial 4.0": "CC-BY-NC-4.0",
        "Creative Commons Attribution-Noncommercial-No Derivative Works 3.0": "CC-BY-NC-ND-3.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
    }
    rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.license for row in rows} == expected


def test_all_rights_reserved_header_does_not_override_adjacent_license(spark):
    # The copyright holder is fictitious.
    header = "Copyright (c) 2020 Example Ltd. All rights reserved."
    expected = {
        f"{header}\n\n{wording.BSD_3}": "BSD-3-Clause",
        f"{header} {header} {header} {wording.BSD_2}": "BSD-2-Clause",
        f"{header} Licensed under the MIT License.": "MIT",
        f"{header} {generate_text(0, 30)} MIT License": "All-Rights-Reserved",
        f"{header} {header}": "All-Rights-Reserved",
    }
    rows = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert {row.text: row.license for row in rows} == expected


def test_rejects_marker_missing_from_template_text(spark):
    with pytest.raises(ValueError, match="marks of Own"):
        scan_licenses(
            documents(spark, []),
            [wording.LicenseTemplate("Own", "restricted", "x", "a b")],
        )
