"""Tests for license detection on texts with known licenses, and for banded alignment against an unbanded reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    in_order,
    edge_case_documents,
    random_text,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.licenses.alignment import align_in_band
from tillwatch.llm.licenses.scan import BAND, TemplateIndex, scan_licenses, winnow
from tillwatch.llm.licenses.templates import TEMPLATES, Template
from tillwatch.llm.queries import license_report

FULL_TEXTS = {
    template.license: template.text for template in TEMPLATES if template.form == "text"
}
HEADERS = {
    template.license: template.text
    for template in TEMPLATES
    if template.form == "header"
}
SAMPLE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
short_word_arrays = st.lists(st.integers(0, 3), min_size=1, max_size=15).map(np.array)


def scan_texts(*texts: str) -> list[list[dict]]:
    return TemplateIndex(TEMPLATES, BAND).scan(pa.array(texts)).to_pylist()


def get_license_texts(spdx: str) -> list[str]:
    return [texts[spdx] for texts in (FULL_TEXTS, HEADERS) if spdx in texts]


def test_detects_notices_in_sample_corpus(spark, medium_shop):
    report = {row.doc_id: row for row in license_report(spark, medium_shop).collect()}
    for doc_id, text in stored(medium_shop, "documents", "doc_id", "text"):
        detected_licenses = {
            span.partition(":")[0] for span in report[doc_id].spans.split(",") if span
        }
        assert detected_licenses == {
            spdx for notice, spdx in SAMPLE_NOTICES.items() if notice in text
        }
    assert {row.license for row in report.values()} == {None, *SAMPLE_NOTICES.values()}


def test_each_template_matches_only_itself():
    filler = random_text(random.Random(0), 30)
    results = scan_texts(
        *(f"{filler}\n{template.text.upper()} {filler}" for template in TEMPLATES)
    )
    for template, [match] in zip(TEMPLATES, results):
        assert (match["license"], match["form"], match["coverage"]) == (
            template.license,
            template.form,
            1,
        )
        assert (match["start"], match["end"]) == (
            len(filler) + 1,
            len(filler) + 1 + len(template.text.rstrip("./")),
        )


@pytest.mark.parametrize("spdx", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"])
def test_detects_edited_and_rewrapped_license_with_partial_coverage(spdx):
    # The license text is intentionally corrupted.
    for text in get_license_texts(spdx):
        words = text.replace('"', "“").split()
        words[10::12] = ["other"] * len(words[10::12])
        words[40:43] = random_text(random.Random(1), 15).split()
        [[match]] = scan_texts("\n * ".join(words))
        assert (
            match["license"] == spdx
            and 0.78 < match["coverage"] < 0.93
            and match["start"] == 0
        )


@pytest.mark.parametrize(
    "spdx, word, other",
    [
        ("Apache-2.0", "apache", "acorn"),
        ("MPL-1.1", "mozilla", "acorn"),
        ("GPL-3.0", "3", "9"),
        ("GFDL-1.3", "3", "9"),
    ],
)
def test_license_with_different_name_or_version_does_not_match(spdx, word, other):
    # The modified licenses are fictitious.
    header_matches, full_text_matches = scan_texts(
        *(texts[spdx].lower().replace(word, other) for texts in (HEADERS, FULL_TEXTS))
    )
    expected_licenses = ["LicenseRef-All-Rights-Reserved"] * FULL_TEXTS[spdx].count(
        "All Rights Reserved"
    )
    assert (
        header_matches == []
        and [match["license"] for match in full_text_matches] == expected_licenses
    )


@pytest.mark.parametrize(
    "spdx, words",
    [
        ("GPL-3.0", 5600),
        ("Apache-2.0", 1500),
        ("MPL-2.0", 2300),
        ("BSL-1.0", 200),
        ("Unlicense", 185),
    ],
)
def test_coverage_is_relative_to_full_license_text(spdx, words):
    text = FULL_TEXTS[spdx]
    [full_match], [partial_match] = scan_texts(text, text[: len(text) * 3 // 4])
    assert (full_match["license"], full_match["coverage"]) == (spdx, 1) and full_match[
        "matched_words"
    ] > words
    assert partial_match["license"] == spdx and 0.7 < partial_match["coverage"] < 0.85


def test_license_preamble_is_classified_as_notice():
    [[match]] = scan_texts(FULL_TEXTS["Unlicense"].partition("In jurisdictions")[0])
    assert (match["license"], match["form"]) == ("Unlicense", "notice")


def test_handles_adjacent_truncated_and_repeated_licenses():
    mit = FULL_TEXTS["MIT"]
    adjacent_matches, long_prefix_matches, short_prefix_matches, repeated_matches = (
        scan_texts(
            f"{mit} {mit} {FULL_TEXTS['ISC']}",
            mit[:800],
            mit[:200],
            "All rights reserved. " * 500,
        )
    )
    assert [(match["license"], match["coverage"]) for match in adjacent_matches] == [
        ("MIT", 1),
        ("MIT", 1),
        ("ISC", 1),
    ]
    assert (
        0.7 < long_prefix_matches[0]["coverage"] < 0.8
        and short_prefix_matches == []
        and len(repeated_matches) == 500
    )


@pytest.mark.parametrize("added", [33, 300, 5000])
@pytest.mark.parametrize(
    "spdx, disclaimer",
    [("MIT", "THE SOFTWARE IS"), ("BSD-3-Clause", "THIS SOFTWARE IS")],
)
def test_matches_full_license_across_inserted_clause_of_any_length(
    spdx, disclaimer, added
):
    # The inserted clause is synthetic.
    text = FULL_TEXTS[spdx].replace(
        disclaimer, f"{random_text(random.Random(2), added)} {disclaimer}"
    )
    [match], repeated_matches = scan_texts(text, f"{text} {text}")
    assert (match["license"], match["coverage"], match["start"], match["end"]) == (
        spdx,
        1,
        0,
        len(text) - 1,
    )
    assert repeated_matches == [
        match,
        match | {"start": len(text) + 1, "end": 2 * len(text)},
    ]


def test_chains_fragments_only_in_order_and_detects_nested_license():
    # The license is intentionally split, with synthetic filler between the fragments.
    split_index = FULL_TEXTS["MIT"].index("THE SOFTWARE IS")
    filler = random_text(random.Random(3), 50)
    grant = FULL_TEXTS["MIT"][:split_index]
    disclaimer = FULL_TEXTS["MIT"][split_index:]
    swapped_matches, nested_matches = scan_texts(
        f"{disclaimer} {filler} {grant}",
        f"{grant} {filler} {FULL_TEXTS['Zlib']} {filler} {disclaimer}",
    )
    assert swapped_matches == [] and [
        (match["license"], match["coverage"]) for match in nested_matches
    ] == [("MIT", 1), ("Zlib", 1)]


def test_matches_do_not_cross_document_boundaries():
    assert scan_texts("all rights", "reserved", "Apache License, Version 1.1") == [
        [],
        [],
        [],
    ]


@settings(database=None, deadline=None)
@given(short_word_arrays, short_word_arrays)
def test_full_width_band_matches_unbanded_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = scores[i, j] + (3 if template[i] == text[j] else -2)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    alignment = align_in_band(template, text, -len(template), len(text))
    assert (
        alignment.score
        == scores.max()
        <= 3 * alignment.matched
        <= 3 * (alignment.last - alignment.first + 1)
    )


@settings(database=None, deadline=None)
@given(short_word_arrays)
def test_winnowing_selects_minimum_hash_in_each_window(hashes):
    selected = winnow(hashes, 4)
    for start in range(max(1, len(hashes) - 3)):
        assert (
            hashes[selected[(selected >= start) & (selected < start + 4)]].min()
            == hashes[start : start + 4].min()
        )


def test_handles_custom_templates_edge_cases_and_empty_input(spark):
    custom_templates = [
        Template("Own", "text", "ask us before you copy this"),
        Template("Short", "notice", "do not copy"),
    ]
    docs = [
        *edge_case_documents(),
        (
            1,
            f"Do not copy. {edge_case_documents()[-1][1]} Ask us before you copy this!",
        ),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, docs)), custom_templates
    ).drop("matches")
    assert collect_sorted(result_df) == in_order(
        [*((doc_id, None, 0) for doc_id, _ in edge_case_documents()), (1, "Own", 1)]
    )
    assert collect_sorted(scan_licenses(table(spark, []))) == []
    with pytest.raises(ValueError):
        scan_licenses(table(spark, []), [Template("Tiny", "notice", "two words")])
