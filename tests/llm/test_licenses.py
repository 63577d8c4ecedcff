"""Tests for exact and fuzzy matching of license notices, using synthetic documents."""

import random

import pytest

from punctuality.llm.license_templates import LICENSE_TEXTS, LicenseTemplate
from punctuality.llm.licenses import scan_licenses
from punctuality.llm.queries import license_findings
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support.results import collect_sorted_rows

TERMS = [f"term{i}" for i in range(40)]


def collect_license_matches(
    spark, texts: list[str], templates: list[LicenseTemplate]
) -> list[list[tuple]]:
    matches = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts), templates), "licenses"
    )
    return [[tuple(match.values()) for match in row] for row in matches]


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    texts = [
        ["before", *TERMS, "after"],
        [*TERMS[:10], "two", "more", *TERMS[10:25], *TERMS[28:]],
        [*TERMS, *TERMS],
        TERMS[:32],
        TERMS[:31],
        [*TERMS[20:], *TERMS[:20]],
        [*TERMS[:20], *["filler"] * 11, *TERMS[20:]],
    ]
    assert collect_license_matches(
        spark,
        [" ".join(text) for text in texts],
        [LicenseTemplate("terms", " ".join(TERMS))],
    ) == [
        [(1, 41, "terms", 1.0)],
        [(0, 39, "terms", 37 / 40)],
        [(0, 40, "terms", 1.0), (40, 80, "terms", 1.0)],
        [(0, 32, "terms", 0.8)],
        [],
        [],
        [],
    ]


def test_tolerates_insertions_up_to_score_threshold(spark):
    terms = [f"term{i}" for i in range(200)]
    texts = [
        " ".join([*terms[:100], *["filler"] * n_inserted, *terms[100:]])
        for n_inserted in (13, 50, 51)
    ]
    matches = collect_license_matches(
        spark, texts, [LicenseTemplate("terms", " ".join(terms))]
    )
    assert matches == [[(0, 213, "terms", 200 / 213)], [(0, 250, "terms", 0.8)], []]


def test_repeated_phrase_does_not_merge_or_extend_matches(spark):
    terms = [f"term{i % 40 if i % 40 < 3 else i}" for i in range(200)]
    texts = [
        " ".join([*terms, *terms]),
        " ".join([*terms[:3], *["filler"] * 30, *terms]),
    ]
    matches = collect_license_matches(
        spark, texts, [LicenseTemplate("terms", " ".join(terms))]
    )
    assert matches == [
        [(0, 200, "terms", 1.0), (200, 400, "terms", 1.0)],
        [(33, 233, "terms", 1.0)],
    ]


def test_detects_all_known_licenses_in_comments_and_none_in_prose(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 50)}\n/* {template.text.upper()} */"
        for template in LICENSE_TEXTS
    ] + [random_text(rng, 2000)]
    matches = collect_license_matches(spark, texts, list(LICENSE_TEXTS))
    assert [[(start, label) for start, _, label, _ in row] for row in matches] == [
        *([(50, t.label)] for t in LICENSE_TEXTS),
        [],
    ]


def test_counts_every_base_phrase_occurrence(spark, tmp_path):
    texts = [
        "CC-BY cc by, cc cc by 4.0",
        "all rights",
        "reserved. ALL\nrights_reserved",
    ]
    texts += ["écc by general public licence", None]
    assert collect_sorted_rows(
        license_findings(spark, write_corpus(tmp_path, texts))
    ) == [
        (0, 9, 3, 0, 5, "cc-by", "cc-by,cc-by-4.0", 1.0),
        (1, 2, 0, None, None, "", "", 0.0),
        (2, 4, 1, 1, 1, "reserved", "reserved", 1.0),
        (3, 5, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("empty", "...")]])
def test_rejects_missing_or_empty_templates(spark, templates):
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(make_documents_df(spark, []), templates)
