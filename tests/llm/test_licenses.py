"""Tests for license detection, using license statements embedded in synthetic text."""

import random
import textwrap

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from trailmart.llm.license_templates import TEMPLATES, LicenseTemplate
from trailmart.llm.licenses import with_licenses
from trailmart.llm.queries import read, scan_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def scan(spark, texts, **options):
    return [
        row.licenses
        for row in collect_by_doc_id(
            with_licenses(create_documents(spark, texts), **options)
        )
    ]


def names(findings):
    return [[finding.license for finding in doc_findings] for doc_findings in findings]


def test_distinguishes_similar_templates_regardless_of_formatting(spark):
    rng = random.Random(1)
    formatters = (str, str.upper, lambda text: "\n * ".join(textwrap.wrap(text, 30)))
    texts = [
        f"{generate_text(rng, 200)}\n{formatter(template.text)}\n{generate_text(rng, 200)}"
        for formatter in formatters
        for template in TEMPLATES
    ]
    assert (
        names(scan(spark, texts)) == [[template.license] for template in TEMPLATES] * 3
    )


def test_finding_reports_offsets_and_differences(spark):
    edited_text = (
        TEMPLATES[0].text.replace("sublicense,", "rent,").replace("merge, ", "").strip()
    )
    [[finding]] = scan(spark, [f"😀 Intro. {edited_text} Outro"])
    assert (finding.start, finding.end) == (9, 9 + len(edited_text) - 1)
    assert finding.differences == ["merge ->", "sublicense -> rent"]
    assert finding.saved_bytes > 200


def test_ignores_incidental_mentions_and_altered_terms(spark):
    texts = [
        "You need a driving license, and permission under the law. MIT is a university.",
        "Licensed under the Apache License, Version 1.1.",
        "Released under CC BY-NC 3.0.",
        TEMPLATES[0].text.replace("is hereby granted", "is not hereby granted"),
        *EDGE_CASE_TEXTS,
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_full_license_texts_are_compared_end_to_end(spark):
    licenses = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
    license_variants = [
        [template.text.strip() for template in TEMPLATES if template.license == name]
        for name in licenses
    ]
    texts = [
        max(variants, key=len).replace("LIABLE", "BLAMED")
        for variants in license_variants
    ]
    findings = scan(spark, texts)
    assert [finding.differences for [finding] in findings] == [["liable -> blamed"]] * 5
    assert [(finding.start, finding.end) for [finding] in findings] == [
        (0, len(text) - 1) for text in texts
    ]
    assert names(findings) == [[name] for name in licenses]
    assert (
        scan(spark, [text.replace("NO EVENT", "ANY EVENT") for text in texts])
        == [[]] * 5
    )


def test_all_rights_reserved_is_reported_without_overriding_license(spark, tmp_path):
    texts = [
        "All rights reserved.",
        "All rights reserved. Released under the MIT License.",
    ]
    rows = collect_by_doc_id(
        scan_licenses(spark, write_corpus(tmp_path, [*texts, "All seats reserved."]))
    )
    assert names(row.licenses for row in rows) == [
        [ALL_RIGHTS_RESERVED],
        [ALL_RIGHTS_RESERVED, "MIT"],
        [],
    ]
    assert [row.license for row in rows] == [ALL_RIGHTS_RESERVED, "MIT", None]


def test_detects_every_license_in_long_notice_list(spark):
    templates = random.Random(2).choices(TEMPLATES, k=600)
    text = "\n\n".join(f"Component: {template.text}" for template in templates)
    assert names(scan(spark, [text])) == [[template.license for template in templates]]


def test_custom_templates_replace_defaults(spark):
    custom_templates = [
        LicenseTemplate("House", "Shared under the House License for readers")
    ]
    texts = [
        "It is shared under the house licence for readers.",
        "under the MIT License",
    ]
    assert names(scan(spark, texts, templates=custom_templates)) == [["House"], []]


def test_detects_licenses_in_large_dataset(spark, large_dataset):
    license_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    for row in with_licenses(read(spark, large_dataset)).collect():
        detected = {finding.license for finding in row.licenses}
        assert detected >= {
            name for marker, name in license_by_marker.items() if marker in row.text
        }
        assert (ALL_RIGHTS_RESERVED in detected) == (
            "all rights reserved" in row.text.lower()
        )
        assert not detected - {ALL_RIGHTS_RESERVED} or "licens" in row.text.lower()
