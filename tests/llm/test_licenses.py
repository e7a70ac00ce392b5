"""Test that license detection tolerates line wrapping and minor edits, and rejects similar but non-matching text."""

import textwrap

import pytest

from frayscan.llm import queries
from frayscan.llm.license_templates import TEMPLATES, Template
from frayscan.llm.licenses import find_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_text,
    documents,
    are_input_columns_preserved,
    generate_text,
)
from tests.support.rows import collect_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
MIT_TEXT = next(template.text for template in TEMPLATES if template.license == "MIT")


def scan_texts(spark, texts, column="licenses", **kwargs):
    results_by_text = collect_by_text(
        find_licenses(documents(spark, list(enumerate(texts))), **kwargs), column
    )
    return [results_by_text[text] for text in texts]


def test_each_template_in_wrapped_comment_matches_only_its_license(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text, 50), " * ")
        for template in TEMPLATES
    ]
    texts = [
        f"{generate_text(n, 200)}\n{comment.upper()}\n{generate_text(-n, 200)}"
        for n, comment in enumerate(comments)
    ]
    assert scan_texts(spark, texts) == [[template.license] for template in TEMPLATES]


def test_detects_license_statements_and_rejects_near_misses(spark):
    cases = {
        "Released under the MIT licence.": ["MIT"],
        "(c) 2020. All Rights Reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache-2.0",
            ALL_RIGHTS_RESERVED,
        ],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY-NC 3.0.": [],
        "Distributed under the GNU General Public License, version 1.": [],
        "She studied under the MIT faculty and has a driving license.": [],
        "Some rights reserved.": [],
        MIT_TEXT.replace("is hereby", "is hereby not"): [],
    }
    assert scan_texts(spark, cases) == list(cases.values())


def test_detects_notice_with_low_compression_gain(spark):
    # The text around the notices is synthetic; in this context the template reduces the compressed size by only a few bytes.
    texts = [
        "Erachver ü in, tzü in ensttzzu chenü ertzen und en enßber chachgeü Licensed under CC BY-NC 4.0 enungung "
        "chbest. In in. Die enach chach diechauchge der en geen üchteachung",
        "einer ensch. Den enverenach enstß. Enkeitchsch für äheitheit der eneinungheit lichkeit be Released under the "
        "MIT License eräie die eneinzuheit ßölich heit. Enunger sichschstbeach der ver ster ungber geber",
    ]
    assert scan_texts(spark, texts) == [["CC-BY-NC-4.0"], ["MIT"]]


def test_reports_word_diff_and_offsets(spark):
    modified_text = MIT_TEXT.replace("any person", "any kind individual")
    [[notice]] = scan_texts(spark, [f"é😀 {modified_text} More."], "notices")
    assert (notice["license"], notice["missing"], notice["added"]) == (
        "MIT",
        ["person"],
        ["kind", "individual"],
    )
    assert (notice["start"], notice["end"]) == (3, 2 + len(modified_text)) and notice[
        "reduction"
    ] > 0.8


def test_custom_templates(spark):
    custom_templates = [
        Template(
            "House", "This material is for staff only and carries no licence to copy."
        )
    ]
    assert scan_texts(
        spark, [custom_templates[0].text, MIT_TEXT], templates=custom_templates
    ) == [["House"], []]
    with pytest.raises(ValueError, match="cues"):
        scan_texts(spark, [], templates=[Template("House", "For staff only.")])


def test_query_matches_reference(spark, sample, sample_texts):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = {
        doc_id: [name for name, phrase in license_phrases.items() if phrase in text]
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["licenses"]
        for row in collect_rows(queries.license_scan(spark, sample.dir))
    } == expected


def test_edge_case_rows(spark, odd_docs, no_docs):
    rows = collect_rows(find_licenses(odd_docs))
    assert [row["notices"] for row in rows] == [[]] * len(
        EDGE_CASE_ROWS
    ) and are_input_columns_preserved(rows)
    assert find_licenses(no_docs).collect() == []
    texts = [
        f"{LONG_TEXT}\nAll rights reserved.",
        "All rights reserved. " * 200,
        "license " * 300,
    ]
    assert list(map(len, scan_texts(spark, texts, "notices"))) == [1, 200, 0]
