"""Tests for licence detection on synthetic notices that the classifier was not trained on."""

import pytest
from pyspark.sql.functions import get, lit

from spotcast.llm import queries
from spotcast.llm.licenses import fit_license_model, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
)
from tests.support import collect_rows

UNSEEN_LICENSE_CASES = {
    "This project is made available under the MIT license; see COPYING.": "MIT",
    "(c) 2019 Acme. All rights reserved. Licensed under the Apache License 2.0": "Apache",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "You may copy it under the GNU Lesser General Public License v2.1 or later.": "LGPL",
    "Our server is covered by the GNU Affero General Public License.": "AGPL",
    "Photo by a reader, shared under CC BY-SA 4.0.": "CC-BY-SA",
    "Text is offered under a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "Figures may be reused under the CC BY 4.0 license.": "CC-BY",
    "Published under the New BSD License (3 clauses).": "BSD",
    "Source files fall under the Mozilla Public License.": "MPL",
    "The authors have dedicated these tables to the public domain.": "public-domain",
    "© 2024 Example Oy. ALL RIGHTS RESERVED": "proprietary",
    "This work is licensed under the Frobnitz Community License.": "unknown",
    "Released under the Vim license.": "unknown",
    "He teaches chemistry at MIT and lives in Boston.": None,
    "Er kommt mit seinem Hund.": None,
    "The Apache helicopter landed at noon.": None,
    "A table is reserved for all of us.": None,
    "The park is open to the general public.": None,
    "Version 3 of the story was released on Monday.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit the licence classifier on an empty corpus."""
    return fit_license_model(make_documents(spark, []))


def test_classifies_unseen_notices_without_assigning_wrong_family(spark, model):
    predictions = scan_licenses(
        make_documents(spark, UNSEEN_LICENSE_CASES), model
    ).select(get("license_families", 0))
    pairs = list(
        zip(
            (family for [family] in collect_rows(predictions)),
            UNSEEN_LICENSE_CASES.values(),
            strict=True,
        )
    )
    assert sum(family == expected for family, expected in pairs) >= 0.9 * len(
        pairs
    ), pairs
    assert all(family in (expected, "unknown", None) for family, expected in pairs)


def test_locates_notice_and_requires_template_confirmation(spark, model):
    notice = "This work is licensed under the GNU General Public License, version 2."
    texts = [
        f"{LONG_TEXT}\n{generate_text(1, 200)} {notice}",
        "Licensed under the GNU Affero Charter.",
    ]
    scanned_df = scan_licenses(make_documents(spark, texts), model)
    embedded_notices, malformed_notices = (row.notices for row in scanned_df.collect())
    assert [(n.paragraph, n.license, n.confirmed) for n in embedded_notices] == [
        (400, "GPL-2.0", True)
    ]
    assert [(n.family, n.license, n.confirmed) for n in malformed_notices] == [
        ("unknown", None, False)
    ]


def test_detects_notice_in_hard_wrapped_paragraph(spark, model):
    text = "x\n\nPermission is hereby granted, free of\ncharge, to any person obtaining a copy\n"
    text += "of this software and associated\ndocumentation files"
    [row] = scan_licenses(
        make_documents(spark, [text]), model, separator="\n\n"
    ).collect()
    assert [(notice.paragraph, notice.license) for notice in row.notices] == [
        (1, "MIT")
    ]


def test_edge_case_rows_have_no_notices(spark, model):
    docs = make_documents(spark, EDGE_CASE_TEXTS).withColumn("notices", lit(1))
    assert [row[2:] for row in collect_rows(scan_licenses(docs, model))] == [
        ([], [])
    ] * len(EDGE_CASE_TEXTS)
    assert not scan_licenses(docs.limit(0), model).collect()


def test_license_scan_query_matches_sample_notices(spark, sample_dir):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL",
    }
    family_by_phrase |= {"MIT License": "MIT", "All rights reserved": "proprietary"}
    texts = [row["text"] for row in sample_rows(sample_dir, "documents")]
    expected = [
        ",".join(
            family for phrase, family in family_by_phrase.items() if phrase in text
        )
        for text in texts
    ]
    assert any(expected)
    actual = collect_rows(queries.license_scan(spark, sample_dir), "doc_id")
    assert [row[-1] for row in actual] == expected
