import textwrap

import pytest

from segmentkit.llm.licence_scan import (
    UNKNOWN,
    LicenceClassifier,
    fit_licence_classifier,
    scan_licences,
    build_template_examples,
)
from segmentkit.llm.licence_templates import PASSAGES
from segmentkit.sources.tables import local_rows
from tests.llm.corpora import (
    to_multiset,
    preserves_extra_columns,
    edge_case_rows,
    random_text,
    table,
)

# Synthetic notices whose wording does not appear in the training data.
HELD_OUT = {
    "You may use this code under the MIT license.": "mit",
    "Our parser ships under the Apache License 2.0; see the notice file.": "apache",
    "Photo by a reader, shared under CC BY-SA 4.0.": "cc-by",
    "These slides are offered under CC BY-NC 4.0 to all students.": "cc-by-nc",
    "The engine is covered by the GNU General Public License, version 3.": "gpl",
    "The bindings are covered by the GNU Lesser General Public License.": "lgpl",
    "The server is covered by the GNU Affero General Public License.": "agpl",
    "Use of this source code is governed by a BSD-style license.": "bsd",
    "The add-on comes under the Mozilla Public License 2.0.": "mpl",
    "Copyright 2031 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The data set is released under CC0 1.0.": "public-domain",
    "He lost his fishing license in the river.": UNKNOWN,
    "The general told the public that all tables were reserved.": UNKNOWN,
    "Licensed under the Imaginary Widget License.": UNKNOWN,
    random_text("plain", 200): UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    docs = table(
        spark,
        [
            *((i, random_text(i, 20, vocabulary=300) + ".") for i in range(300)),
            *edge_case_rows(),
        ],
    )
    return fit_licence_classifier(build_template_examples(docs))


def test_classifies_held_out_notices(spark, classifier):
    rows = scan_licences(table(spark, list(enumerate(HELD_OUT))), classifier).collect()
    misclassified = {
        row.text: row.licence for row in rows if row.licence != HELD_OUT[row.text]
    }
    assert len(misclassified) <= 1 and set(misclassified.values()) <= {
        UNKNOWN
    }, misclassified


def test_locates_notices_in_long_and_wrapped_texts(spark, classifier):
    wrapped = textwrap.fill(PASSAGES["bsd"][0], 40)
    filler = "".join(random_text(i, 30) + " 😀.\n" for i in range(1500))
    text = f"{filler}{wrapped}\n\n{filler}Released under the MIT License."
    row = scan_licences(table(spark, [(1, text)]), classifier).first()
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        wrapped,
        "Released under the MIT License.",
    ]
    assert row.families == ["bsd", "mit"]
    assert row.notices[1].template == "MIT License"


def test_prediction_without_template_match_is_unconfirmed(spark):
    biased_model = LicenceClassifier([UNKNOWN, "mit"], [1.0, 0.0], {"free": [0.0, 3.0]})
    row = scan_licences(table(spark, [(1, "Free parking.")]), biased_model).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("mit", False)
    ]
    assert row.notices[0].probability == pytest.approx(0.8808, abs=1e-4)
    assert (row.licence, row.families) == (UNKNOWN, [])


def test_reports_all_notices_in_paragraph(spark, classifier):
    # These notices are synthetic.
    expected = {
        "Licensed under the MIT License or Apache-2.0.": ["apache", "mit"],
        f"All rights reserved. {PASSAGES['bsd'][0]}": ["bsd", "proprietary"],
        "License: MIT\nLicense: GPLv3": ["gpl", "mit"],
        "Released under the GNU General Public License or the GNU Lesser General Public License.": [
            "gpl",
            "lgpl",
        ],
    }
    rows = scan_licences(table(spark, list(enumerate(expected))), classifier).collect()
    assert {row.text: row.families for row in rows} == expected


def test_unconfirmed_top_prediction_does_not_suppress_other_families(spark):
    biased_model = LicenceClassifier(
        [UNKNOWN, "bsd", "gpl", "mit"], [0.0] * 4, {"license": [0.0, 3.0, 1.0, 2.0]}
    )
    row = scan_licences(table(spark, [(1, "MIT License")]), biased_model).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("bsd", False),
        ("mit", True),
    ]
    assert row.notices[1].probability == pytest.approx(0.2369, abs=1e-4)
    assert (row.licence, row.families) == ("mit", ["mit"])


def test_notice_does_not_confirm_related_families(spark):
    biased_model = LicenceClassifier(
        [UNKNOWN, "agpl", "cc-by", "cc-by-nc", "gpl", "lgpl"], [0.0] + [1.0] * 5, {}
    )
    expected = {
        text: [family]
        for family in ("agpl", "gpl", "lgpl")
        for text in PASSAGES[family]
    }
    expected["CC BY-NC 4.0"] = ["cc-by-nc"]
    rows = scan_licences(
        table(spark, list(enumerate(expected))), biased_model
    ).collect()
    assert {row.text: row.families for row in rows} == expected


def test_calibrated_probability_matches_held_out_rate(spark):
    overconfident_model = LicenceClassifier(
        [UNKNOWN, "mit"], [0.0, 0.0], {"mit": [0.0, 4.0]}
    )
    held_out_df = local_rows(
        spark,
        "grams array<string>, label int",
        [(["mit"], int(n < 70)) for n in range(100)],
    )
    row = scan_licences(
        table(spark, [(1, "MIT")]), overconfident_model.calibrated(held_out_df)
    ).first()
    assert row.notices[0].probability == pytest.approx(0.7, abs=0.02)


def test_edge_case_rows_and_empty_tables(spark, classifier):
    rows = scan_licences(
        table(spark, [*edge_case_rows(), *[(None, "All rights reserved.")] * 2]),
        classifier,
    ).collect()
    expected = [(doc_id, UNKNOWN) for doc_id, _ in edge_case_rows()] + [
        (None, "proprietary")
    ] * 2
    assert to_multiset((row.doc_id, row.licence) for row in rows) == to_multiset(
        expected
    ) and preserves_extra_columns(rows)
    assert scan_licences(table(spark, []), classifier).collect() == []
    assert (
        build_template_examples(table(spark, [])).filter("family = 'unknown'").count()
        > 0
    )
