"""The license notices here are synthetic and worded differently from the catalog templates."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from quayside.llm.licenses import fit_license_model, scan_licenses
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_prose
from tests.support import assert_rows_equal, collect_rows

HELD_OUT = {
    "This project is provided under the Apache License 2.0; see the file for details.": [
        "apache"
    ],
    "Our code is open source and comes under the MIT license.": ["mit"],
    "You can share it under the GNU General Public License, either version 2 or later.": [
        "gpl"
    ],
    "# it under the terms of the GNU Lesser General\n# Public License, version 2.1.": [
        "lgpl"
    ],
    "The server is published under the GNU Affero General Public License v3.": ["agpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Photos licensed CC BY-NC 3.0 by their owners.": ["cc-by-nc"],
    "Content is licensed under CC BY-SA unless noted.": ["cc-by-sa"],
    "This article is licensed under a Creative Commons Attribution 4.0 International License.": [
        "cc-by"
    ],
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Licensed under the Frobnitz Community License, Version 7.": ["unknown"],
    "Released under the MIT License.\nAll rights reserved.": ["mit", "proprietary"],
    "He lost his driving license in May.": [],
    "Wir fahren mit dem Zug.": [],
    "An Apache helicopter flew over the general.": [],
    "Civil rights were the topic of the evening.": [],
}


@pytest.fixture(scope="module")
def model(corpus):
    rng = Random(11)
    texts = (
        f"The {make_prose(rng, 30)} It is of this {make_prose(rng, 9)}"
        for _ in range(300)
    )
    return fit_license_model(corpus(enumerate(texts)))


def test_detects_license_families_in_held_out_notices(corpus, model):
    filler = make_prose(Random(12), 80)
    docs = corpus(
        (n, f"{filler}\n{notice}\n\n{filler}") for n, notice in enumerate(HELD_OUT)
    )
    actual = dict(collect_rows(scan_licenses(docs, model).select("doc_id", "licenses")))
    assert {notice: actual[n] for n, notice in enumerate(HELD_OUT)} == HELD_OUT


def test_reports_every_license_in_paragraph(corpus, model):
    filler = make_prose(Random(13), 80)
    expected = {
        "Released under the MIT License. All rights reserved.": ["mit", "proprietary"],
        "Dual licensed under the MIT License and the Apache License, Version 2.0.": [
            "apache",
            "mit",
        ],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache", "mit"],
        "Released under a dual MIT/Apache license.": ["apache", "mit"],
        "Text is licensed under CC BY 4.0 and photos under CC BY-SA 4.0.": [
            "cc-by",
            "cc-by-sa",
        ],
        "Licensed under the MPL, the GNU GPL or the GNU Lesser General Public License.": [
            "gpl",
            "lgpl",
            "mpl",
        ],
        "Released under the MIT License or the Eclipse Public License.": [
            "mit",
            "unknown",
        ],
        f"{filler} Licensed under CC BY-NC 4.0. {filler} Released under the BSD License.": [
            "bsd",
            "cc-by-nc",
        ],
        "Licensed under the Apache License. Mit dem Zug fahren wir.": ["apache"],
        "Copyright 2020, MIT and Example Ltd. All rights reserved.": ["proprietary"],
    }
    actual = dict(
        collect_rows(
            scan_licenses(corpus(enumerate(expected)), model).select(
                "doc_id", "licenses"
            )
        )
    )
    assert {text: actual[n] for n, text in enumerate(expected)} == expected


def test_family_is_unknown_without_template_match(corpus, model):
    docs = corpus([(1, "Some words.\nReleased under the MIT License.")])
    for threshold, family in ((1.0, "mit"), (1.01, "unknown")):
        notices = (
            scan_licenses(docs, model, threshold)
            .select(F.inline("notices"))
            .drop("probability")
        )
        assert collect_rows(notices) == [(1, family, "mit", 1.0)]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(corpus, model):
    docs = corpus(
        [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} All rights reserved.")]
    ).withColumn("licenses", F.lit(0))
    scanned = scan_licenses(docs, model)
    assert_rows_equal(
        scanned.select("doc_id", "licenses"),
        [*((id_, []) for id_, _ in EDGE_CASE_ROWS), (1, ["proprietary"])],
    )
    assert not re.search(
        "Python|Arrow|Exchange", scanned._jdf.queryExecution().executedPlan().toString()
    )


def test_fits_model_from_catalog_when_corpus_is_empty(corpus):
    model = fit_license_model(corpus([]))
    docs = corpus([(1, "Licensed under CC BY-ND 4.0."), (2, "Nothing to see.")])
    assert collect_rows(scan_licenses(docs, model).select("doc_id", "licenses")) == [
        (1, ["cc-by-nd"]),
        (2, []),
    ]
    assert scan_licenses(corpus([]), model).isEmpty()
