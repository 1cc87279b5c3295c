import re

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewatch.llm import licenses, queries
from tablewatch.llm.licenses import LicenseRule
from tablewatch.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    bag,
    documents,
    edge_case_rows,
    plain_words,
    read_text_rows,
)

RULES = licenses.default_rules()
BSD_2_CLAUSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials."
)
BSD_THIRD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
EXPECTED_LICENSES_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-4.0",
    ],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "GPLv2 or, if you like, the GNU Affero GPL v3": ["agpl-3.0", "gpl-2.0"],
    "Größe über alles. Tous droits réservés.": ["all-rights-reserved"],
    "Released under the MIT License.": ["mit"],
    "Please submit license plates by Friday, mit freundlichen Grüßen": [],
    BSD_2_CLAUSE_TEXT: ["bsd-2-clause"],
    BSD_2_CLAUSE_TEXT + BSD_THIRD_CLAUSE: ["bsd-3-clause"],
}


def detections(rules, text: str) -> list[tuple]:
    return next(
        licenses.RuleMatcher(rules).detect(Words.split(pa.array([text]), ALPHANUMERIC))
    )


@pytest.mark.parametrize("kind", dict.fromkeys(rule.kind for rule in RULES))
@settings(
    deadline=None,
    database=None,
    max_examples=4,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_prefilter_accepts_matches_for_every_rule(kind, data):
    for rule in (rule for rule in RULES if rule.kind == kind):
        example = data.draw(
            st.from_regex(
                re.sub(r"\(\?: \[\^ \].*?\}\?", "( é)?", rule.pattern), fullmatch=True
            )
        )
        assert [
            detection[3] for detection in detections([rule], f"Some words: {example}.")
        ] == [2], rule


def test_detects_common_license_notices(spark):
    actual = (
        licenses.scan_licenses(
            documents(spark, list(enumerate(EXPECTED_LICENSES_BY_NOTICE)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(EXPECTED_LICENSES_BY_NOTICE.values())
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)


def test_overlap_resolution_handles_priority_containment_and_ties():
    rules = [
        LicenseRule(label, pattern, "test", priority, 0.5)
        for label, pattern, priority in [
            ("contained", "b c", 2),
            ("long", "a b c", 2),
            ("same span", "a b c", 2),
            ("equal overlap", "c d", 2),
            ("weak overlap", "d e f g", 1),
            ("inside a suppressed one", "f", 1),
        ]
    ]
    unsuppressed_labels = [
        detection[0]
        for detection in detections(rules, "a b c d e f g")
        if not detection[-1]
    ]
    assert unsuppressed_labels == ["long", "equal overlap", "inside a suppressed one"]


def test_handles_edge_case_rows(spark):
    rows = [(1, "MIT license " * 5000), *edge_case_rows("é MIT License")]
    actual_df = licenses.scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "detections.start"
    )
    assert bag(actual_df) == bag(
        (
            doc_id,
            len(words := plain_words(text)),
            [position for position, word in enumerate(words) if word == "mit"],
        )
        for doc_id, text in rows
    )
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_query_reports_every_base_rule_match(spark, data_root):
    report_by_id = {
        row.doc_id: row
        for row in queries.license_report(spark, str(data_root / "sf0.01")).collect()
    }
    for doc_id, text in read_text_rows(data_root / "sf0.01"):
        words = plain_words(text)
        labels_by_start = {
            start: rule.label
            for rule in licenses.BASE_RULES
            for start in range(len(words))
            if words[start : start + rule.pattern.count(" ") + 1]
            == rule.pattern.split()
        }
        start_bounds = (
            min(labels_by_start, default=None),
            max(labels_by_start, default=None),
        )
        assert report_by_id[doc_id][1:6] == (
            len(words),
            len(labels_by_start),
            *start_bounds,
            ",".join(sorted(set(labels_by_start.values()))),
        )
        assert set(labels_by_start.values()) <= set(
            report_by_id[doc_id].labels.split(",")
        )
    assert "gpl,gpl-3.0" in {row.labels for row in report_by_id.values()}
