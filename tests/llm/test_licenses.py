"""Test license rules on synthetic notices, and the scan report against a naive phrase search."""

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from larder.llm.documents import read_table
from larder.llm.licenses import LicenseRule, scan_licenses, standard_signatures
from larder.llm.queries import license_scan
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, lower, generate_text, results
from tests.support import assert_same_rows, collect_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kommt mit der Bahn, license or not.": [],
    "You may submit license requests.": [],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General\nPublic License, v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "© 2020. Tous droits réservés. Parts: 3-clause BSD license": [
        "bsd-3-clause",
        "proprietary",
    ],
    f"{generate_text(1, 30_000)} Mozilla Public License, v. 2.0": ["mpl-2.0"],
}
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def _tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_labels_license_notices_but_not_edge_case_rows(spark):
    rows = [*enumerate(NOTICES), *EDGE_CASE_ROWS]
    scanned_df = scan_licenses(make_corpus(spark, rows, ["score", "detections"]))
    actual = results(scanned_df, "doc_id", "n_words", "licenses", scanned_df.score > 0)
    labelled_rows = ((doc_id, text, NOTICES.get(text, [])) for doc_id, text in rows)
    assert_same_rows(
        actual, [(n, len(_tokenize(text)), x, bool(x)) for n, text, x in labelled_rows]
    )
    assert scan_licenses(make_corpus(spark, [])).isEmpty()


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    rules = [
        LicenseRule("inner", 90, "b"),
        LicenseRule("outer", 20, "a b c"),
        LicenseRule("weak", 10, "x y"),
        LicenseRule("strong", 50, "y z"),
        LicenseRule("same", 50, "y z"),
    ]
    (row,) = scan_licenses(make_corpus(spark, [(1, "A b, c; x-y z")]), rules).collect()
    assert (row.licenses, row.score) == (["outer", "strong"], 0.5)
    assert [(x.label, x.start, x.stop) for x in row.detections if x.suppressed] == [
        ("inner", 1, 2),
        ("weak", 3, 5),
        ("same", 4, 6),
    ]


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def _assert_matches_contain_keywords(rule, data):
    pattern = rule.pattern.replace(r"\S+", "word")
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert " ".join(_tokenize(text)) == text
    assert rule.keywords and rule.keywords <= set(text.encode().split())


def test_every_rule_can_match_and_keyword_prefilter_has_no_false_negatives():
    assert len(standard_signatures()) > 250
    for rule in standard_signatures():
        _assert_matches_contain_keywords(rule)


def test_report_covers_every_phrase_occurrence(spark, extracts, tmp_path):
    rows = collect_rows(read_table(spark, extracts["sample"]), "doc_id", "text")
    rows += [
        *enumerate(
            [*NOTICES, "MIT license_mit LICENSE émit license apache—license"], 5000
        )
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = {row.doc_id: row for row in license_scan(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        tokens, row = _tokenize(text), report[doc_id]
        labels_by_offset = {
            end - phrase.count(" "): label
            for end in (pos for pos, token in enumerate(tokens) if token == "license")
            for phrase, label in PHRASES.items()
            if tokens[end - phrase.count(" ") : end + 1] == phrase.split()
        }
        offset_range = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:5] == (len(tokens), len(labels_by_offset), *offset_range)
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert (
            set(labels_by_offset.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
