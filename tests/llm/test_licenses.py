"""Tests for license notice detection, SPDX tags and license expression parsing."""

import re

import pytest

from stopclock.llm.license_expressions import (
    MalformedExpressionError,
    Restrictiveness,
    evaluate,
    to_postfix,
)
from stopclock.llm.licenses import scan_licenses
from stopclock.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    assign_ids,
    stored,
    write_documents,
)

# Synthetic license notices.
NOTICE_TEXTS = [
    "MIT License",
    "ends with mit",
    "license at the start",
    "# GNU Lesser General\n# Public --- LICENSE; mit_license mit license",
    "permit license, MIT licensed, émit license, mit licenseé, apache 2 license",
    "mit mit license license apache license" + " filler" * 200_000 + " Apache License",
]


def expected_findings(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    labels_by_pos = {
        pos: label
        for label, phrase in phrases.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    }
    position_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
    return (
        len(words),
        len(labels_by_pos),
        *position_bounds,
        ",".join(sorted(set(labels_by_pos.values()))),
    )


def test_base_phrase_detection_matches_brute_force(spark, small_dir, tmp_path):
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    texts = assign_ids([*NOTICE_TEXTS, *EDGE_CASE_TEXTS, *sample])
    actual = index_by_id(license_scan(spark, write_documents(tmp_path, texts)))
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        doc_id: expected_findings(text) for doc_id, text in texts.items()
    }
    for *_, base_labels, labels, score, _, _ in actual.values():
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(score) == bool(labels)


def test_prefers_spdx_tags_then_longer_notices(spark):
    texts = {
        1: "/* SPDX-License-Identifier: (MIT or GPL-2.0+) */ All rights reserved.",
        2: "Copyright. All rights reserved. GNU Lesser General Public License",
        3: "<!-- SPDX-License-Identifier: MIT AND -->",
        4: "SPDX-License-Identifier: MIT OR Zlib\nSPDX-License-Identifier: CC-BY-NC-4.0",
        5: None,
    }
    licenses_df = scan_licenses(documents(spark, texts))
    assert index_by_id(
        licenses_df.select("doc_id", "labels", "expression", "terms", "score")
    ) == {
        1: (["gpl", "mit", "proprietary"], "MIT OR GPL-2.0+", "permissive", 1.0),
        2: (["gpl", "lgpl", "proprietary"], "lgpl", "weak_copyleft", 0.8),
        3: ([], None, None, 0.3),
        4: (
            ["cc-by-nc", "mit", "zlib"],
            "(MIT OR Zlib) AND CC-BY-NC-4.0",
            "restricted",
            1.0,
        ),
        5: ([], None, None, 0.0),
    }


def test_preserves_row_count(spark):
    rows = [(None, "MIT license"), (1, ""), (1, "")]
    assert scan_licenses(documents(spark, rows)).count() == 3
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("MIT", "MIT", Restrictiveness.PERMISSIVE),
        (
            "MIT OR GPL-3.0 AND BUSL-1.1",
            "MIT GPL-3.0 BUSL-1.1 AND OR",
            Restrictiveness.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-3.0) AND BUSL-1.1",
            "MIT GPL-3.0 OR BUSL-1.1 AND",
            Restrictiveness.RESTRICTED,
        ),
        (
            "ISC and GPL-2.0 with Classpath",
            "ISC GPL-2.0 Classpath WITH AND",
            Restrictiveness.WEAK_COPYLEFT,
        ),
        ("MIT AND Mitre AND GPLv3", "MIT Mitre AND GPLv3 AND", Restrictiveness.UNKNOWN),
        pytest.param(
            "(" * 5000 + "CC0" + ")" * 5000,
            "CC0",
            Restrictiveness.PUBLIC_DOMAIN,
            id="deep",
        ),
    ],
)
def test_expressions_respect_operator_precedence_and_parentheses(
    expression, postfix, terms
):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(to_postfix(expression)).terms == terms


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "()",
        "MIT GPL",
        "OR MIT",
        "(MIT",
        "MIT)",
        "MIT (ISC)",
        "M!T",
        "(A OR B) WITH C",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate(to_postfix(expression))
