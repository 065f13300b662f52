from random import Random

import pytest

from firstspin.llm.license_expressions import (
    RESTRICTION_SCORES,
    tokenize_expression,
    score_restriction,
    to_postfix,
)
from firstspin.llm.licenses import BASE_NOTICES, scan_licenses
from tests.builders import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, reference_tokenize

# Synthetic notices as (text, expected labels, license family that determines the score).
NOTICES = [
    ("Released under the MIT License.", "mit", "mit"),
    ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc", "cc-by-nc"),
    ("GNU Lesser General\nPublic License", "gpl,lgpl", "lgpl"),
    ("the Apache License, Version 2.0 or the MIT license", "apache,mit", "mit"),
    ("GNU GPL 2 or later. Icons: MIT License", "gpl,mit", "gpl"),
    ("MIT License. ALL RIGHTS RESERVED", "mit,reserved", "reserved"),
    ("© Tous droits réservés.", "reserved", "reserved"),
    (
        "é /* SPDX-License-Identifier: GPL-2.0+ OR BSD-3-Clause */ and agpl",
        "bsd,gpl",
        "bsd",
    ),
    (
        "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: MPL-2.0",
        "mit,mpl",
        "mpl",
    ),
    ("(SPDX-License-Identifier: LicenseRef-Own)", "unknown", "unknown"),
    ("SPDX-License-Identifier: (MIT OR", "mit,unknown", "unknown"),
    ("acc by, mit licensed, small rights reserved", "", "cc0"),
]


def test_labels_and_scores_notices_and_spdx_tags(make_docs):
    docs = make_docs([(doc_id, case[0]) for doc_id, case in enumerate(NOTICES)])
    result = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.labels, row.score) for row in result] == [
        (labels, RESTRICTION_SCORES[family]) for _, labels, family in NOTICES
    ]
    assert [row.doc_id for row in result if row.n_malformed_tags] == [10]


def test_base_notice_positions_match_brute_force(make_docs):
    rng = Random(1)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "all rights",
        "Reserved",
        "É",
        "_",
    ]
    random_rows = [
        (n, rng.choice(" \n.").join(rng.choices(parts, k=n))) for n in range(60)
    ]

    def reference_scan(doc_id, text):
        words = reference_tokenize(text)
        matches = [
            (start, label)
            for phrase, label in BASE_NOTICES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = sorted(start for start, _ in matches) or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        return doc_id, len(words), len(matches), starts[0], starts[-1], labels

    rows = random_rows + EDGE_CASE_ROWS
    result = scan_licenses(make_docs(rows))
    assert collect_sorted_rows(result, *result.columns[:6]) == sorted(
        (reference_scan(*row) for row in rows), key=repr
    )


@pytest.mark.parametrize(
    "expression, postfix, score",
    [
        ("MIT OR GPL-3.0 AND MPL-2.0", "mit gpl-3.0 mpl-2.0 and or", 0.1),
        ("(MIT OR GPL-3.0) AND MPL-2.0", "mit gpl-3.0 or mpl-2.0 and", 0.4),
        (
            "ISC and GPL-2.0 with Own-exception",
            "isc gpl-2.0 own-exception with and",
            0.45,
        ),
        ("(" * 5000 + "Zlib" + ")" * 5000, "zlib", 0.1),
    ],
    ids=["precedence", "brackets", "exception", "deep"],
)
def test_parses_and_scores_expression(expression, postfix, score):
    tokens = tokenize_expression(expression)
    assert to_postfix(tokens) == postfix.split()
    assert score_restriction(tokens) == pytest.approx(score)


@pytest.mark.parametrize(
    "tokens", ["", "mit or", "or mit", "( mit", "mit )", "( )", "mit isc"]
)
def test_malformed_expression_raises(tokens):
    with pytest.raises(ValueError):
        to_postfix(tokens.split())
