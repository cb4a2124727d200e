"""Test license signatures, match precedence and the license report."""

import random
import re

import pytest

from cohortlens.llm.license_rules import SIGNATURES, Signature
from cohortlens.llm.licenses import LicenseScanner
from cohortlens.llm.queries import document_licenses
from tests.llm.corpus import index_by_id, write_corpus

SCANNER = LicenseScanner(SIGNATURES)


def get_unsuppressed_labels(text, scanner=SCANNER):
    return [
        match.label for match in scanner.scan(text.encode())[1] if not match.suppressed
    ]


def spell(nodes, rng):
    """Generate a random string that matches a parsed regex."""
    handlers = {
        "LITERAL": chr,
        "NOT_LITERAL": lambda code: "x",
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "IN": lambda members: spell([rng.choice(members)], rng),
        "BRANCH": lambda branch: spell(rng.choice(branch[1]), rng),
        "SUBPATTERN": lambda group: spell(group[-1], rng),
        "MAX_REPEAT": lambda repeat: spell(
            list(repeat[2]) * min(repeat[0] + rng.randint(0, 1), repeat[1]), rng
        ),
        "MIN_REPEAT": lambda repeat: spell(list(repeat[2]) * rng.randint(0, 1), rng),
        "ASSERT_NOT": lambda lookaround: "",
    }
    return "".join(handlers[str(opcode)](operand) for opcode, operand in nodes)


def test_prefilter_accepts_generated_variants_of_every_signature():
    rng = random.Random(0)
    for rule_index, signature in enumerate(SIGNATURES):
        for text in {
            spell(re._parser.parse(signature.pattern), rng) for _ in range(40)
        }:
            assert rule_index in [
                match.rule for match in SCANNER.scan(text.encode())[1]
            ], (signature, text)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Released under MIT.", ["mit"]),
        ("Er kam mit Apache und einem Boost.", []),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Lesser General Public License version 3 or later", ["lgpl-3.0"]),
        ("GNU Affero General Public License", ["agpl"]),
        ("GPLv2 or (at your option) any later version", ["gpl-2.0-or-later"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        (
            "Permission is hereby granted, free of charge,\n * to any person obtaining a copy of this software",
            ["mit"],
        ),
        ("This is not released under the GNU GPL v3.", ["denied"]),
        (
            "Copyright (c) 2020 Someone. Alle Rechte vorbehalten.",
            ["copyright-notice", "reserved"],
        ),
    ],
)
def test_notices_get_most_specific_label(text, labels):
    assert get_unsuppressed_labels(text) == labels


def test_priority_overrides_length_and_only_containment_breaks_ties():
    def make_scanner(*rules):
        return LicenseScanner(
            [
                Signature(pattern, ("b",), pattern, priority, 1.0)
                for pattern, priority in rules
            ]
        )

    assert get_unsuppressed_labels("a b c", make_scanner(("a b c", 1), ("b", 2))) == [
        "b"
    ]
    assert get_unsuppressed_labels("a b c", make_scanner(("b", 1), ("a b c", 1))) == [
        "a b c"
    ]
    assert get_unsuppressed_labels("a b c", make_scanner(("a b", 1), ("b c", 1))) == [
        "a b",
        "b c",
    ]
    assert get_unsuppressed_labels("a b c", make_scanner(("[b]", 1), ("b", 1))) == [
        "[b]"
    ]


def test_report_counts_core_phrases_even_when_suppressed(spark, tmp_path):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    fragments = "CC|by|cc_BY|nc|Lesser|General Public License|all rights|RESERVED|é|\xa0| | | |-|\n|\0|😀".split(
        "|"
    )
    rng = random.Random(0)
    texts = [
        None,
        "",
        "cc by " * 20_000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1000)),
    ]
    rows_by_id = index_by_id(
        document_licenses(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        labels_by_position = {
            start: label
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        row, labels = rows_by_id[doc_id], sorted(set(labels_by_position.values()))
        position_bounds = (
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert any(row.labels == "gpl,lgpl" for row in rows_by_id.values())
