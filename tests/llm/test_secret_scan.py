"""Test the trigram index and secret detection against full scans. All credentials are fake test data."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from cohortlens.llm.queries import secret_spans
from cohortlens.llm.secret_scan import (
    SECRET_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from cohortlens.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.corpus import index_by_id, documents, get_physical_plan, write_corpus


def make_filler(length):
    return ("Zx9Q" * length)[:length]


EXAMPLES = {
    "assign": "API_KEY' : 'hunter22",
    "access": "AKIA" + make_filler(16).upper(),
    "hex": "0123456789abcdef01234567",
    "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{make_filler(64)}\n{make_filler(12)}\n-----END RSA PRIVATE KEY-----",
    "cut_private_key": f"PRIVATE KEY-----\n{make_filler(64)}\n{make_filler(64)}",
    "jwt": f"eyJ{make_filler(12)}.eyJ{make_filler(12)}.{make_filler(12)}",
    "url_password": "://admin:hunter2@",
    "bearer": f"Bearer {make_filler(24)}",
    "basic_auth": f": Basic {make_filler(18)}==",
    "aws_session": "ASIA" + make_filler(16).upper(),
    "aws_secret": f"_ACCESS_KEY={make_filler(40)}",
    "azure_storage": f"AccountKey={make_filler(86)}==",
    "google_api": f"AIza{make_filler(35)}",
    "google_oauth": f"GOCSPX-{make_filler(28)}",
    "github": f"ghs_{make_filler(36)}",
    "gitlab": f"glpat-{make_filler(20)}",
    "slack": f"xoxb-{make_filler(20)}",
    "slack_webhook": f"slack.com/services/T01/B02/{make_filler(24)}",
    "stripe": f"rk_test_{make_filler(24)}",
    "square": f"sq0csp-{make_filler(22)}",
    "shopify": "shpat_" + "AB12" * 8,
    "sendgrid": f"SG.{make_filler(22)}.{make_filler(43)}",
    "npm": f"npm_{make_filler(36)}",
    "pypi": f"pypi-AgE{make_filler(50)}",
    "docker": f"dckr_pat_{make_filler(27)}",
    "digitalocean": "dop_v1_" + "ab12" * 16,
    "hugging_face": f"hf_{make_filler(34)}",
    "vault": f"hvs.{make_filler(24)}",
    "telegram": f"123456789:AA{make_filler(33)}",
    "service_key": f"sk-{make_filler(40)}",
}

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

FRAGMENTS = "token|PassWd|apikey|ſecret|toKen|=|=|:| |\"|'|abc|AKIA|ABCDEFG12|0123456789ab|ffffffffffff|İ|😀|\n".split(
    "|"
)
FRAGMENTS += ["secret=", "api_key : ", "AKIA0123456"]


def matches_query(text, query):
    part_matches = (
        part in text.lower() if isinstance(part, str) else matches_query(text, part)
        for part in query.parts
    )
    return all(part_matches) if query.operator == "&" else any(part_matches)


def generate_random_pattern(rng, depth):
    if depth == 0:
        return rng.choice(
            ["a", "b", "ab", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)"]
        )
    parts = [
        generate_random_pattern(rng, rng.randrange(depth))
        for _ in range(rng.randint(1, 3))
    ]
    return f"({rng.choice(['', '', '|']).join(parts)}){rng.choice(['', '', '', '?', '*', '+', '{2}', '{1,2}', '{4}'])}"


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)
    texts = ["".join(rng.choices(["a", "b", "c", "ab", " "], k=8)) for _ in range(150)]
    selective_query_count = 0
    for pattern in (
        generate_random_pattern(rng, 2) + generate_random_pattern(rng, 1)
        for _ in range(1500)
    ):
        if (query := build_trigram_query(pattern)) != MATCH_ALL:
            selective_query_count += 1
            assert all(
                matches_query(match[0], query)
                for text in texts
                if (match := re.search(pattern, text))
            ), pattern
    assert selective_query_count > 300


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24}", "abc|.", "(abc)*", "ab", r"\p{L}abc", "[a[b]c]d]", "été"],
)
def test_patterns_without_known_required_trigram_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_returns_only_documents_matching_query(spark):
    queries = {
        0: build_trigram_query("abcd.*(xyz|uvw)"),
        1: build_trigram_query("xy[z^]"),
    }
    rows = [
        (-65, "ABCD uvw"),
        (-1, "abc bcd xyz"),
        (0, "abcd"),
        (63, "xy^"),
        (64, "abc uvw"),
        (2**62, "xyz"),
    ]
    index = TrigramIndex(
        documents(spark, rows), queries[0].trigrams() | queries[1].trigrams()
    )
    actual = {
        row.slot: sorted(row.numbers) for row in index.candidates(queries).collect()
    }
    assert actual == {-65: [0], -1: [0, 1], 63: [1], 2**62: [1]}


def test_each_rule_matches_its_example_and_only_hex_requires_full_scan(spark):
    assert [
        rule.kind
        for rule in SECRET_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    rows = [(n, f"é {EXAMPLES[rule.kind]} ;") for n, rule in enumerate(SECRET_RULES)]
    rows_by_id = index_by_id(find_secrets(documents(spark, rows)))
    for n, rule in enumerate(SECRET_RULES):
        spans = [
            tuple(span)
            for span in rows_by_id[n].spans
            if span.kind != "hex" or rule.kind == "hex"
        ]
        assert spans == [(rule.kind, 2, 2 + len(EXAMPLES[rule.kind]))]


def test_generic_secret_types_match_full_scan(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "token: token : abcdefg",
        "f" * 400_000,
        "token=abcdef é " * 30_000,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 50))) for _ in range(2000)
    ]
    report_df = secret_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    rows_by_id = index_by_id(report_df)
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        ), text
    assert all(
        sum(row[column] > 0 for row in rows_by_id.values()) > 30
        for column in range(1, 4)
    )
    assert not re.search("Python|Arrow", get_physical_plan(report_df))


def test_rows_with_null_or_duplicate_ids_are_redacted_independently(spark):
    secret = 'x token = "0123456789abcdef01234567" y'
    rows = [(1, secret), (1, "token of thanks"), (None, secret), (None, None)]
    redacted = [row[:2] for row in redact_secrets(documents(spark, rows)).collect()]
    assert Counter(redacted) == Counter(
        [(1, 'x [ASSIGN]" y'), rows[1], (None, 'x [ASSIGN]" y'), rows[3]]
    )


@pytest.mark.parametrize("pattern", ["[0-9]{4}", "1234"])
def test_supports_full_scan_only_and_indexed_only_rule_sets(spark, pattern):
    secrets_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", pattern)]
    )
    assert secrets_df.first().spans == [("pin", 4, 8)]
