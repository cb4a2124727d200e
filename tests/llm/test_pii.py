"""Test PII detection against reference regexes. All addresses and numbers are fake test data."""

import random
import re
from hashlib import sha256

from cohortlens.llm.pii import find_personal_data, redact_personal_data
from cohortlens.llm.queries import personal_data_spans
from tests.llm.corpus import index_by_id, documents, get_physical_plan, write_corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = "a@b.c|@|x.y|_|.|.| | |-|+|(|)|1|42|256|0007|99999999999|1.2.3.4|4111111111111111|+44 2079|é|😀|\n".split(
    "|"
)


def test_common_pii_types_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(2000)),
    ]
    rows_by_id = index_by_id(
        personal_data_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert rows_by_id[doc_id][1:6] == (
            *map(len, spans_by_kind),
            sha256(serialized_spans.encode()).hexdigest(),
        ), text
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)
    assert all(
        sum(row[column] for row in rows_by_id.values()) > 100 for column in range(1, 5)
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.9)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "4111 1111 1111 1111": [("card", 0.8)],
        "Visa 4111-1111-1111-1111": [("card", 1.0)],
        "order no. 4111111111111111": [("card", 0.6)],
        "card 4111 1111 1111 1112": [],
        "amex 3782 822463 10005": [("short_card", 0.7)],
        "3782 822463 10005": [],
        "NHS 943 476 5919": [("nhs_number", 0.6)],
        "NHS 943 476 5918": [],
        "version 10.0.0.1": [("ip", 0.5)],
        "10.0.0.1 is the server": [("ip", 1.0)],
        "2001:db8::8a2e:370:7334": [("ipv6", 0.6)],
        "at 100:20:30 in std::vector": [],
        "call (555) 555-0100": [("local_phone", 0.6)],
        "call +1 (555) 555-0100": [("phone", 1.0)],
        "078-05-1120": [("ssn", 0.5)],
        "SKU 078-05-1120 or 000-05-1120": [],
        "12345678Z or 12345678A": [("dni", 0.5)],
        "NINO AB 12 34 56 C": [("national_insurance", 0.7)],
        "00:1A:2B:3C:4D:5E": [("mac", 0.5)],
        "born 1980-02-29": [("birth_date", 0.5)],
        "printed 1980-02-29": [],
    }
    actual = find_personal_data(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in actual
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "😀 a@b.org,\ufeff é 1.2.3.4@mail.example.com!",
        "10.0.0.1",
        "nothing",
        None,
    ]
    rows = [(doc_id, text, "en", "web", -1) for doc_id, text in enumerate(texts)]
    redacted = sorted(redact_personal_data(documents(spark, rows)).collect())
    expected = [
        ("😀 [EMAIL],\ufeff é [EMAIL]!", 22),
        ("[IP]", 4),
        ("nothing", -1),
        (None, -1),
    ]
    assert [(row.text, row.n_chars) for row in redacted] == expected


def test_pathological_inputs_do_not_overflow_stack_or_hang(spark, tmp_path):
    texts = [
        "1" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 200_000 + "b",
        "é a@b.c " * 50_000,
    ]
    report_df = personal_data_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    rows = sorted(report_df.collect())
    assert [row.n_email for row in rows] == [0, 0, 0, 1, 50_000]
    assert rows[-1].spans.endswith("email:399994:399999")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
