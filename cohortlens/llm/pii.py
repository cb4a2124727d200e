"""Finding personal data with built-in functions only.

A regular expression proposes a span, a validator such as a checksum confirms or drops it, and words near it raise or
lower its score. Everything happens within the row, so the plan is one scan without a shuffle.

The patterns repeat possessively and start only where a run of their characters starts. They match what the plain
forms would, but take linear time and no stack on texts such as a million digits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import literal
from cohortlens.llm.spans import transform_matches, let, redact
from cohortlens.operators.frames import extend

CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2

# Words that mark the number right after them as something impersonal.
_NON_PII_CONTEXT = r"(?i)\b(?:version|build|release|isbn|order|invoice|serial|sku|tracking|section)(?: no| number)?\W{0,3}$"

# The length of an international bank account number in each country.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|payment|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
_IP_ADDRESS_WORDS = "ip|ipv4|ipv6|host|server|client|address|login"


def _digit_sum(term: str) -> str:
    """The sum of a term over each `digit`, whose `place` counts from 0 at the right."""
    terms = f"transform(cast(split(reverse(digits), '') AS array<int>), (digit, place) -> int({term}))"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


LUHN = (
    f"{_digit_sum('if(place % 2 = 0, digit, 2 * digit - 9 * (digit div 5))')} % 10 = 0"
)
MOD_11 = f"{_digit_sum('digit * (place + 1)')} % 11 = 0"
MOD_97 = """
    aggregate(
        split(replace(concat(substring(value, 5), left(value, 4)), ' '), ''), 0,
        (rest, symbol) -> (rest * if(symbol >= 'A', 100, 10) + int(conv(symbol, 36, 10))) % 97
    ) = 1"""


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data.

    `valid` is a SQL condition on the matched `value` and its `digits`. A valid match starts at `score`, and gains if
    one of the `context` words is near it. Texts in which `trigger` does not occur are not searched.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: str = "true"
    trigger: str = "[0-9]"


RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|mailto|contact|courriel|correo",
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _IP_ADDRESS_WORDS,
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_WORDS,
        f"length(digits) IN (16, 17, 18, 19) AND {LUHN}",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        "length(digits) >= 8 AND length(digits) <= 15",
    ),
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
        0.9,
        "iban|account|bank|konto|compte|cuenta",
        MOD_97,
    ),
    Recogniser(
        "short_card",
        r"(?<![0-9][ -])\b[3-6](?:[ -]?[0-9]){12,14}\b(?![ -][0-9])",
        0.4,
        _CARD_WORDS,
        LUHN,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+(]|[0-9)][ .-]|[0-9] \()(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}+\b",
        0.3,
        _PHONE_WORDS,
        "length(digits) IN (9, 10, 11)",
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.5,
        "ssn|social security",
    ),
    Recogniser(
        "nhs_number",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}(?![\w-])",
        0.3,
        "nhs|patient",
        MOD_11,
    ),
    Recogniser(
        "national_insurance",
        r"\b[A-CEGHJ-PR-TW-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D]\b",
        0.4,
        "national insurance|nino|ni",
    ),
    Recogniser(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        0.5,
        "dni|nif|documento",
        "right(value, 1) = substring('TRWAGMYFPDXBNJZSQVHLCKE', int(digits) % 23 + 1, 1)",
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{3,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}+(?![\w:])",
        0.6,
        _IP_ADDRESS_WORDS,
        "regexp_count(value, '::') = if(regexp_count(value, '[^:]+') = 8, 0, 1) AND digits != ''",
    ),
    Recogniser(
        "mac",
        r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])",
        0.5,
        "mac|device",
        "digits != ''",
    ),
    Recogniser(
        "birth_date",
        r"\b(?:[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])\b",
        0.2,
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of all personal data in `text`, by recogniser and start.

    Spans of different kinds may overlap. A null or empty text has no spans, and a long one is read whole. Each row,
    repeated or not, is scanned on its own and keeps its columns, but for one named `spans`. No rows give no rows.
    """
    return extend(documents, spans=_spans_expr(recognisers, min_score))


def redact_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """The same rows and columns, with each span that `find_personal_data` finds replaced by its kind."""
    return redact(documents, "*", _spans_expr(recognisers, min_score))


def _spans_expr(recognisers: Sequence[Recogniser], min_score: float) -> str:
    searches = [
        f"if(text RLIKE {literal(trigger)}, concat({', '.join(map(_scored_spans_expr, group))}), array())"
        for trigger, group in groupby(
            recognisers, lambda recogniser: recogniser.trigger
        )
    ]
    return f"filter(concat({', '.join(searches)}), span -> span.score >= {literal(min_score)})"


def _scored_spans_expr(recogniser: Recogniser) -> str:
    """All matches as spans. One that fails its validator has no score."""
    context = literal(rf"(?iU)\b(?:{recogniser.context})\b")
    gain = f"if(concat(preceding_text, ' ', following_text) RLIKE {context}, {CONTEXT_BOOST}, 0)"
    loss = f"if(preceding_text RLIKE {literal(_NON_PII_CONTEXT)}, {CONTEXT_PENALTY}, 0)"
    valid = let(recogniser.valid, digits="regexp_replace(value, '[^0-9]+', '')")
    score = f"if({valid}, double(least(1, {recogniser.score} + {gain} - {loss})), NULL)"
    span = f"named_struct('kind', {literal(recogniser.kind)}, 'start', start, 'end', stop, 'score', {score})"
    return transform_matches(literal(recogniser.pattern), span)
