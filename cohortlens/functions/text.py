"""Normalise and parse raw labels and codes from source systems."""


def label(text: str) -> str:
    """Normalise a label for comparison by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({text}))"


def is_blank(text: str) -> str:
    """Build a predicate that is true for null, empty and all-space strings."""
    return f"(coalesce(trim({text}), '') = '')"


def parse_code(text: str) -> str:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a bigint. Any other string gives null.

    A plain cast is too lenient, because it also strips tabs, line breaks and control characters.
    """
    return rf"if({text} RLIKE r'\A *[+-]?[0-9]+ *\z', try_cast({text} AS bigint), NULL)"


def code_join_key(text: str) -> str:
    """Build a join key that equals an ID's decimal string if and only if `parse_code` would return that ID.

    Only strings that start with a space, sign or zero need parsing. Nearly all codes start with a non-zero
    digit, and those are either already in canonical form or match nothing.
    """
    return f"if({text} >= '1', rtrim({text}), string({parse_code(text)}))"
