"""SQL expressions that find, sort and redact spans of the `text` column within each row.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code points, and `end` is exclusive. No
expression rescans the text for each span, so long texts with many spans remain cheap to process.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from cohortlens.functions.expressions import array_literal, literal

CONTEXT_CHARACTERS = 40


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in named bindings that are each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, combine_expr: str) -> str:
    """Build an inclusive prefix scan of an array in log n passes. `combine_expr` merges `earlier` and `later`."""
    step_expr = let(combine_expr, earlier="folded[place - shiftleft(1, pass)]")
    pass_expr = f"transform(folded, (later, place) -> if(place < shiftleft(1, pass), later, {step_expr}))"
    return f"aggregate(sequence(0, int(log2(size({array_name}) + 1))), {array_name}, (folded, pass) -> {pass_expr})"


def transform_matches(pattern: str, result_expr: str, **bindings: str) -> str:
    """Build an array of `result_expr` evaluated for each leftmost, non-overlapping match of `pattern`.

    The pattern must not match the empty string. `result_expr` may reference the matched `value`, its index `nth`, its
    `start` and `stop` offsets, and `preceding_text` and `following_text`, which never extend into adjacent matches.
    It may also reference `bindings`, which are evaluated only if there is a match.
    """
    match_expr = let(
        result_expr,
        stop="stops[nth]",
        start="stop - length(value)",
        preceding_text=f"right(gaps[nth], {CONTEXT_CHARACTERS})",
        following_text=f"left(gaps[nth + 1], {CONTEXT_CHARACTERS})",
    )
    array_expr = let(
        f"transform(found, (value, nth) -> {match_expr})",
        gaps=f"split(text, {pattern})",
        strides="transform(found, (value, nth) -> length(gaps[nth]) + length(value))",
        stops=prefix_scan("strides", "earlier + later"),
        **bindings,
    )
    return let(
        f"if(size(found) > 0, {array_expr}, array())",
        found=f"regexp_extract_all(text, {pattern}, 0)",
    )


def ordered(spans: str, *keys: str) -> str:
    """Sort the spans by the given key expressions, which reference `span`."""
    fields = ", ".join(f"{key} AS key_{index}" for index, key in enumerate(keys))
    return (
        f"sort_array(transform({spans}, span -> struct({fields}, span AS span))).span"
    )


def kind_sort_key(kinds: Sequence[str]) -> str:
    """Return a sort key for `ordered` that follows the order of `kinds`."""
    return f"array_position({array_literal(kinds)}, span.kind)"


def filter_by_kind(spans: str, kinds: Sequence[str]) -> str:
    """Filter the spans to the given kinds."""
    return f"filter({spans}, span -> span.kind IN ({', '.join(map(literal, kinds))}))"


def listed(spans: str) -> str:
    """Format the spans as a comma-separated list of `kind:start:end`."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def redact(documents: DataFrame, columns: str, spans: str) -> DataFrame:
    """Select `columns` (e.g. `*`), replacing each span of `text` with a placeholder for its kind (e.g. `[EMAIL]`).

    Overlapping spans are merged. If an `n_chars` column exists, it is updated to the new length of each redacted text.
    """
    redacted_expr = let(_redacted_text_expr("found_spans"), found_spans=spans)
    redacted_df = documents.selectExpr(
        f"struct({columns}) AS whole", f"{redacted_expr} AS blanked"
    )
    row_struct = redacted_df["whole"].withField(
        "text", expr("coalesce(blanked, whole.text)")
    )
    if "n_chars" in (row_schema := redacted_df.schema["whole"].dataType).names:
        length = F.length("blanked").cast(row_schema["n_chars"].dataType)
        row_struct = row_struct.withField("n_chars", coalesce(length, "whole.n_chars"))
    return redacted_df.select(row_struct.alias("whole")).select("whole.*")


def _redacted_text_expr(spans: str) -> str:
    """Build an expression for the text with the named spans redacted, or null if there are no spans."""

    def substring_expr(start: str, length: str) -> str:
        # UTF-32 gives constant-time access to code points. Prepend a BOM so the decoder does not consume one in the text.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({length}))), 'UTF-32')"

    segment = f"concat({substring_expr('covered[nth]', 'span.start - covered[nth]')}, '[', upper(span.kind), ']')"
    segments = f"transform(marked, (span, nth) -> if(span.start < covered[nth], '', {segment}))"
    redacted_expr = let(
        f"concat(array_join({segments}, ''), {substring_expr('covered[size(marked)]', 'length(text)')})",
        wide="encode(text, 'UTF-32')",
        marked=ordered(spans, "span.start", "-span.end"),
        ends="concat(array(0), marked.end)",
        covered=prefix_scan("ends", "greatest(earlier, later)"),
    )
    return f"if(size({spans}) > 0, {redacted_expr}, NULL)"
