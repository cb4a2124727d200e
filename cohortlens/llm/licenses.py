"""Licence detection using prioritised signature rules.

A keyword prefilter selects the candidate rules for each text, so most texts need no regex matching. Overlapping
detections are resolved by priority, and a detection contained in another is suppressed. The job runs in a single scan.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortlens.llm.batches import apply_text_udf
from cohortlens.llm.license_rules import SIGNATURES, Signature

# ASCII letters, ASCII digits and all non-ASCII characters count as word characters.
_SEPARATORS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)

_SCAN_SCHEMA = """
    n_words long,
    detections array<struct<
        rule: int, label: string, first_word: long, end_word: long, confidence: double, suppressed: boolean
    >>"""


@dataclass
class Detection:
    """A match of the signature at index `rule`, from `first_word` (inclusive) to `end_word` (exclusive)."""

    rule: int
    label: str
    first_word: int
    end_word: int
    confidence: float
    suppressed: bool = False


class LicenseScanner:
    """Applies signatures to one text at a time."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._gated = defaultdict(list)
        for rule_id, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and its detections, sorted by first word and rule."""
        words = text.lower().translate(_SEPARATORS_TO_SPACES).split()
        candidate_rules = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated[keyword]
        }
        normalised_text = (
            b" ".join([b"", *words, b""]).decode(errors="replace")
            if candidate_rules
            else ""
        )
        detections = [
            detection
            for rule_id in candidate_rules
            for detection in self._detect(rule_id, normalised_text)
        ]
        self._suppress(detections)
        return len(words), sorted(detections, key=lambda d: (d.first_word, d.rule))

    def _detect(self, rule_id: int, normalised_text: str) -> Iterator[Detection]:
        signature = self._signatures[rule_id]
        word_index = 0
        offset = 0
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalised_text):
            word_index = word_index + normalised_text.count(" ", offset, match.start())
            offset = match.start()
            yield Detection(
                rule_id,
                signature.label,
                word_index,
                word_index + match[0].count(" "),
                signature.confidence,
            )

    def _suppress(self, detections: list[Detection]) -> None:
        """Suppress detections that overlap a retained higher-priority match or lie within a longer or earlier-listed one."""

        def get_priority(detection: Detection) -> int:
            return self._signatures[detection.rule].priority

        retained_by_word = defaultdict(list)
        for detection in sorted(
            detections,
            key=lambda d: (-get_priority(d), d.first_word - d.end_word, d.rule),
        ):
            span = range(detection.first_word, detection.end_word)
            detection.suppressed = any(
                get_priority(other) > get_priority(detection)
                or (other.first_word <= span.start and span.stop <= other.end_word)
                for word_index in span
                for other in retained_by_word[word_index]
            )
            if not detection.suppressed:
                for word_index in span:
                    retained_by_word[word_index].append(detection)


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add `n_words`, all `detections`, the sorted unsuppressed `licenses`, and their highest confidence as `score`.

    The full `text` is scanned; null or empty text yields no words, no detections and a score of 0. When detections have
    the same priority and span, the rule listed first is retained. All rows are preserved, including duplicates, and any
    existing columns with those four names are replaced. Empty input returns an empty DataFrame.
    """
    scanner = LicenseScanner(signatures)
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = map(
            scanner.scan, pc.cast(texts.fill_null(""), pa.large_binary()).to_pylist()
        )
        return pa.array(
            [
                (n_words, [vars(d) for d in detections])
                for n_words, detections in results
            ],
            result_type,
        )

    scan_col = apply_text_udf(scan_batch, _SCAN_SCHEMA)
    scanned_df = documents.drop("licenses", "score").withColumns(
        {name: scan_col[name] for name in result_type.names}
    )
    unsuppressed_expr = "filter(detections, found -> NOT found.suppressed)"
    return scanned_df.selectExpr(
        "*",
        f"sort_array(array_distinct({unsuppressed_expr}.label)) AS licenses",
        f"coalesce(array_max({unsuppressed_expr}.confidence), 0D) AS score",
    )
