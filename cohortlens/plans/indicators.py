"""Deduplicate tagged facts into indicators, with one row per patient, day and category."""

from pyspark.sql import DataFrame

from cohortlens.functions.dates import iso_number
from cohortlens.functions.expressions import literal, is_in, recode
from cohortlens.operators.frames import extend, summarise
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import CATEGORIES, DRUG_CATEGORIES, MAX_AGE

INDICATOR_KEY = (*PATIENT_KEY, "indicator_date", "category")
DIFFERENTIAL = "Differential"

_AGES = MAX_AGE + 1
_CATEGORY_BITS = {
    category: 1 << position for position, category in enumerate(CATEGORIES)
}


def latest_load_week(weeks: range) -> int | None:
    """Return the `yyyyww` load week assigned to differential rows, or None if `weeks` is empty."""
    return iso_number(weeks[-1]) if weeks else None


def load_order(data_sources: DataFrame, weeks: range) -> DataFrame:
    """Add `load_rank` to the source catalogue: bulk sources by name, then the differential source.

    The differential source has no load week of its own and uses the latest of `weeks`. The catalogue has
    one row per source, so it is small enough to rank in a single partition.
    """
    is_differential = f"kind = {literal(DIFFERENTIAL)}"
    return data_sources.selectExpr(
        "data_source",
        "kind",
        f"row_number() OVER (ORDER BY {is_differential}, lower(data_source), data_source) AS load_rank",
        f"if({is_differential}, {literal(latest_load_week(weeks))}, load_week) AS load_week",
    )


def candidates(tagged_facts: DataFrame) -> DataFrame:
    """Aggregate tagged facts into one candidate row per source, route and indicator key."""
    return summarise(
        tagged_facts,
        ["data_source", "route", *INDICATOR_KEY],
        age="min(age)",
        first_extract_date="min(extract_date)",
        records="count(*)",
    )


def _min_packed_priority(rank: str) -> str:
    """Build an aggregate for the minimum (rank, route, age), packed into one number to allow hash aggregation."""
    return f"min(({rank} * 2 + int(route = 'product')) * {_AGES} + age)"


def preferred_age(rank: str = "0") -> str:
    """Build an aggregate for the minimum age among the top-ranked facts, preferring vendor codes to product codes."""
    return f"{_min_packed_priority(rank)} % {_AGES}"


def deduplicate_by_source_priority(
    tagged_facts: DataFrame, sources: DataFrame
) -> DataFrame:
    """Keep one indicator per key, with the name, age, `kind` and `load_week` from the first source in `load_order`."""
    ranked = tagged_facts.join(
        sources.selectExpr("data_source", "load_rank"), "data_source"
    )
    deduplicated = summarise(
        ranked,
        INDICATOR_KEY,
        age=preferred_age("load_rank"),
        load_rank=f"int({_min_packed_priority('load_rank')} div {2 * _AGES})",
    )
    return deduplicated.join(sources, "load_rank").selectExpr(
        *INDICATOR_KEY,
        "age",
        f"if({is_in('category', DRUG_CATEGORIES)}, 'D', 'C') AS category_type",
        "data_source",
        "kind",
        "load_week",
    )


def patient_days(indicators: DataFrame) -> DataFrame:
    """Aggregate to one row per patient and `indicator_date`, with a `categories` bitmask; see `has_category`.

    Accepts indicators or tagged facts containing duplicates. The output rows per patient are bounded by
    the number of days, so windows partitioned by patient are safe even when the facts are skewed.

    An optional `known_week` column gives the first week each indicator was available and is added to the
    grouping key. Without it, indicators are treated as always available.
    """
    has_known_week = "known_week" in indicators.columns
    days = summarise(
        indicators,
        [*PATIENT_KEY, "indicator_date", *(["known_week"] if has_known_week else [])],
        categories=f"bit_or({recode('category', _CATEGORY_BITS, 0)})",
    )
    return days if has_known_week else extend(days, known_week="0")


def has_category(*categories: str, among: str = "categories") -> str:
    """Build a SQL predicate that checks whether the bitmask column `among` contains any of the categories."""
    return (
        f"(({among} & {sum(_CATEGORY_BITS[category] for category in categories)}) != 0)"
    )
