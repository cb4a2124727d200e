"""Validate incoming events and prescriptions, and tag them with study categories.

These functions do not aggregate the facts, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import case_when, literal, is_in
from cohortlens.functions.text import code_join_key, is_blank, label
from cohortlens.operators.frames import extend
from cohortlens.operators.placement import join_lookup
from cohortlens.sources.inputs import EVENTS, PATIENT_KEY, FACT_TABLES, FactTable
from cohortlens.study import (
    MAX_AGE,
    PREDNISOLONE,
    REPEAT_ISSUE,
    VENDOR_SYSTEM,
    StudyConfig,
)

ACCEPTED = "accepted"
_SOURCE_PRACTICE_KEY = ("data_source", "practice_id")
_PASSTHROUGH_COLUMNS = ("data_source", *PATIENT_KEY, "age", "extract_date")


def source_practices(practice_usage: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Return the allowed source-practice pairs: those listed in any week for a catalogued source."""
    pairs = practice_usage.selectExpr("data_source", "practice_id").distinct()
    return pairs.join(data_sources, "data_source", "left_semi")


def _validation_rules(fact_table: FactTable, study: StudyConfig) -> dict[str, str]:
    """Return the ordered predicates that a valid row must satisfy, keyed by rejection reason."""
    if fact_table == EVENTS:
        start_date = study.events_start
        has_code = "concept_id != 0"
    else:
        start_date = study.start
        has_code = f"NOT ({is_blank('vendor_code')} AND {is_blank('product_code')})"
    return {
        "bad_age": f"age >= 0 AND age <= {MAX_AGE}",
        "no_date": f"{fact_table.date_column} IS NOT NULL",
        "future_date": f"{fact_table.date_column} <= extract_date",
        "before_study": f"{fact_table.date_column} >= {literal(start_date)}",
        "no_code": has_code,
    }


def filter_valid_facts(
    facts: DataFrame, fact_table: FactTable, study: StudyConfig
) -> DataFrame:
    """Keep rows with a valid age, a code, and a date between the study start and their extract date."""
    return facts.where(" AND ".join(_validation_rules(fact_table, study).values()))


def with_outcome(
    facts: DataFrame,
    fact_table: FactTable,
    sources: DataFrame,
    coverage: DataFrame,
    study: StudyConfig,
) -> DataFrame:
    """Add an `outcome` column containing 'accepted' or the row's first rejection reason."""
    rules = {
        "unknown_source": "catalogued",
        "unlisted_practice": "listed",
        **_validation_rules(fact_table, study),
    }
    outcome = case_when(
        {reason: f"({predicate}) IS NOT TRUE" for reason, predicate in rules.items()},
        ACCEPTED,
    )
    flagged = join_lookup(
        facts,
        sources.selectExpr("data_source", "true AS catalogued"),
        ["data_source"],
        "left",
    )
    flagged = join_lookup(
        flagged, extend(coverage, listed="true"), _SOURCE_PRACTICE_KEY, "left"
    )
    return flagged.selectExpr(*facts.columns, f"{outcome} AS outcome")


def tag_events(
    events: DataFrame, codes: DataFrame, coverage: DataFrame, study: StudyConfig
) -> DataFrame:
    """Join valid events to `codes` on `concept_id`, returning one row per match with the columns of `codes`."""
    valid_events = filter_valid_facts(events, EVENTS, study)
    with_route = valid_events.selectExpr(
        *_PASSTHROUGH_COLUMNS,
        "event_date AS indicator_date",
        "'concept' AS route",
        "concept_id",
    )
    return join_lookup(
        join_lookup(with_route, codes, ["concept_id"]), coverage, _SOURCE_PRACTICE_KEY
    )


def tag_prescriptions(
    prescriptions: DataFrame, codes: DataFrame, coverage: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return one row per valid prescription, `route` ('vendor' or 'product') and category matching its `code`.

    Vendor codes are looked up only for the vendor's own system, as other systems reuse them for different
    drugs. Repeat prednisolone is excluded because it indicates long-term treatment rather than an attack.
    """
    vendor_code = f"if({label('clinical_system')} = {literal(VENDOR_SYSTEM)}, rtrim(vendor_code), NULL)"
    valid_prescriptions = filter_valid_facts(prescriptions, FACT_TABLES, study)
    with_route = valid_prescriptions.selectExpr(
        "*", "explode(array('vendor', 'product')) AS route"
    )
    with_code = extend(
        with_route,
        code=f"if(route = 'vendor', {vendor_code}, {code_join_key('product_code')})",
    )
    eligible_codes = codes.where(
        f"code_list = 'product' OR {is_in('category', study.vendor_coded_drugs)}"
    )
    matched = join_lookup(
        with_code,
        eligible_codes.selectExpr("code_list AS route", "code", "category"),
        ["route", "code"],
    )
    filtered = matched.where(
        f"category != {literal(PREDNISOLONE)} OR {label('issue_type')} != {literal(REPEAT_ISSUE)}"
    )
    output_columns = (
        *_PASSTHROUGH_COLUMNS,
        *FACT_TABLES.code_columns,
        "route",
        "code",
        "category",
    )
    tagged = filtered.selectExpr(*output_columns, "issue_date AS indicator_date")
    return join_lookup(tagged, coverage, _SOURCE_PRACTICE_KEY)
