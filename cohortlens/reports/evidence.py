"""Lineage from weekly measure counts to their source records."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import week_number_expr, year_week
from cohortlens.functions.expressions import literal, recode, stack
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.operators.placement import materialise
from cohortlens.operators.spans import SPAN_COLUMNS
from cohortlens.plans.exacerbations import EXACERBATION_CATEGORIES, day_range_window
from cohortlens.plans.indicators import INDICATOR_KEY, has_category, patient_days
from cohortlens.plans.network import Network, Topic
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import (
    ADMISSION,
    ATTACK,
    CASUALTY,
    HOSPITAL_CONTACTS,
    PLAN_DECLINED,
    PLAN_GIVEN,
    PREDNISOLONE,
    REVIEW,
    TRIGGERS,
    StudyConfig,
)

# Maps each indicator category to the single measure it supports.
_CATEGORY_TO_MEASURE = {
    ATTACK: "AsthmaAttack",
    PREDNISOLONE: "Prednisolone",
    ADMISSION: "HospitalAdmission",
    CASUALTY: "EmergencyDeptAttendance",
    REVIEW: "AsthmaReviewInLast12Months",
    PLAN_GIVEN: "AsthmaManagementPlanGiven",
    PLAN_DECLINED: "NoAsthmaManagementPlan",
}


def trace_measure_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the source records that qualify each patient for an exacerbation class, review or plan measure.

    One row per supporting indicator, source, code list and code, even if another source supplied the indicator first.
    `weeks` is the number of weeks, from `first_week` to `last_week`, in which the indicator supports the count.
    """
    network = Network.open(spark, input_dir)
    tagged_facts = extend(
        network.tagged_facts(list(_CATEGORY_TO_MEASURE)),
        code="coalesce(code, string(concept_id))",
    )
    source_indicators = materialise(
        summarise(
            tagged_facts.withColumnRenamed("route", "code_list"),
            [*INDICATOR_KEY, "data_source", "code_list", "code"],
            records="count(*)",
            first_extract_date="min(extract_date)",
        )
    )
    spans = network.patient_spans(
        Topic.EXACERBATIONS, Topic.CARE, indicators=source_indicators
    )
    spans = materialise(spans.where("prevalent"))
    evidence_weeks = summarise(
        union(
            [
                _care_evidence(spans),
                _exacerbation_evidence(
                    spans, patient_days(source_indicators), network.study
                ),
            ]
        ),
        INDICATOR_KEY,
        weeks="sum(last_week - first_week + 1)",
        first_week=year_week("min(first_week)"),
        last_week=year_week("max(last_week)"),
    )
    return source_indicators.join(evidence_weeks, list(INDICATOR_KEY)).selectExpr(
        *PATIENT_KEY,
        f"{recode('category', _CATEGORY_TO_MEASURE)} AS measure",
        "indicator_date",
        "data_source",
        "code_list",
        "code",
        "records",
        "first_extract_date",
        "weeks",
        *SPAN_COLUMNS,
    )


def _care_evidence(spans: DataFrame) -> DataFrame:
    """Return the spans in which each review or plan record determines its measure."""
    care_rows = [
        (literal(REVIEW), "reviewed", "last_review_date"),
        (literal(PLAN_GIVEN), "plan_given", "last_plan_date"),
        (literal(PLAN_DECLINED), "plan_declined", "last_plan_date"),
    ]
    return spans.selectExpr(
        *PATIENT_KEY,
        *SPAN_COLUMNS,
        stack(care_rows, "category", "counts", "indicator_date"),
    ).where("counts")


def _exacerbation_evidence(
    spans: DataFrame, indicator_days: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return the spans in which an indicator is active and its category determines the exacerbation class.

    A trigger is active from its own week to the end of the look-back period. A hospital contact is active while its
    linked triggers are.
    """
    trigger_date_expr = f"if({has_category(*TRIGGERS)}, indicator_date, NULL)"
    link_window = day_range_window(-study.hospital_link_days, study.hospital_link_days)
    linked_days = extend(
        indicator_days.where(has_category(*EXACERBATION_CATEGORIES)),
        first_trigger=f"min({trigger_date_expr}) {link_window}",
        last_trigger=f"max({trigger_date_expr}) {link_window}",
    )
    trigger_ranges = [
        (literal(name), has_category(name), "indicator_date", "indicator_date")
        for name in TRIGGERS
    ]
    trigger_ranges += [
        (literal(name), has_category(name), "first_trigger", "last_trigger")
        for name in HOSPITAL_CONTACTS
    ]
    indicators = linked_days.selectExpr(
        *PATIENT_KEY,
        "indicator_date",
        stack(trigger_ranges, "category", "happened", "since", "until"),
    )
    category_expr = recode(
        "exacerbation_class",
        {measure: category for category, measure in _CATEGORY_TO_MEASURE.items()},
    )
    category_spans = spans.selectExpr(
        *PATIENT_KEY, *SPAN_COLUMNS, f"{category_expr} AS category"
    )
    overlaps = extend(
        indicators.where("happened AND since IS NOT NULL").join(
            category_spans, [*PATIENT_KEY, "category"]
        ),
        first_week=f"greatest(first_week, {week_number_expr('since')})",
        last_week=f"least(last_week, {week_number_expr('until')} + {study.exacerbation_lookback_weeks})",
    )
    return overlaps.where("first_week <= last_week")
