"""Build each patient's weekly state as spans of weeks over which it is constant.

Each topic reduces its records to a `History`: the weeks in which its state may change, and the expressions
that derive columns from that state. `patient_spans` then joins all histories in a single pass. Cost scales with
the number of changes rather than patient-weeks, and each table is read once regardless of the number of weeks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.functions.dates import (
    anniversary,
    completed_years,
    first_week_on_or_after,
    sunday,
    week_number_expr,
)
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.spans import SPAN_COLUMNS, forward_fill, running_totals
from cohortlens.plans import cohort, smoking
from cohortlens.plans.exacerbations import (
    EXACERBATION_CATEGORIES,
    FLAGS,
    MOST_SEVERE_CLASS,
    link_triggers,
)
from cohortlens.plans.indicators import has_category
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import (
    AGE_BANDS,
    ATTACK,
    CARE,
    INFECTIONS,
    INHALERS,
    PLAN_DECLINED,
    PLAN_GIVEN,
    PREVENTER,
    RELIEVERS,
    REVIEW,
    StudyConfig,
)

# Maps each category counted by `illness_history` to the column holding its weekly day count.
ILLNESS_COLUMNS = {
    category: f"{category.lower()}_days" for category in (*INFECTIONS, ATTACK)
}


@dataclass(frozen=True)
class History:
    """Change points (`marks`) for `forward_fill`, and the columns derived from their state at a span's `first_week`.

    A column expression may reference preceding columns, including those of earlier histories.
    """

    marks: DataFrame
    columns: Mapping[str, str]


def patient_spans(
    registration: History, other_histories: Sequence[History], weeks: range
) -> DataFrame:
    """Return the spans in which each patient is registered, with the columns of all histories."""
    histories = [registration, *other_histories]
    spans = forward_fill((history.marks for history in histories), PATIENT_KEY, weeks)
    columns = [
        f"{expr} AS {name}"
        for history in histories
        for name, expr in history.columns.items()
    ]
    return spans.where(_is_span_active("registration")).selectExpr(
        *PATIENT_KEY, *SPAN_COLUMNS, *columns
    )


def registration_history(
    registrations: DataFrame, weeks: range, study: StudyConfig
) -> History:
    """Track `birthday`, `sex`, `age` in the span's first week, and `age_band`. A new band starts a new span."""
    band_changes = [
        week_number_expr(anniversary("birthday", age))
        for age in AGE_BANDS.values()
        if age
    ]
    spans = cohort.registration_spans(registrations, weeks, study)
    return History(
        _spans_to_change_points(
            spans, "registration", ["birthday", "sex"], band_changes
        ),
        {
            "birthday": "registration.birthday",
            "sex": "registration.sex",
            "age": completed_years("birthday", sunday("first_week")),
            "age_band": cohort.age_band("age"),
        },
    )


def asthma_history(episodes: DataFrame, weeks: range, study: StudyConfig) -> History:
    """Track asthma diagnosis status as `prevalent`, `onset_date` and `incident`."""
    spans = cohort.diagnosis_spans(cohort.asthma_episodes(episodes), weeks)
    last_incident_week = cohort.last_incident_week("onset_date", study)
    return History(
        _spans_to_change_points(
            spans, "diagnosis", ["onset_date"], [f"{last_incident_week} + 1"]
        ),
        {
            "prevalent": _is_span_active("diagnosis"),
            "onset_date": "if(prevalent, diagnosis.onset_date, NULL)",
            "incident": f"prevalent AND first_week <= {last_incident_week}",
        },
    )


def exacerbation_history(patient_days: DataFrame, study: StudyConfig) -> History:
    """Track the flags and `exacerbation_class` of triggers in the lookback window, for prevalent patients."""
    event_week = week_number_expr("indicator_date")
    triggers = extend(
        link_triggers(
            patient_days.where(has_category(*EXACERBATION_CATEGORIES)), study
        ),
        since=f"greatest({event_week}, known_week)",
        until=f"{event_week} + {study.exacerbation_lookback_weeks}",
    )
    change_points = triggers.selectExpr(
        "*",
        _explode_change_weeks("since", "admission_week", "casualty_week", "until + 1"),
    ).selectExpr(
        *PATIENT_KEY,
        "week",
        "if(attack, until, NULL) AS attack_until",
        "if(prednisolone, until, NULL) AS prednisolone_until",
        "if(admission_week <= week, until, NULL) AS admission_until",
        "if(casualty_week <= week, until, NULL) AS casualty_until",
    )
    flags = {
        flag: f"prevalent AND coalesce({flag}_until >= first_week, false)"
        for flag in FLAGS
    }
    return History(change_points, {**flags, "exacerbation_class": MOST_SEVERE_CLASS})


def care_history(patient_days: DataFrame) -> History:
    """Track the latest management plan record and review. A plan given overrides one declined on the same day."""
    overdue_week = week_number_expr(anniversary("date_add(indicator_date, 1)", 1))
    effective_week = f"greatest({week_number_expr('indicator_date')}, known_week)"
    change_points = patient_days.where(has_category(*CARE)).selectExpr(
        *PATIENT_KEY,
        _explode_change_weeks(
            effective_week, f"if({has_category(REVIEW)}, {overdue_week}, NULL)"
        ),
        f"if({has_category(PLAN_GIVEN)}, indicator_date, NULL) AS given_on",
        f"if({has_category(PLAN_DECLINED)}, indicator_date, NULL) AS declined_on",
        f"if({has_category(REVIEW)}, indicator_date, NULL) AS reviewed_on",
    )
    return History(
        change_points,
        {
            "last_plan_date": "greatest(given_on, declined_on)",
            "plan_given": "prevalent AND coalesce(given_on = last_plan_date, false)",
            "plan_declined": "prevalent AND last_plan_date IS NOT NULL AND NOT plan_given",
            "last_review_date": "reviewed_on",
            "reviewed": f"prevalent AND coalesce(reviewed_on >= add_months({sunday('first_week')}, -12), false)",
        },
    )


def inhaler_history(patient_days: DataFrame, study: StudyConfig) -> History:
    """Track category-day counts of `relievers` and `preventers`, which are null unless a prevalent patient has both."""
    counts = {
        "relievers": " + ".join(f"int({has_category(name)})" for name in RELIEVERS),
        "preventers": f"int({has_category(PREVENTER)})",
    }
    spans = _trailing_sums(
        patient_days.where(has_category(*INHALERS)),
        counts,
        study.inhaler_lookback_weeks,
    )
    return History(
        _spans_to_change_points(
            spans.where("relievers > 0 AND preventers > 0"), "inhalers", list(counts)
        ),
        {
            name: f"if(prevalent AND {_is_span_active('inhalers')}, inhalers.{name}, NULL)"
            for name in counts
        },
    )


def illness_history(patient_days: DataFrame) -> History:
    """Track the number of days per week with each respiratory infection and with a coded attack, for all patients."""
    counts = {
        name: f"int({has_category(category)})"
        for category, name in ILLNESS_COLUMNS.items()
    }
    spans = _trailing_sums(
        patient_days.where(has_category(*ILLNESS_COLUMNS)), counts, lookback_weeks=0
    )
    return History(
        _spans_to_change_points(spans, "illness", list(counts)),
        {
            name: f"if({_is_span_active('illness')}, illness.{name}, 0)"
            for name in counts
        },
    )


def smoking_status_history(smoking_events: DataFrame, study: StudyConfig) -> History:
    """Track `smoking_status` as of the first day of each week's lead-in period, for all patients."""
    change_points = smoking.smoking_days(smoking_events).selectExpr(
        *PATIENT_KEY,
        f"{first_week_on_or_after('status_date')} + {study.lead_in_weeks} AS week",
        "struct(status_date, rank) AS smoking",
        "smoked",
    )
    return History(
        change_points,
        {"smoking_status": smoking.resolve_status("smoking.rank", "smoked")},
    )


def vaccination_history(vaccinations: DataFrame) -> History:
    """Track `vaccinated` as of each week's Sunday, for all patients."""
    dated = vaccinations.where("vaccination_date IS NOT NULL")
    earliest = summarise(dated, PATIENT_KEY, vaccinated_on="min(vaccination_date)")
    return History(
        extend(earliest, week=week_number_expr("vaccinated_on")),
        {"vaccinated": "vaccinated_on IS NOT NULL"},
    )


def _explode_change_weeks(effective_week: str, *change_weeks: str) -> str:
    """Build an `explode` expression for the week a row takes effect and the later weeks in which its effect changes."""
    weeks = ", ".join(
        [
            effective_week,
            *(f"greatest({effective_week}, {week})" for week in change_weeks),
        ]
    )
    return f"explode(array_distinct(array({weeks}))) AS week"


def _spans_to_change_points(
    spans: DataFrame,
    state_column: str,
    fields: Sequence[str],
    change_weeks: Sequence[str] = (),
) -> DataFrame:
    """Convert disjoint spans to change points.

    The state struct starts with `last_week`, so its maximum is the state of the latest span.
    """
    clamped_weeks = (f"least({week}, last_week + 1)" for week in change_weeks)
    return spans.selectExpr(
        *PATIENT_KEY,
        _explode_change_weeks("first_week", *clamped_weeks, "last_week + 1"),
        f"struct(last_week, {', '.join(fields)}) AS {state_column}",
    )


def _is_span_active(state_column: str) -> str:
    """Build a predicate checking that the latest span from `_spans_to_change_points` has not ended."""
    return f"coalesce({state_column}.last_week >= first_week, false)"


def _trailing_sums(
    patient_days: DataFrame, value_exprs: Mapping[str, str], lookback_weeks: int
) -> DataFrame:
    """Return disjoint spans with each patient's rolling sums over the current week and the preceding `lookback_weeks`."""
    event_week = week_number_expr("indicator_date")
    spans = extend(
        patient_days,
        first_week=f"greatest({event_week}, known_week)",
        last_week=f"{event_week} + {lookback_weeks}",
    )
    # Use a conditional instead of a filter so `patient_days` has the same plan for all topics and its scan is reused.
    masked_exprs = {
        name: f"if(first_week <= last_week, {expr}, 0)"
        for name, expr in value_exprs.items()
    }
    if lookback_weeks:
        return running_totals(spans, PATIENT_KEY, masked_exprs)
    return summarise(
        spans,
        [*PATIENT_KEY, *SPAN_COLUMNS],
        **{name: f"sum({expr})" for name, expr in masked_exprs.items()},
    )
