"""Map indicators and records to the weeks they affect, and compact patient history to the state later weeks need."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cohortlens.functions.dates import (
    anniversary,
    week_start_date,
    first_week_on_or_after,
    week_end_date,
    week_number_expr,
)
from cohortlens.functions.expressions import literal, is_in, recode
from cohortlens.operators.frames import extend, over, summarise, union
from cohortlens.operators.placement import as_lookup
from cohortlens.operators.spans import SPAN_COLUMNS, clip, explode_weeks, running_totals
from cohortlens.plans.cohort import asthma_episodes, qualifying_spells
from cohortlens.plans.smoking import STATUS_RANKS, smoking_days
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.study import (
    ACTIVE_SMOKER,
    CARE,
    HOSPITAL_CONTACTS,
    INHALERS,
    REVIEW,
    TRIGGERS,
    StudyConfig,
)


def relevant_date_range(weeks: range, study: StudyConfig) -> tuple[date, date]:
    """Return the first and last indicator dates that can affect `weeks`. Care records have no lower bound."""
    link_window = timedelta(days=study.hospital_link_days)
    lookback = max(study.exacerbation_lookback_weeks, study.inhaler_lookback_weeks)
    return (
        week_start_date(weeks.start - lookback) - link_window,
        week_end_date(weeks.stop - 1) + link_window,
    )


def with_affected_weeks(
    indicators: DataFrame, weeks: range, study: StudyConfig
) -> DataFrame:
    """Add the span of weeks whose measures each indicator can affect, dropping indicators that affect none.

    A trigger or inhaler affects its own week and later weeks whose lookback includes it. A hospital contact affects the
    weeks of any trigger it could be linked to. A review affects one year, and a plan record affects all later weeks.
    """
    link_days = study.hospital_link_days
    event_week = week_number_expr("indicator_date")
    last_week_by_categories = {
        TRIGGERS: f"{event_week} + {study.exacerbation_lookback_weeks}",
        HOSPITAL_CONTACTS: f"{week_number_expr(f'date_add(indicator_date, {link_days})')} + {study.exacerbation_lookback_weeks}",
        INHALERS: f"{event_week} + {study.inhaler_lookback_weeks}",
        (
            REVIEW,
        ): f"{week_number_expr(anniversary('date_add(indicator_date, 1)', 1))} - 1",
    }
    last_week_cases = " ".join(
        f"WHEN {is_in('category', names)} THEN {week}"
        for names, week in last_week_by_categories.items()
    )
    first_week = week_number_expr(
        f"date_sub(indicator_date, if({is_in('category', HOSPITAL_CONTACTS)}, {link_days}, 0))"
    )
    measure_indicators = indicators.where(
        is_in("category", (*TRIGGERS, *HOSPITAL_CONTACTS, *INHALERS, *CARE))
    )
    return clip(measure_indicators, first_week, f"CASE {last_week_cases} END", weeks)


def filter_relevant_indicators(
    indicators: DataFrame, practice_weeks: DataFrame, weeks: range, study: StudyConfig
) -> DataFrame:
    """Keep indicators that affect one of their practice's weeks in `practice_weeks`, which must all lie in `weeks`."""
    # Encode each practice's weeks as a mask with one character per week, so spans can be tested without exploding them.
    week_mask = f"transform(sequence({weeks.start}, {weeks.stop - 1}), week -> if(array_contains(weeks, week), 'x', '.'))"
    calendars = summarise(practice_weeks, ["practice_id"], weeks="collect_set(week)")
    calendars = as_lookup(
        calendars.selectExpr("practice_id", f"array_join({week_mask}, '') AS calendar")
    )
    indicator_spans = with_affected_weeks(indicators, weeks, study).join(
        calendars, "practice_id"
    )
    span_mask = (
        f"substr(calendar, first_week - {weeks.start - 1}, last_week - first_week + 1)"
    )
    return indicator_spans.where(f"contains({span_mask}, 'x')").select(
        *indicators.columns
    )


def record_digests(inputs: Inputs, weeks: range, study: StudyConfig) -> DataFrame:
    """Compute a `digest` per practice and `week` of the spells, episodes, smoking records and vaccinations affecting it.

    The digest is a sum of hashes, so it is independent of row order and file layout, and is partially aggregated before
    any shuffle. End dates bound the span instead of being hashed, so closing a spell changes only later weeks' digests.
    """
    episodes = asthma_episodes(inputs["episodes"]).where("start_date IS NOT NULL")
    smoking = inputs["smoking_events"].where("status_date IS NOT NULL")
    vaccinations = inputs["vaccinations"].where("vaccination_date IS NOT NULL")
    status_week = f"{first_week_on_or_after('status_date')} + {study.lead_in_weeks}"
    spans = {
        "birthday, sex, start_date": qualifying_spells(
            inputs["registrations"], weeks, study
        ),
        "start_date": clip(
            episodes,
            week_number_expr("start_date"),
            week_number_expr("end_date"),
            weeks,
        ),
        "status_date, status": clip(smoking, status_week, "NULL", weeks),
        "vaccination_date": clip(
            vaccinations, week_number_expr("vaccination_date"), "NULL", weeks
        ),
    }
    hashed = union(
        df.selectExpr(
            "practice_id",
            *SPAN_COLUMNS,
            f"xxhash64({table_index}, patient_id, {hash_columns}) AS hash",
        )
        for table_index, (hash_columns, df) in enumerate(spans.items())
    )
    totals = running_totals(
        hashed, ["practice_id"], {"digest": "CAST(hash AS decimal(19))"}
    )
    return explode_weeks(totals.where("digest != 0"))


def registration_state(registrations: DataFrame, settled: date) -> DataFrame:
    """Drop spells that ended before the `settled` cutoff date, since they cannot affect later weeks."""
    return registrations.where(_not_ended_before(settled))


def episode_state(episodes: DataFrame, settled: date) -> DataFrame:
    """Keep only asthma episodes that had not ended before the `settled` cutoff, since a relapse has its own onset date."""
    return asthma_episodes(episodes).where(_not_ended_before(settled))


def care_state(care: DataFrame, settled: date) -> DataFrame:
    """Keep the latest care indicator per patient and category as of the `settled` cutoff, plus all later ones."""
    with_later_date = extend(
        care, later=f"if(indicator_date > {literal(settled)}, indicator_date, NULL)"
    )
    return summarise(
        with_later_date,
        [*PATIENT_KEY, "category", "later"],
        indicator_date="max(indicator_date)",
    ).drop("later")


def vaccination_state(vaccinations: DataFrame) -> DataFrame:
    """Return each patient's first vaccination, since later ones do not affect any week."""
    dated = vaccinations.where("vaccination_date IS NOT NULL")
    return summarise(dated, PATIENT_KEY, vaccination_date="min(vaccination_date)")


def smoking_state(smoking_events: DataFrame, settled: date) -> DataFrame:
    """Return the records needed to resolve smoking status from the `settled` cutoff onwards, one per patient-day.

    Up to the cutoff, two records determine the status: the latest, and one showing that the patient has ever smoked.
    An active smoker record is permanent evidence, so that patient's other records are dropped. An ex-smoker record can
    be overridden by a late-arriving non-smoker record for the same day, so all other patients retain their remaining
    records, flagged as `dormant`.
    """
    on_or_before_cutoff = f"status_date <= {literal(settled)}"
    days = extend(
        smoking_days(smoking_events),
        latest=f"max(if({on_or_before_cutoff}, status_date, NULL)) {over(PATIENT_KEY)}",
        proof=f"min(if({on_or_before_cutoff} AND smoked, struct(rank, status_date), NULL)) {over(PATIENT_KEY)}",
    )
    days = extend(
        days,
        dormant=f"{on_or_before_cutoff} AND status_date != latest AND NOT status_date <=> proof.status_date",
    )
    retained = days.where(
        f"NOT (dormant AND proof.rank <=> {STATUS_RANKS[ACTIVE_SMOKER]})"
    )
    status = recode("rank", {rank: name for name, rank in STATUS_RANKS.items()})
    return retained.selectExpr(
        *PATIENT_KEY, "status_date", f"{status} AS status", "dormant"
    )


def _not_ended_before(cutoff_date: date) -> str:
    return f"end_date IS NULL OR end_date >= {literal(cutoff_date)}"
