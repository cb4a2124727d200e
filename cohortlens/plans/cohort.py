"""Weekly cohort membership, based on practice registrations and disease registers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.dates import (
    completed_years,
    first_week_on_or_after,
    last_week_on_or_before,
    sunday,
    week_number_expr,
    year_week,
)
from cohortlens.functions.expressions import case_when, literal
from cohortlens.functions.text import label
from cohortlens.operators.frames import extend
from cohortlens.operators.spans import (
    SPAN_COLUMNS,
    clip,
    explode_weeks,
    resolve_overlaps_by_min,
)
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import AGE_BANDS, ASTHMA_REGISTER, StudyConfig


def age_band(age: str) -> str:
    """Build a SQL expression that maps an age to the name of its age band."""
    return case_when(
        {band: f"{age} >= {min_age}" for band, min_age in reversed(AGE_BANDS.items())}
    )


def qualifying_spells(
    registrations: DataFrame, weeks: range, study: StudyConfig
) -> DataFrame:
    """Return each spell's span of weeks, from birth onwards, where both the week and its lead-in are fully covered."""
    first_eligible_week = (
        f"{first_week_on_or_after('start_date')} + {study.lead_in_weeks}"
    )
    valid_spells = registrations.where(
        "birthday IS NOT NULL AND start_date IS NOT NULL"
    )
    return clip(
        valid_spells,
        f"greatest({first_eligible_week}, {week_number_expr('birthday')})",
        last_week_on_or_before("end_date"),
        weeks,
    )


def registration_spans(
    registrations: DataFrame, weeks: range, study: StudyConfig
) -> DataFrame:
    """Return each patient's disjoint spans in the weekly denominator, with `birthday` and `sex`.

    When overlapping spells conflict, the latest start date takes precedence, then the earliest birthday.
    """
    spells = extend(
        qualifying_spells(registrations, weeks, study),
        spell="struct(-unix_date(start_date) AS recency, birthday, upper(rtrim(sex)) AS sex)",
    )
    return resolve_overlaps_by_min(spells, PATIENT_KEY, "spell").selectExpr(
        *PATIENT_KEY, *SPAN_COLUMNS, "spell.birthday", "spell.sex"
    )


def normalise_risk_groups(episodes: DataFrame) -> DataFrame:
    """Normalise variants of each `risk_group` to a canonical label."""
    return extend(episodes, risk_group=label("risk_group"))


def asthma_episodes(episodes: DataFrame) -> DataFrame:
    """Filter episodes to those on the asthma register."""
    return normalise_risk_groups(episodes).where(
        f"risk_group = {literal(ASTHMA_REGISTER)}"
    )


def diagnosis_spans(
    episodes: DataFrame, weeks: range, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Return disjoint spans of the weeks that overlap an episode, with the earliest active start as `onset_date`.

    Episodes are ignored once they have ended, so a relapse has a new onset.
    """
    valid_episodes = episodes.where("start_date IS NOT NULL").withColumnRenamed(
        "start_date", "onset_date"
    )
    return resolve_overlaps_by_min(
        clip(
            valid_episodes,
            week_number_expr("onset_date"),
            week_number_expr("end_date"),
            weeks,
        ),
        keys,
        "onset_date",
    )


def last_incident_week(onset_date: str, study: StudyConfig) -> str:
    """Build a SQL expression for the last week in which a diagnosis counts as incident."""
    return f"({week_number_expr(onset_date)} + {study.lead_in_weeks})"


def explode_patient_weeks(spans: DataFrame) -> DataFrame:
    """Explode patient spans into one row per week, adding `year_week` and the `age` on that week's Sunday."""
    patient_weeks = extend(
        explode_weeks(spans), year_week=year_week("week"), week_end=sunday("week")
    )
    return extend(patient_weeks, age=completed_years("birthday", "week_end"))
