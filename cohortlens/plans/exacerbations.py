"""Link triggers (coded attacks and prednisolone issues) to hospital contacts and group them into episodes."""

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import case_when
from cohortlens.operators.frames import extend, summarise, within
from cohortlens.operators.periods import assign_sessions
from cohortlens.plans.indicators import has_category
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import (
    ADMISSION,
    ATTACK,
    CASUALTY,
    EXACERBATION_CLASSES,
    HOSPITAL_CONTACTS,
    NO_EXACERBATION,
    PREDNISOLONE,
    TRIGGERS,
    StudyConfig,
)

EXACERBATION_CATEGORIES = (*TRIGGERS, *HOSPITAL_CONTACTS)
FLAGS = ("attack", "prednisolone", "admission", "casualty")
MOST_SEVERE_CLASS = case_when(EXACERBATION_CLASSES, NO_EXACERBATION)


def day_range_window(start_offset: int, end_offset: int) -> str:
    """Build a per-patient OVER clause spanning `start_offset` to `end_offset` days from the current row's date.

    This replaces a range self-join with a single sorted pass that generates no row pairs.
    """
    return within(PATIENT_KEY, "indicator_date", start_offset, end_offset)


def link_triggers(days: DataFrame, study: StudyConfig) -> DataFrame:
    """Filter `patient_days` to trigger days and add the four `FLAGS`.

    `admission_week` and `casualty_week` are the first weeks in which a linked contact was known.
    """
    link_window = day_range_window(-study.hospital_link_days, study.hospital_link_days)
    linked = extend(
        days,
        admission_week=f"min(if({has_category(ADMISSION)}, known_week, NULL)) {link_window}",
        casualty_week=f"min(if({has_category(CASUALTY)}, known_week, NULL)) {link_window}",
    )
    return extend(
        linked.where(has_category(*TRIGGERS)),
        attack=has_category(ATTACK),
        prednisolone=has_category(PREDNISOLONE),
        admission="admission_week IS NOT NULL",
        casualty="casualty_week IS NOT NULL",
    )


def illness_episodes(
    days: DataFrame, study: StudyConfig, /, **onset_exprs: str
) -> DataFrame:
    """Sessionise each patient's triggers into episodes, numbered from 1 and classified by their most severe day.

    `onset_exprs` defines extra columns as expressions over `patient_days`, evaluated on each episode's first day.
    """
    triggers = link_triggers(
        extend(days, **onset_exprs) if onset_exprs else days, study
    )
    sessionised = assign_sessions(
        triggers,
        PATIENT_KEY,
        "indicator_date",
        "indicator_date",
        study.episode_gap_days,
    )
    episodes = summarise(
        sessionised.withColumnRenamed("session", "episode_number"),
        [*PATIENT_KEY, "episode_number"],
        start_date="min(indicator_date)",
        end_date="max(indicator_date)",
        trigger_days="count(*)",
        prednisolone_days="count_if(prednisolone)",
        **{flag: f"bool_or({flag})" for flag in FLAGS},
        **{name: f"min_by({name}, indicator_date)" for name in onset_exprs},
    )
    return extend(episodes, exacerbation_class=MOST_SEVERE_CLASS).drop(*FLAGS)
