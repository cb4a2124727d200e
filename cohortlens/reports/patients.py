"""Patient histories and patient worklists for practices."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import week_end_date
from cohortlens.functions.expressions import array_literal, literal
from cohortlens.operators.frames import extend, over, summarise
from cohortlens.operators.periods import OPEN_END, merge_periods
from cohortlens.operators.placement import materialise
from cohortlens.operators.ranking import number_rows
from cohortlens.plans.cohort import asthma_episodes, normalise_risk_groups
from cohortlens.plans.exacerbations import (
    EXACERBATION_CATEGORIES,
    day_range_window,
    illness_episodes,
)
from cohortlens.plans.indicators import has_category
from cohortlens.plans.network import Network, Topic
from cohortlens.plans.smoking import status_periods
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.study import (
    EXACERBATION_CLASSES,
    INHALERS,
    NO_EXACERBATION,
    PREVENTER,
    RELIEVERS,
    VACCINE_AGE_BAND,
)


def smoking_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each patient's resolved smoking status periods, for point-in-time lookups.

    Same-day conflicts are resolved by precedence: active smoker, then non-smoker, then ex-smoker. A patient recorded
    as a non-smoker after having smoked is classified as an ex-smoker.
    """
    return status_periods(Inputs.from_folder(spark, input_dir)["smoking_events"])


def merged_risk_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each patient's continuous periods on each disease register. Open periods have a null `end_date`.

    Overlapping, duplicate and adjacent episodes are merged; `source_rows` counts the episodes in each period.
    """
    episodes = normalise_risk_groups(Inputs.from_folder(spark, input_dir)["episodes"])
    return extend(
        merge_periods(episodes, [*PATIENT_KEY, "risk_group"]),
        end_date=f"nullif(end_date, {OPEN_END})",
    )


def patient_recall_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each practice's asthma patients who need a review, a plan or a vaccination as of the latest week.

    `call_order` ranks patients by most severe recent exacerbation, then by longest wait for a review.
    """
    network = Network.open(spark, input_dir)
    patients = network.latest_patients(
        Topic.EXACERBATIONS, Topic.CARE, Topic.VACCINATION
    ).where("prevalent")
    recall_patients = patients.selectExpr(
        *PATIENT_KEY,
        "NOT reviewed AS needs_review",
        "NOT plan_given AS needs_plan",
        f"age_band = {literal(VACCINE_AGE_BAND)} AND NOT vaccinated AS needs_vaccine",
        "exacerbation_class",
        "last_review_date",
        f"array_position({array_literal([*EXACERBATION_CLASSES, NO_EXACERBATION])}, exacerbation_class) AS urgency",
    ).where("needs_review OR needs_plan OR needs_vaccine")
    ranked_patients = number_rows(
        recall_patients, ["practice_id"], ["urgency", "last_review_date", "patient_id"]
    )
    return ranked_patients.withColumnRenamed("position", "call_order").drop(
        "urgency", "group_size"
    )


def reliever_overuse(
    spark: SparkSession, input_dir: str, min_reliever_days: int = 12
) -> DataFrame:
    """Return patients issued relievers on at least `min_reliever_days` days in a rolling 365-day window.

    Registration and diagnosis are ignored. `first_flag_date` is when the threshold was first reached. `peak_date`
    is the end of the earliest window with the highest count, and `preventer_days` is counted over that window.
    """
    rolling_window = day_range_window(-364, 0)
    rolling_counts = extend(
        Network.open(spark, input_dir).patient_days(*INHALERS),
        reliever_days=f"count_if({has_category(*RELIEVERS)}) {rolling_window}",
        preventer_days=f"count_if({has_category(PREVENTER)}) {rolling_window}",
    )
    return summarise(
        rolling_counts.where(
            f"{has_category(*RELIEVERS)} AND reliever_days >= {min_reliever_days}"
        ),
        PATIENT_KEY,
        first_flag_date="min(indicator_date)",
        peak="min(struct(-reliever_days, indicator_date, reliever_days, preventer_days))",
    ).selectExpr(
        *PATIENT_KEY,
        "first_flag_date",
        "peak.indicator_date AS peak_date",
        "peak.reliever_days AS peak_reliever_days",
        "peak.preventer_days",
    )


def treated_without_diagnosis(
    spark: SparkSession, input_dir: str, min_inhaler_days: int = 2
) -> DataFrame:
    """Return registered patients not on the asthma register who were issued inhalers repeatedly in the last year.

    These patients are excluded from every asthma measure. `had_asthma` flags those who were previously on the
    register.
    """
    network = Network.open(spark, input_dir)
    inhaler_days = network.patient_days(*INHALERS)
    end = literal(week_end_date(network.weeks.stop - 1))
    treated_patients = summarise(
        inhaler_days.where(
            f"indicator_date >= add_months({end}, -12) AND indicator_date <= {end}"
        ),
        PATIENT_KEY,
        inhaler_days="count(*)",
        last_inhaler_date="max(indicator_date)",
    ).where(f"inhaler_days >= {min_inhaler_days}")
    first_diagnoses = summarise(
        asthma_episodes(network.inputs["episodes"]),
        PATIENT_KEY,
        first_diagnosed="min(start_date)",
    )
    return (
        network.latest_patients(Topic.ASTHMA)
        .where("NOT prevalent")
        .join(treated_patients, list(PATIENT_KEY))
        .join(first_diagnoses, list(PATIENT_KEY), "left")
        .selectExpr(
            *PATIENT_KEY,
            "age",
            "inhaler_days",
            "last_inhaler_date",
            f"coalesce(first_diagnosed <= {end}, false) AS had_asthma",
        )
    )


def repeat_steroid_courses(
    spark: SparkSession, input_dir: str, min_courses: int = 2
) -> DataFrame:
    """Return current asthma patients with at least `min_courses` prednisolone-treated exacerbations in the last year.

    These patients are candidates for specialist review. Exacerbations are counted by start date.
    """
    network = Network.open(spark, input_dir)
    exacerbations = illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES), network.study
    )
    end = literal(week_end_date(network.weeks.stop - 1))
    course_counts = summarise(
        exacerbations.where(
            f"prednisolone_days > 0 AND start_date >= add_months({end}, -12) AND start_date <= {end}"
        ),
        PATIENT_KEY,
        courses="count(*)",
        last_course_date="max(start_date)",
    )
    asthma_patients = network.latest_patients(Topic.ASTHMA).where("prevalent")
    return course_counts.where(f"courses >= {min_courses}").join(
        asthma_patients, list(PATIENT_KEY), "left_semi"
    )


def preventer_coverage(
    spark: SparkSession, input_dir: str, supply_days: int = 30
) -> DataFrame:
    """Compute each current asthma patient's proportion of days covered by a preventer over the last 365 days.

    Prescriptions have no quantity, so each issue is assumed to last `supply_days`, without stockpiling.
    """
    network = Network.open(spark, input_dir)
    preventer_days = network.patient_days(PREVENTER)
    end = literal(week_end_date(network.weeks.stop - 1))
    supply_periods = preventer_days.where(
        f"indicator_date > date_sub({end}, {364 + supply_days})"
    ).selectExpr(
        *PATIENT_KEY,
        f"greatest(indicator_date, date_sub({end}, 364)) AS start_date",
        f"least(date_add(indicator_date, {supply_days - 1}), {end}) AS end_date",
    )
    coverage = summarise(
        merge_periods(supply_periods, PATIENT_KEY),
        PATIENT_KEY,
        days="sum(datediff(end_date, start_date) + 1)",
    )
    return (
        network.latest_patients(Topic.ASTHMA)
        .where("prevalent")
        .join(coverage, list(PATIENT_KEY), "left")
        .selectExpr(
            *PATIENT_KEY,
            "coalesce(days, 0) AS covered_days",
            "covered_days / 365 AS covered_share",
        )
    )


def audit_sample(
    spark: SparkSession, input_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible simple random sample of each practice's current asthma patients, with sampling weights.

    Patients are ordered by a seeded hash, so the result is independent of input order and partitioning. Each
    task keeps only its first `size` rows per practice before the shuffle.
    """
    patients = (
        Network.open(spark, input_dir).latest_patients(Topic.ASTHMA).where("prevalent")
    )
    eligible_patients = materialise(patients.selectExpr(*PATIENT_KEY))
    practice_weights = summarise(
        eligible_patients,
        ["practice_id"],
        eligible="count(*)",
        weight=f"count(*) / least(count(*), {size})",
    )
    draw_order = f"xxhash64({seed}L, practice_id, patient_id), patient_id"
    return (
        extend(
            eligible_patients,
            draw_number=f"row_number() {over(['practice_id'], draw_order)}",
        )
        .where(f"draw_number <= {size}")
        .join(practice_weights, "practice_id")
        .selectExpr("practice_id", "draw_number", "patient_id", "eligible", "weight")
    )
