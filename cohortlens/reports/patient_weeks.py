"""Panel data underlying the practice-level figures, with one row per patient and week.

Patient spans are exploded into weeks in the final stage, so the panel itself is never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import literal
from cohortlens.functions.statistics import rounded_quotient
from cohortlens.operators.placement import repartition_for_fanout
from cohortlens.plans.cohort import age_band, explode_patient_weeks, registration_spans
from cohortlens.plans.exacerbations import FLAGS
from cohortlens.plans.network import MEASURED_TOPICS, Network, Topic
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import NO_EXACERBATION


def _select_patient_weeks(spans: DataFrame, *columns: str) -> DataFrame:
    return explode_patient_weeks(spans).selectExpr("year_week", *PATIENT_KEY, *columns)


def registered_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the weekly denominator: patients registered throughout the week and its lead-in, with sex and age.

    A single spell must cover the whole period; adjacent spells are not merged. Age is as of the week's Sunday.
    """
    network = Network.open(spark, input_dir)
    spans = registration_spans(
        network.inputs["registrations"], network.weeks, network.study
    )
    return _select_patient_weeks(
        repartition_for_fanout(spans, *PATIENT_KEY, "first_week"),
        "sex",
        "age",
        f"{age_band('age')} AS age_band",
    )


def asthma_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the registered patients with asthma in each week, with onset date and incident flag.

    Any asthma episode that overlaps the week counts. A case is `incident` if the earliest such episode began in
    the week or its lead-in.
    """
    spans = Network.open(spark, input_dir).patient_spans(Topic.ASTHMA)
    return _select_patient_weeks(spans.where("prevalent"), "onset_date", "incident")


def exacerbation_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return asthma patients with a trigger in the week or the previous four, and their most severe class.

    A trigger is a coded `attack` or an issue of `prednisolone`. `admission` and `casualty` are hospital
    contacts linked to one of those triggers, and may fall just outside the five-week window.
    """
    spans = Network.open(spark, input_dir).patient_spans(Topic.EXACERBATIONS)
    return _select_patient_weeks(
        spans.where(f"exacerbation_class != {literal(NO_EXACERBATION)}"),
        *FLAGS,
        "exacerbation_class",
    )


def inhaler_ratio_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ratio of reliever days to preventer days for asthma patients issued both in a week.

    Each drug class counts once per day, regardless of the number of items issued. A high ratio suggests
    poorly controlled asthma.
    """
    spans = (
        Network.open(spark, input_dir)
        .patient_spans(Topic.INHALERS)
        .where("relievers IS NOT NULL")
    )
    return _select_patient_weeks(
        spans,
        "relievers",
        "preventers",
        f"{rounded_quotient('relievers', 'preventers')} AS ratio",
    )


def care_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each asthma patient's latest management plan record and latest review as of each week's Sunday.

    `reviewed` is true if the latest review was within twelve months. For a patient with no plan record, neither
    `plan_given` nor `plan_declined` is true.
    """
    spans = Network.open(spark, input_dir).patient_spans(Topic.CARE).where("prevalent")
    return _select_patient_weeks(
        spans,
        "last_plan_date",
        "plan_given",
        "plan_declined",
        "last_review_date",
        "reviewed",
    )


def patient_week_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly diagnosis, exacerbation, plan, review, inhaler, smoking and vaccine features per registered patient.

    Smoking and vaccination are populated for all patients. The other clinical features are false, 'None' or null
    unless the patient is `prevalent`. Aggregating these rows gives the practice-week table.
    """
    return _select_patient_weeks(
        Network.open(spark, input_dir).patient_spans(*MEASURED_TOPICS),
        "sex",
        "age",
        "age_band",
        "prevalent",
        "incident",
        "exacerbation_class",
        "plan_given",
        "plan_declined",
        "reviewed",
        "relievers",
        "preventers",
        "smoking_status",
        "vaccinated",
    )
