"""Reports on the registered population by subgroup, disease register and infection."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import iso_year, week_from_iso, year_week
from cohortlens.functions.expressions import literal, stack
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import materialise
from cohortlens.operators.spans import SPAN_COLUMNS, explode_weeks, running_totals
from cohortlens.plans.cohort import (
    diagnosis_spans,
    normalise_risk_groups,
    last_incident_week,
)
from cohortlens.plans.network import Network, Topic
from cohortlens.plans.timeline import ILLNESS_COLUMNS
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import INFECTIONS, NO_EXACERBATION

ANNUAL_INFECTIONS = Table(
    "annual_infections",
    """iso_year int, practice_id string, has_asthma boolean, category string, patient_weeks bigint,
    infection_days bigint, infected_patients bigint, rate_per_1000_years double""",
    partition_by=("iso_year",),
)


def subgroup_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a cube of network-wide weekly counts by sex, age band and smoking status, with 'All' for subtotals.

    Shows how exacerbations and missed reviews are distributed across subgroups. Combinations without patients
    are omitted.
    """
    dimensions = ["sex", "age_band", "smoking_status"]
    metrics = {
        "patients": "1",
        "asthma_patients": "int(prevalent)",
        "exacerbations": f"int(exacerbation_class != {literal(NO_EXACERBATION)})",
        "reviewed": "int(reviewed)",
    }
    spans = Network.open(spark, input_dir).patient_spans(
        Topic.EXACERBATIONS, Topic.CARE, Topic.SMOKING
    )
    subgroup_counts = explode_weeks(
        running_totals(spans, dimensions, metrics).where("patients > 0")
    )
    for name in dimensions:
        subgroup_counts = extend(
            subgroup_counts, **{name: f"explode(array({name}, 'All'))"}
        )
    totals = summarise(
        subgroup_counts,
        ["week", *dimensions],
        **{name: f"sum({name})" for name in metrics},
    )
    return totals.selectExpr(f"{year_week('week')} AS year_week", *dimensions, *metrics)


def risk_group_prevalence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly prevalence, incidence and overlap with asthma for each disease register.

    Uses the same rules as the asthma measures. `patients` is the practice's full denominator. Registers with no
    patients in a week are omitted for that week.
    """
    network = Network.open(spark, input_dir)
    patient_spans = materialise(
        network.patient_spans(Topic.ASTHMA).selectExpr(
            *PATIENT_KEY, *SPAN_COLUMNS, "prevalent AS has_asthma"
        )
    )
    diagnoses = diagnosis_spans(
        normalise_risk_groups(network.inputs["episodes"]),
        network.weeks,
        [*PATIENT_KEY, "risk_group"],
    )
    incident_end_week = last_incident_week("onset_date", network.study)
    phases = [
        ("true", "first_week", f"least(last_week, {incident_end_week})"),
        ("false", f"greatest(first_week, {incident_end_week} + 1)", "last_week"),
    ]
    risk_group_spans = diagnoses.selectExpr(
        *PATIENT_KEY, "risk_group", stack(phases, "is_new", "listed_from", "listed_to")
    )
    overlaps = extend(
        patient_spans.join(risk_group_spans, list(PATIENT_KEY)),
        first_week="greatest(first_week, listed_from)",
        last_week="least(last_week, listed_to)",
    ).where("first_week <= last_week")
    metrics = {
        "prevalent": "1",
        "incident": "int(is_new)",
        "with_asthma": "int(has_asthma)",
    }
    risk_group_counts = explode_weeks(
        running_totals(overlaps, ["practice_id", "risk_group"], metrics).where(
            "prevalent > 0"
        )
    )
    denominators = explode_weeks(
        running_totals(patient_spans, ["practice_id"], {"patients": "1"})
    )
    return risk_group_counts.join(denominators, ["practice_id", "week"]).selectExpr(
        f"{year_week('week')} AS year_week",
        "practice_id",
        "risk_group",
        "patients",
        *metrics,
    )


def annual_infection_dataset(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return respiratory infection counts and rates by practice, ISO year and asthma status.

    An infection counts only if the patient is in that week's denominator, and is grouped by that week's asthma status.
    """
    spans = Network.open(spark, input_dir).patient_spans(Topic.ASTHMA, Topic.ILLNESS)
    years_expr = f"sequence({iso_year('first_week')}, {iso_year('last_week')})"
    spans_by_year = spans.selectExpr("*", f"explode({years_expr}) AS iso_year")
    year_start = week_from_iso("iso_year", "1")
    next_year_start = week_from_iso("(iso_year + 1)", "1")
    group_cols = ["iso_year", "practice_id", "has_asthma"]
    infection_cols = [ILLNESS_COLUMNS[category] for category in INFECTIONS]
    # A span with an infection is one week long, so its infection days are never double-counted across years.
    patient_totals = summarise(
        spans_by_year.withColumnRenamed("prevalent", "has_asthma"),
        [*group_cols, "patient_id"],
        weeks=f"sum(least(last_week + 1, {next_year_start}) - greatest(first_week, {year_start}))",
        **{name: f"sum({name})" for name in infection_cols},
    )
    yearly_totals = summarise(
        patient_totals.selectExpr(
            *group_cols,
            "weeks",
            stack(zip(map(literal, INFECTIONS), infection_cols), "category", "days"),
        ),
        [*group_cols, "category"],
        patient_weeks="sum(weeks)",
        infection_days="sum(days)",
        infected_patients="count_if(days > 0)",
        rate_per_1000_years="sum(days) * 1000 * 365.25D / (7 * sum(weeks))",
    )
    store = TableStore(spark, store_dir)
    store.replace(ANNUAL_INFECTIONS, yearly_totals)
    return store.read(ANNUAL_INFECTIONS)


def prevalence_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the week-over-week change in each practice's asthma patient count.

    Counts patients who joined or left the denominator with asthma, and those whose asthma was diagnosed or resolved
    while in it. Weeks without any such transition are omitted.
    """
    network = Network.open(spark, input_dir)
    weeks = network.weeks
    spans = network.patient_spans(Topic.ASTHMA)
    # Emit each span's status as current in its first week and as previous in the week after it ends. Null means not registered.
    boundaries = [
        ("first_week", "NULL", "prevalent"),
        ("last_week + 1", "prevalent", "NULL"),
    ]
    transitions = summarise(
        spans.selectExpr(
            *PATIENT_KEY, stack(boundaries, "week", "had_asthma", "has_asthma")
        ),
        [*PATIENT_KEY, "week"],
        had_asthma="max(had_asthma)",
        has_asthma="max(has_asthma)",
    ).where(
        f"week > {weeks.start} AND week < {weeks.stop} AND (had_asthma IS TRUE) != (has_asthma IS TRUE)"
    )
    return summarise(
        extend(transitions, year_week=year_week("week")),
        ["year_week", "practice_id"],
        joined="count_if(had_asthma IS NULL)",
        diagnosed="count_if(NOT had_asthma)",
        resolved="count_if(NOT has_asthma)",
        left_practice="count_if(has_asthma IS NULL)",
        net_change="count_if(has_asthma) - count_if(had_asthma)",
    )
