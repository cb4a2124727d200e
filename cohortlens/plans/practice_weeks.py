"""Compute the 44 weekly measures for each practice."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.counters import PackedCounters, pack_counters
from cohortlens.functions.dates import week_columns
from cohortlens.functions.expressions import is_in
from cohortlens.functions.statistics import stddev_from_moments, scaled_quotient
from cohortlens.operators.frames import extend, scalar, summarise
from cohortlens.operators.peers import leave_one_out_total, with_week_totals
from cohortlens.operators.placement import materialise
from cohortlens.operators.spans import explode_weeks, running_totals
from cohortlens.study import (
    ACTIVE_SMOKER,
    AGE_BANDS,
    EX_SMOKER,
    EXACERBATION_CLASSES,
    NO_EXACERBATION,
    NON_SMOKER,
    UNKNOWN_SMOKER,
    VACCINE_AGE_BAND,
)

# Map the labels used in count names to patient column values.
_SEXES = {"male": "M", "female": "F"}
_BANDS = {band.lower(): band for band in AGE_BANDS}
_SMOKERS = {
    "active_smoker": ACTIVE_SMOKER,
    "non_smoker": NON_SMOKER,
    "ex_smoker": EX_SMOKER,
}
_CLASSES = {
    "emergency_dept_attendance": "EmergencyDeptAttendance",
    "hospital_admission": "HospitalAdmission",
    "prednisolone": "Prednisolone",
    "asthma_attack": "AsthmaAttack",
}


def _patient_filter(**criteria: str | bool | tuple[str, ...]) -> dict[str, tuple]:
    return {
        column: values if isinstance(values, tuple) else (values,)
        for column, values in criteria.items()
    }


def _asthma_filter(**criteria: str | bool | tuple[str, ...]) -> dict[str, tuple]:
    return _patient_filter(prevalent=True, **criteria)


# Filter criteria for each patient count, given as the allowed values per column.
PATIENT_COUNTS = {
    "total_denominator": _patient_filter(),
    "asthma_prevalence": _asthma_filter(),
    "asthma_incidence": _asthma_filter(incident=True),
    **{f"asthma_{name}": _asthma_filter(sex=sex) for name, sex in _SEXES.items()},
    **{
        f"asthma_{name}": _asthma_filter(age_band=band) for name, band in _BANDS.items()
    },
    "asthma_exacerbations": _asthma_filter(
        exacerbation_class=tuple(EXACERBATION_CLASSES)
    ),
    **{
        name: _asthma_filter(exacerbation_class=severity)
        for name, severity in _CLASSES.items()
    },
    "no_exacerbations": _asthma_filter(exacerbation_class=NO_EXACERBATION),
    **{
        f"{name}_{suffix}": _asthma_filter(exacerbation_class=severity, sex=sex)
        for suffix, sex in _SEXES.items()
        for name, severity in _CLASSES.items()
    },
    "asthma_management_plan_given": _asthma_filter(plan_given=True),
    "no_asthma_management_plan": _asthma_filter(plan_declined=True),
    "asthma_review_in_last_12_months": _asthma_filter(reviewed=True),
    **{
        f"asthma_{name}": _asthma_filter(smoking_status=status)
        for name, status in _SMOKERS.items()
    },
    "asthma_unknown_smoker_status": _asthma_filter(smoking_status=UNKNOWN_SMOKER),
    **{f"population_{name}": _patient_filter(sex=sex) for name, sex in _SEXES.items()},
    **{
        f"population_{name}": _patient_filter(age_band=band)
        for name, band in _BANDS.items()
    },
    **{
        f"population_{name}": _patient_filter(smoking_status=status)
        for name, status in _SMOKERS.items()
    },
    "asthma_pneumo_vaccine_65plus": _asthma_filter(
        vaccinated=True, age_band=VACCINE_AGE_BAND
    ),
}
INHALER_SUMS = {
    "inhaled_relievers": "coalesce(relievers, 0)",
    "preventers": "coalesce(preventers, 0)",
}
COUNT_COLUMNS = (*PATIENT_COUNTS, *INHALER_SUMS)
DEVIATION_COLUMNS = ("ratio_sd_including", "ratio_sd_excluding")

# Count, sum and sum of squares of patient ratios. These are exact, so subtracting them loses no precision.
_RATIO = f"CAST({scaled_quotient('relievers', 'preventers')} AS decimal(12, 0))"
RATIO_MOMENTS = {
    "ratio_patients": "int(relievers IS NOT NULL)",
    "ratio_sum": _RATIO,
    "ratio_squares": f"{_RATIO} * {_RATIO}",
}


def max_practice_size(registrations: DataFrame) -> int:
    """Return the maximum number of registrations per practice, an upper bound on its patient counts."""
    return scalar(
        summarise(registrations, ["practice_id"], spells="count(*)"),
        "coalesce(max(spells), 0)",
    )


def _build_counters(names: Iterable[str], max_patients: int) -> PackedCounters:
    predicates = {
        name: [is_in(column, values) for column, values in PATIENT_COUNTS[name].items()]
        for name in names
    }
    return pack_counters(
        {
            name: " AND ".join(conditions) or "true"
            for name, conditions in predicates.items()
        },
        max_patients,
    )


def patient_counts(
    spans: DataFrame, names: Iterable[str], max_patients: int
) -> DataFrame:
    """Compute `total_denominator` and the named `PATIENT_COUNTS` for each practice-week that has patients."""
    packed_exprs, unpack_exprs = _build_counters(
        ["total_denominator", *names], max_patients
    )
    totals = running_totals(spans, ["practice_id"], packed_exprs)
    return explode_weeks(extend(totals, **unpack_exprs).where("total_denominator > 0"))


def with_ratio_deviations(moments: DataFrame) -> DataFrame:
    """Add the network-wide standard deviation of patient ratios, both including and excluding each practice.

    `moments` holds each practice's `RATIO_MOMENTS` and their weekly totals. `ratio_sd_excluding` is null
    for a practice that has no ratios of its own.
    """
    peer_moments = {
        f"other_{name}": leave_one_out_total(name) for name in RATIO_MOMENTS
    }
    return extend(
        extend(moments, **peer_moments),
        ratio_sd_including=stddev_from_moments(
            *(f"all_{name}" for name in RATIO_MOMENTS)
        ),
        ratio_sd_excluding=f"if(ratio_patients > 0, {stddev_from_moments(*peer_moments)}, NULL)",
    )


def practice_counts(
    spans: DataFrame, max_patients: int, names: Sequence[str] = tuple(PATIENT_COUNTS)
) -> DataFrame:
    """Compute the named counts, `INHALER_SUMS` and `RATIO_MOMENTS` per `week` and practice.

    `spans` must include the required topic columns. Each output row depends only on its own practice's
    patients, so rows computed in separate runs can be combined.
    """
    packed_exprs, unpack_exprs = _build_counters(
        ["total_denominator", *names], max_patients
    )
    totals = materialise(
        running_totals(
            spans, ["practice_id"], {**packed_exprs, **INHALER_SUMS, **RATIO_MOMENTS}
        )
    )
    weekly_counts = explode_weeks(
        extend(totals, **unpack_exprs).where("total_denominator > 0")
    )
    moment_exprs = (f"coalesce({name}, 0) AS {name}" for name in RATIO_MOMENTS)
    return weekly_counts.selectExpr(
        "week", "practice_id", *names, *INHALER_SUMS, *moment_exprs
    )


def finalise_weekly_counts(counts: DataFrame) -> DataFrame:
    """Add week dates and both standard deviations to `practice_counts`. Each week must include all practices."""
    passthrough_columns = [
        name for name in counts.columns if name not in ("week", *RATIO_MOMENTS)
    ]
    with_deviations = with_ratio_deviations(with_week_totals(counts, RATIO_MOMENTS))
    return with_deviations.selectExpr(
        "week",
        *week_columns(),
        *passthrough_columns,
        *DEVIATION_COLUMNS,
        *RATIO_MOMENTS,
    )
