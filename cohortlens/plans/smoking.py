"""Resolve conflicting smoking records."""

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import literal, recode
from cohortlens.functions.text import label
from cohortlens.operators.frames import extend, over, so_far, summarise
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import EX_SMOKER, NON_SMOKER, SMOKING_STATUSES, UNKNOWN_SMOKER

STATUS_RANKS = {status: rank for rank, status in enumerate(SMOKING_STATUSES, start=1)}


def ranked_records(smoking_events: DataFrame) -> DataFrame:
    """Return records with a date and a recognised status as (patient key, `status_date`, `rank`)."""
    rank_expr = recode(
        label("status"), {status.lower(): rank for status, rank in STATUS_RANKS.items()}
    )
    ranked = smoking_events.selectExpr(
        *PATIENT_KEY, "status_date", f"{rank_expr} AS rank"
    )
    return ranked.where("status_date IS NOT NULL AND rank IS NOT NULL")


def smoking_days(smoking_events: DataFrame) -> DataFrame:
    """Return the lowest `rank` per patient-day, with a `smoked` flag if it indicates current or past smoking."""
    return summarise(
        ranked_records(smoking_events),
        [*PATIENT_KEY, "status_date"],
        rank="min(rank)",
        smoked=f"min(rank) != {STATUS_RANKS[NON_SMOKER]}",
    )


def resolve_status(rank: str, ever_smoked: str) -> str:
    """Build an expression mapping the latest rank to a status. A non-smoker who previously smoked is an ex-smoker."""
    recorded_status = recode(
        rank,
        {status_rank: status for status, status_rank in STATUS_RANKS.items()},
        UNKNOWN_SMOKER,
    )
    return f"if({rank} = {STATUS_RANKS[NON_SMOKER]} AND {ever_smoked}, {literal(EX_SMOKER)}, {recorded_status})"


def status_periods(smoking_events: DataFrame) -> DataFrame:
    """Collapse each patient's records into periods of unchanged resolved status. The last has a null `valid_to`."""
    patient_window = over(PATIENT_KEY, "status_date")
    days = extend(
        smoking_days(smoking_events),
        smoked=f"max(smoked) {so_far(PATIENT_KEY, 'status_date')}",
    )
    resolved = extend(days, smoking_status=resolve_status("rank", "smoked"))
    changes = extend(resolved, before=f"lag(smoking_status) {patient_window}").where(
        "smoking_status IS DISTINCT FROM before"
    )
    return changes.selectExpr(
        *PATIENT_KEY,
        "status_date AS valid_from",
        f"date_sub(lead(status_date) {patient_window}, 1) AS valid_to",
        "smoking_status",
    )
