"""Seasonal baselines for respiratory illness using Serfling regression (Public Health Reports 78, 1963)."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import year_week
from cohortlens.functions.expressions import literal, stack
from cohortlens.functions.statistics import Z_95
from cohortlens.operators.frames import extend, over
from cohortlens.operators.regression import with_residuals
from cohortlens.operators.spans import explode_weeks, running_totals
from cohortlens.plans.network import Network, Topic
from cohortlens.plans.timeline import ILLNESS_COLUMNS

MIN_TRAINING_WEEKS = 52


def seasonal_baseline_alerts(
    spark: SparkSession, input_dir: str, held_out_weeks: int = 13
) -> DataFrame:
    """Fit a linear trend and annual harmonic per illness and age band, and flag weeks above the alert threshold.

    The last `held_out_weeks` are scored but excluded from training. A series with less than a year of training
    data gets no baseline.
    """
    network = Network.open(spark, input_dir)
    count_exprs = {
        "patients": "1",
        **{name: f"int({name} > 0)" for name in ILLNESS_COLUMNS.values()},
    }
    counts = running_totals(
        network.patient_spans(Topic.ILLNESS), ["age_band"], count_exprs
    ).where("patients > 0")
    rate_exprs = [
        (literal(category), f"{name} / patients")
        for category, name in ILLNESS_COLUMNS.items()
    ]
    rates = explode_weeks(counts).selectExpr(
        "age_band",
        "week",
        f"week >= {network.weeks.stop - held_out_weeks} AS held_out",
        stack(rate_exprs, "category", "rate"),
    )
    series_cols = ["category", "age_band"]
    elapsed_weeks = f"(week - {network.weeks.start})"
    angle = f"2 * pi() * 7 * {elapsed_weeks} / 365.25"
    regressors = ["1", elapsed_weeks, f"sin({angle})", f"cos({angle})"]
    fitted = extend(
        with_residuals(rates, series_cols, "rate", regressors, training="NOT held_out"),
        trained=f"count_if(NOT held_out) {over(series_cols)}",
        squared_error=f"sum(if(held_out, 0, residual * residual)) {over(series_cols)}",
    )
    return fitted.selectExpr(
        *series_cols,
        f"{year_week('week')} AS year_week",
        "rate",
        "held_out",
        f"if(trained >= {MIN_TRAINING_WEEKS}, rate - residual, NULL) AS expected",
        f"expected + {Z_95} * sqrt(try_divide(squared_error, trained - {len(regressors)})) AS threshold",
        "rate - threshold > 1e-9 AS alert",
    )
