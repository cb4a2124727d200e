"""Compare each practice's reliever-to-preventer ratio with that of the rest of the network."""

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import stack
from cohortlens.functions.statistics import normal_bounds, safe_divide, rounded_quotient
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.peers import (
    join_weekly,
    leave_one_out_total,
    with_week_totals,
)
from cohortlens.plans.practice_weeks import DEVIATION_COLUMNS
from cohortlens.plans.rates import prepare_for_publication
from cohortlens.plans.reporting import full_practice_weeks


def inhaler_ratios(
    weekly_counts: DataFrame, practice_usage: DataFrame, practice_keys: DataFrame
) -> DataFrame:
    """Return one ratio row per `scope` and fully covered practice-week, for the weeks in `weekly_counts`.

    The practice confidence interval uses the network-wide standard deviation, since a single practice has
    too few patients. The network interval uses the standard deviation excluding that practice, falling
    back to the network-wide value.
    """
    practice_counts = weekly_counts.selectExpr(
        "week",
        "practice_id",
        "inhaled_relievers AS own_relievers",
        "preventers AS own_preventers",
        *DEVIATION_COLUMNS
    )
    expected_counts = full_practice_weeks(practice_usage).join(
        practice_counts, ["week", "practice_id"], "left"
    )
    with_totals = join_weekly(
        with_week_totals(expected_counts, ["own_relievers", "own_preventers"]),
        summarise(weekly_counts, ["week"], week_sd="max(ratio_sd_including)"),
    )
    scopes = [
        ("'Practice'", "own_relievers", "own_preventers", "ratio_sd_including"),
        (
            "'Network'",
            leave_one_out_total("own_relievers"),
            leave_one_out_total("own_preventers"),
            "coalesce(ratio_sd_excluding, week_sd)",
        ),
    ]
    unpivoted = prepare_for_publication(with_totals, practice_keys).selectExpr(
        "*", stack(scopes, "scope", "relievers", "preventers", "ratio_sd")
    )
    lower, upper = normal_bounds(
        safe_divide("relievers", "preventers"), "ratio_sd", "preventers"
    )
    return extend(
        unpivoted,
        ratio=rounded_quotient("relievers", "preventers"),
        lci=lower,
        uci=upper,
    )
