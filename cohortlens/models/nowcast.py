"""Chain-ladder nowcasting of recent weekly counts from historical reporting delays."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import year_week
from cohortlens.operators.frames import extend, so_far, summarise
from cohortlens.plans.network import Network
from cohortlens.reports.feeds import delay_counts


def nowcast_recent_weeks(
    spark: SparkSession, input_dir: str, horizon_weeks: int = 8
) -> DataFrame:
    """Project each category's counts for the last `horizon_weeks` weeks to their expected values at that age.

    Recent weeks are undercounted because of late-arriving data. `growth` is the cumulative development factor
    of older weeks from the same age onward, and `projected` is `observed` multiplied by `growth`.
    """
    network = Network.open(spark, input_dir)
    delays = delay_counts(network)
    max_week = network.weeks.stop - 1
    lags = delays.selectExpr(
        "*",
        f"{max_week} - week AS age",
        f"explode(sequence(0, {horizon_weeks - 1})) AS weeks_old",
    )
    development_totals = summarise(
        lags,
        ["category", "weeks_old"],
        observed="sum(if(age = weeks_old AND delay_weeks <= weeks_old, indicators, 0))",
        before="sum(if(age > weeks_old AND delay_weeks <= weeks_old, indicators, 0))",
        after="sum(if(age > weeks_old AND delay_weeks <= weeks_old + 1, indicators, 0))",
    )
    growth_expr = f"exp(sum(ln(coalesce(try_divide(after, before), 1))) {so_far(['category'], 'weeks_old DESC')})"
    return (
        extend(development_totals, growth=growth_expr)
        .where(f"weeks_old < {len(network.weeks)}")
        .selectExpr(
            "category",
            f"{year_week(f'{max_week} - weeks_old')} AS year_week",
            "weeks_old",
            "observed",
            "growth",
            "observed * growth AS projected",
        )
    )
